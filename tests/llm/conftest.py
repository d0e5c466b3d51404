from collections.abc import Iterator

import pytest

from tests.support import session_settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
    spark.catalog.clearCache()


@pytest.fixture
def nothing_is_small(monkeypatch) -> None:
    """Force the code path for tables that are too large to broadcast."""
    monkeypatch.setattr("pledgeline.llm.steps.MAX_BROADCAST_ROWS", -1)
