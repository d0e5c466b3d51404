import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pledgeline.operators.groups import HOT_GROUP_ROWS_SETTING
from pledgeline.session import build_session
from tests.awkward_rows import generate_edge_case_tables
from tests.support import session_settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sources(sample_data, tmp_path_factory) -> str:
    """Write the sf0.01 sample tables with edge-case rows appended and return their directory."""
    tables = {
        name: pa.concat_tables(
            [
                pq.read_table(sample_data / "sf0.01" / f"{name}.parquet").cast(
                    edge_cases.schema
                ),
                edge_cases,
            ]
        )
        for name, edge_cases in generate_edge_case_tables().items()
    }
    return write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture(scope="session")
def awkward_sources(tmp_path_factory) -> str:
    """Write source tables containing only edge-case rows and return their directory."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Force large-table query plans: disable auto-broadcast and set the skew and lookup thresholds to 20 rows."""
    monkeypatch.setattr("pledgeline.operators.groups.MAX_LOOKUP_ROWS", 20)
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_GROUP_ROWS_SETTING: "20"},
    ):
        yield
