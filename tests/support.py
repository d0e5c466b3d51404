"""Test helpers for writing small source datasets and comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pledgeline.sources.schemas import SCHEMAS
from pledgeline.stated_sql import load_reference_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling omitted columns with null."""
    rows = list(rows)
    assert all(row.keys() <= SCHEMAS[table].keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}),
    )


def write_sources(folder: Path, **tables: pa.Table | list[dict]) -> str:
    """Write every source table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else arrow_table(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the source tables loaded."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values only."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(
    actual: DataFrame, source_dir: str | Path, query_name: str
) -> int:
    """Assert that column names, types and rows match the named reference query, and return the row count."""
    connection = connect_duckdb(source_dir)
    expected = connection.sql(load_reference_sql(query_name))
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert_same_rows(actual, expected_rows)
    return len(expected_rows)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [f"{value:.6g}" if isinstance(value, float) else value for value in row]
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other
