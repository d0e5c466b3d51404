"""Test catalog table reads and inserts, and CSV exports."""

import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from pledgeline.loads.catalog import insert_into_catalog, promise_catalog_insert
from pledgeline.loads.exports import TextExport
from pledgeline.plans.verdicts import promise_lines
from pledgeline.reports.partners import carrier_scorecard
from pledgeline.sources.schemas import SCHEMAS
from pledgeline.sources.tables import SchemaError, check_schemas
from pledgeline.stated_sql import load_reference_sql
from tests.support import assert_matches_reference_sql, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def named_sources(spark, awkward_sources):
    spark.sql("CREATE DATABASE shop")
    for table in SCHEMAS:
        spark.catalog.createTable(
            f"shop.{table}", f"{awkward_sources}/{table}.parquet", "parquet"
        )
    return {table: f"shop.{table}" for table in SCHEMAS}


def test_batch_job_reads_sources_from_catalog(spark, awkward_sources, named_sources):
    assert check_schemas(spark, "catalog:shop") == list(named_sources)
    assert_matches_reference_sql(
        carrier_scorecard(spark, "catalog:shop"), awkward_sources, "carrier_scorecard"
    )


def test_catalog_insert_matches_columns_by_position_and_preserves_existing_rows(
    spark, awkward_sources, named_sources
):
    columns = ", ".join(
        f"c{index} {dtype}"
        for index, (_, dtype) in enumerate(promise_lines(spark, named_sources).dtypes)
    )
    spark.sql(f"CREATE TABLE shop.promises ({columns}) USING parquet")
    spark.sql("INSERT INTO shop.promises (c0) VALUES (-1)")
    stored_df = promise_catalog_insert(spark, named_sources, "shop.promises")
    assert stored_df.columns == [f"c{index}" for index in range(75)]
    assert_same_rows(
        stored_df,
        [
            (-1, *[None] * 74),
            *connect_duckdb(awkward_sources)
            .sql(load_reference_sql("promise_lines"))
            .fetchall(),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns"), [("short", "a bigint"), ("castable", "a double, b string")]
)
def test_catalog_insert_rejects_schema_mismatch_without_writing(spark, name, columns):
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
    with pytest.raises(SchemaError, match=name):
        insert_into_catalog(spark.range(1).selectExpr("id", "id AS other"), name)
    assert spark.table(name).isEmpty()


def test_text_export_round_trips_values_and_overwrites_previous_export(spark, tmp_path):
    # Synthetic notes covering CSV quoting, escaping and encoding edge cases.
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        "#",
        "é",
        "e\u0301",
        "\U0001f69a",
        "null",
    ]
    notes = [
        None,
        "x" * 100_000,
        *dict.fromkeys(map("".join, product(fragments, repeat=3))),
    ]
    rows = [
        (note, n, datetime(2021, 3, 28, 2, 30, 0, n), note, date(2021, 1 + n % 2, 1))
        for n, note in enumerate(notes)
    ]
    df = spark.createDataFrame(
        rows, "first string, n int, at timestamp_ntz, last string, month date"
    )

    export = TextExport(spark, str(tmp_path))
    export.write(df, apart_by=["month"])
    assert export.read().dtypes == df.dtypes
    assert_same_rows(export.read(), rows)
    csv_reader_notes = {}
    for path in Path(export.folder).glob("month=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_reader_notes |= {
                int(row["n"]): row["last"] for row in csv.DictReader(csv_file)
            }
    assert csv_reader_notes == {n: note or "" for n, note in enumerate(notes)}

    export.write(df.filter("n = 0"), apart_by=["month"])
    assert_same_rows(TextExport(spark, str(tmp_path)).read(), rows[:1])
