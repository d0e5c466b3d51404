import re
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pledgeline.operators.merge import append_new_rows, upsert
from pledgeline.plans.run import DEFAULT_RUN
from pledgeline.quality.validation import MalformedValuesError, source_validation
from pledgeline.sources.dated_table import (
    FILE_ROWS_SETTING,
    NULL_PARTITION,
    ConcurrentWriteError,
    DatedTable,
    DatePartitioning,
)
from pledgeline.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    materialize,
)
from pledgeline.sources.tables import SchemaError, read_table
from tests.support import (
    arrow_table,
    assert_same_rows,
    explain_plan,
    session_settings,
    write_sources,
)

MONTH = DatePartitioning("month", "day")
JANUARY = date(2022, 1, 31)
FEBRUARY = date(2022, 2, 1)
LATE_FEBRUARY = date(2022, 2, 20)
STORED_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, LATE_FEBRUARY), (None, None)]


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, day date")


@pytest.fixture
def table(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), MONTH)
    table.write(make_dated_df(spark, *STORED_ROWS), step="first")
    return table


def reopen_table(table):
    return DatedTable(table.spark, table.path, table.period)


class TestDatedTable:
    def test_round_trips_rows_schema_and_metadata(self, table):
        reopened = reopen_table(table)
        assert reopened.read().dtypes == [("id", "int"), ("day", "date")]
        assert reopened.periods == {
            "2022-01-01",
            "2022-02-01",
            NULL_PARTITION,
        } and reopened.notes == {"step": "first"}
        assert_same_rows(reopened.read(), STORED_ROWS)

    def test_write_can_clear_one_partition_and_append_to_another(self, spark, table):
        snapshot_df = table.read()
        table.write(make_dated_df(spark, (4, JANUARY)), replacing=["2022-02-01"])
        assert_same_rows(
            reopen_table(table).read(), [(1, JANUARY), (4, JANUARY), (None, None)]
        )
        assert_same_rows(snapshot_df, STORED_ROWS)
        assert [file.split("/")[-2] for file in table.unused_files()] == [
            "month=2022-02-01"
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = make_dated_df(spark, (4, JANUARY)).selectExpr(
            "if(id = 4, raise_error('stopped'), id) AS id", "day"
        )
        with pytest.raises(PySparkException, match="stopped"):
            table.write(failing_df, replacing=table.periods, step="second")
        assert reopen_table(table).notes == {"step": "first"}
        assert_same_rows(reopen_table(table).read(), STORED_ROWS)

    def test_rejects_concurrent_write_from_stale_writer(self, spark, table):
        reopen_table(table).write(make_dated_df(spark, (4, JANUARY)))
        with pytest.raises(ConcurrentWriteError):
            table.write(make_dated_df(spark, (5, JANUARY)))
        assert_same_rows(reopen_table(table).read(), [*STORED_ROWS, (4, JANUARY)])

    def test_rejects_schema_mismatch(self, spark, table):
        with pytest.raises(ValueError, match="holds struct<id:int,day:date>"):
            table.write(
                make_dated_df(spark, (4, JANUARY)).withColumnRenamed("id", "other")
            )

    def test_rejects_partitioning_mismatch(self, spark, table):
        with pytest.raises(ValueError, match="is partitioned by"):
            DatedTable(spark, table.path, DatePartitioning("month", "day", unit="day"))

    def test_read_since_prunes_older_partitions(self, table):
        recent_df = table.read_since(date(2022, 2, 10))
        assert all("month=2022-02-01" in file for file in recent_df.inputFiles())
        assert_same_rows(recent_df, [(3, LATE_FEBRUARY)])

    def test_supports_daily_partitions(self, spark, tmp_path):
        table = DatedTable(
            spark, str(tmp_path), DatePartitioning("on", "day", unit="day")
        )
        table.write(make_dated_df(spark, *STORED_ROWS))
        assert table.periods_since(FEBRUARY) == {"2022-02-01", "2022-02-20"}

    def test_upsert_rewrites_only_partitions_with_matching_keys(self, spark, table):
        february_files = set(table.read(["2022-02-01"]).inputFiles())
        upsert(table, make_dated_df(spark, (1, FEBRUARY), (None, JANUARY)), ["id"])
        assert february_files < set(table.read().inputFiles())
        assert_same_rows(
            table.read(),
            [(1, FEBRUARY), (2, FEBRUARY), (3, LATE_FEBRUARY), (None, JANUARY)],
        )

    @pytest.mark.parametrize("keys", [["id"], ["id", "day"]])
    def test_upsert_preserves_unaffected_files_in_partition(
        self, spark, tmp_path, keys
    ):
        table = DatedTable(spark, str(tmp_path), MONTH)
        rows = [(n, date(2022, 1, 1 + n % 20)) for n in range(100)]
        with session_settings(spark, {FILE_ROWS_SETTING: "10"}):
            table.write(make_dated_df(spark, *rows))
            files_before = table.files()
            upsert(table, make_dated_df(spark, rows[3], rows[43]), keys)
        assert len(files_before) == 10 and len(files_before - table.files()) == 1
        assert_same_rows(reopen_table(table).read(), rows)

    def test_skewed_day_is_written_by_multiple_tasks(self, spark, tmp_path):
        table = DatedTable(spark, str(tmp_path), MONTH)
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            table.write(
                spark.range(0, 8000, 1, 8).selectExpr(
                    "1 AS id", f"DATE'{JANUARY}' AS day"
                )
            )
        assert max(table.read_files([file]).count() for file in table.files()) <= 2000

    def test_range_partitioning_splits_skewed_day_and_keeps_uncounted_rows(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("pledgeline.sources.dated_table.RANGE_ROWS", 1000)
        table = DatedTable(
            spark,
            str(tmp_path),
            DatePartitioning("month", "day", clustered_by=("day", "id")),
        )
        skewed_df = spark.range(8000).selectExpr(
            "int(id) AS id", f"DATE'{JANUARY}' AS day"
        )
        table.write(
            df := skewed_df.union(make_dated_df(spark, *STORED_ROWS)),
            dated_like=skewed_df,
        )
        assert max(table.read_files([file]).count() for file in table.files()) <= 1200
        assert_same_rows(table.read(), df)

    def test_registered_sql_name_reflects_later_writes(self, spark, table):
        table.offer_as("dated")
        reopen_table(table).write(
            make_dated_df(spark, (4, FEBRUARY)), replacing=["2022-02-01"]
        )
        assert_same_rows(
            spark.sql("SELECT * FROM dated"),
            [(1, JANUARY), (4, FEBRUARY), (None, None)],
        )

    def test_append_new_rows_is_idempotent_and_keeps_duplicates_within_batch(
        self, spark, table
    ):
        for _ in range(2):
            append_new_rows(
                table, make_dated_df(spark, (1, JANUARY), (4, JANUARY), (4, JANUARY))
            )
        assert_same_rows(table.read(), [*STORED_ROWS, (4, JANUARY), (4, JANUARY)])


def test_history_filter_prunes_daily_source_partitions(
    spark, awkward_sources, tmp_path
):
    orders_df = read_table(spark, awkward_sources, "oms_orders")
    orders_df.write.partitionBy("partition_date").parquet(
        f"{tmp_path}/oms_orders.parquet"
    )
    recent_df = read_table(spark, str(tmp_path), "oms_orders").filter(
        DEFAULT_RUN.in_history
    )
    assert re.search(
        r"PartitionFilters: .*>= 2020-01-01", explain_plan(recent_df, "formatted")
    )
    assert_same_rows(recent_df, orders_df.filter(DEFAULT_RUN.in_history))


class TestSharedFolder:
    def test_materialize_writes_to_configured_folder(self, spark):
        assert all(
            spark.conf.get(SHARED_FOLDER_SETTING) in file
            for file in materialize(spark.range(3)).inputFiles()
        )

    def test_setting_is_required_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestValidation:
    def test_accepted_and_quarantined_rows_reconcile_with_input(
        self, spark, awkward_sources, tmp_path
    ):
        summary = source_validation(
            spark, awkward_sources, f"{tmp_path}/first"
        ).collect()
        for name in {row.table_name for row in summary}:
            accepted_df = spark.read.parquet(
                f"{tmp_path}/first/accepted/{name}.parquet"
            )
            quarantined_df = spark.read.parquet(
                f"{tmp_path}/first/quarantine/{name}.parquet"
            )
            combined_df = accepted_df.union(quarantined_df.drop("failing_columns"))
            assert_same_rows(combined_df, read_table(spark, awkward_sources, name))
            assert_same_rows(
                quarantined_df.selectExpr("explode(failing_columns) AS name")
                .groupBy("name")
                .count(),
                [
                    (row.column_name, row.n_malformed)
                    for row in summary
                    if row.table_name == name
                ],
            )
        source_validation(
            spark, f"{tmp_path}/first/accepted", f"{tmp_path}/second", strict=True
        )

    def test_strict_mode_raises_before_writing(self, spark, awkward_sources, tmp_path):
        with pytest.raises(MalformedValuesError, match="oms_order_lines.sku"):
            source_validation(spark, awkward_sources, str(tmp_path), strict=True)
        assert not list(tmp_path.iterdir())

    def test_schema_error_lists_missing_and_mistyped_columns(self, spark, tmp_path):
        orders = arrow_table("oms_orders", []).drop(["num_bu", "purchase_orders_id"])
        folder = write_sources(
            tmp_path,
            oms_orders=orders.append_column(
                "purchase_orders_id", pa.array([], "string")
            ),
        )
        expected = "oms_orders.purchase_orders_id is string, not bigint; oms_orders.num_bu is missing"
        with pytest.raises(SchemaError, match=expected):
            source_validation(spark, folder)
