"""Check that line classification tasks process a bounded row count regardless of the session's partition count."""

import re
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pledgeline.jobs import JOBS, get_jobs_with_sql
from pledgeline.loads.catalog import insert_into_catalog
from pledgeline.loads.exports import TextExport
from pledgeline.operators.groups import (
    HOT_GROUP_ROWS_SETTING,
    TASK_ROWS_SETTING,
    OrdinaryGroups,
    join_salted,
    join_on,
)
from pledgeline.plans.reservations import Snapshots, first_reservation_times
from pledgeline.plans.responsibility import OWN_MATCHES
from pledgeline.plans.run import DEFAULT_RUN
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    explain_plan,
    session_settings,
    write_sources,
)

CLASSIFYING_JOBS = [
    "cutoff_grace_comparison",
    "retired_rules_comparison",
    "lateness_depth_totals",
    "late_order_blame",
    "line_responsibility",
    "verdict_fanout",
    "rule_shadowing",
    "stream_promise_publish",
    "audit_sample",
    "promise_backfill",
    "responsibility_by_month",
    "late_orders",
    "weekly_promise_rate",
    "audit_late_counts",
    "audit_order_lookup",
    "audit_sample_lines",
    "party_late_extracts",
    "promise_incremental_refresh",
]

REPORTS_BY_ORDER = [
    "late_order_blame",
    "verdict_fanout",
    "responsibility_by_month",
    "late_orders",
    "weekly_promise_rate",
]


@pytest.mark.parametrize("job", CLASSIFYING_JOBS)
def test_classification_bounds_rows_per_task(spark, sources, monkeypatch, job):
    original_gather = OrdinaryGroups.gather
    task_row_counts = []

    def spy_gather(groups, df):
        gathered_df = original_gather(groups, df)
        if OWN_MATCHES in df.columns:
            partition_ids_df = gathered_df.select(F.spark_partition_id().alias("task"))
            task_row_counts.extend(
                count for _, count in partition_ids_df.groupBy("task").count().collect()
            )
        return gathered_df

    monkeypatch.setattr(OrdinaryGroups, "gather", spy_gather)
    with session_settings(
        spark, {TASK_ROWS_SETTING: "1500", "spark.sql.shuffle.partitions": "1"}
    ):
        JOBS[job](spark, sources)
    assert sum(task_row_counts) > 7500 and max(task_row_counts) <= 3000


@pytest.fixture
def one_partition(spark):
    """Configure a single shuffle partition, disable automatic broadcast joins and target 200 rows per task."""
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | {TASK_ROWS_SETTING: "200"}):
        yield


def max_partition_rows(df):
    return df.rdd.glom().map(len).max()


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_bounds_partition_size_and_matches_plain_join(
    spark, how, nulls_match
):
    key_exprs = ("nullif(id div 4, 0) AS number", "nullif(id % 4, 0) AS store")
    left_df = spark.range(2000).selectExpr("id", *key_exprs)
    right_df = spark.range(0, 2000, 3).selectExpr(*key_exprs, "id AS value")
    joined_df = join_salted(left_df, right_df, ["number", "store"], how, nulls_match)
    expected_df = join_on(left_df, right_df, ["number", "store"], how, nulls_match)
    assert (
        joined_df.schema == expected_df.schema and max_partition_rows(joined_df) <= 400
    )
    assert_same_rows(joined_df, expected_df)


@pytest.mark.usefixtures("one_partition")
def test_first_reservation_times_bounds_partition_size(spark, tmp_path):
    day, order_ids = datetime(2021, 1, 1), range(2000)
    line = {
        "partition_date": day,
        "purchase_orders_line_item_id": 1,
        "tc_po_line_id": "1",
    }
    order = {"partition_date": day, "num_bu": "001"}
    reservation = {"partition_date": day, "a_orderlineid": "1", "a_invobjectid": "ST1"}
    folder = write_sources(
        tmp_path,
        oms_orders=[
            order | {"purchase_orders_id": n, "tc_purchase_orders_id": f"001-380-{n}"}
            for n in order_ids
        ],
        oms_order_lines=[
            line | {"purchase_orders_id": n, "created_dttm": day + timedelta(minutes=n)}
            for n in order_ids
        ],
        oms_allocations=[reservation | {"a_orderid": str(n)} for n in order_ids],
    )
    times_df = first_reservation_times(Snapshots.read(spark, folder), DEFAULT_RUN)
    assert times_df.count() == 2000 and max_partition_rows(times_df) <= 400


@pytest.mark.parametrize("job", REPORTS_BY_ORDER)
def test_skewed_order_adds_no_shuffle_for_other_orders(spark, awkward_sources, job):
    with session_settings(spark, {HOT_GROUP_ROWS_SETTING: "250"}):
        report_df = JOBS[job](spark, awkward_sources)
        plan = explain_plan(report_df)
        post_union_plan = plan.partition("Union")[0]
        assert "LeftAnti" in plan and not re.search(
            r"Exchange .*num_cmd", post_union_plan
        )
        assert (
            assert_matches_reference_sql(
                report_df, awkward_sources, get_jobs_with_sql()[job]
            )
            > 0
        )


@pytest.mark.usefixtures("one_partition")
class TestWritingOneMonth:
    """Each task writes one file per month, so the largest file gives the maximum number of rows sorted by a task."""

    @pytest.fixture
    def folder(self, tmp_path, monkeypatch):
        monkeypatch.setattr("pledgeline.sources.dated_table.RANGE_ROWS", 200)
        order = {
            "num_ett": "380",
            "date_cre_cmd": date(2022, 1, 3),
            "date_liv_initiale": date(2022, 1, 10),
        }
        lines = [order | {"num_cmd": order_number} for order_number in range(2000)]
        updates = [line | {"extract_ts": datetime(2022, 4, 1)} for line in lines[::20]]
        return write_sources(
            tmp_path / "sources", staging_lines=lines, staging_updates=updates
        )

    @staticmethod
    def file_rows(table_path, version):
        return [
            pq.read_metadata(file).num_rows
            for file in table_path.glob(f"data/write={version}-*/*/part-*")
        ]

    def test_large_micro_batch_is_stored_and_published_by_multiple_tasks(
        self, spark, folder, tmp_path
    ):
        JOBS["stream_promise_publish"](spark, folder, str(tmp_path))
        for table in ("received", "published"):
            row_counts = self.file_rows(tmp_path / table, 1)
            assert sum(row_counts) == 2000 and max(row_counts) <= 400

    def test_refresh_rewrites_affected_files_with_multiple_tasks(
        self, spark, folder, tmp_path
    ):
        refreshed_df = JOBS["promise_incremental_refresh"](spark, folder, str(tmp_path))
        assert_same_rows(
            refreshed_df.groupBy("refreshed").count(), [(True, 100), (False, 1900)]
        )
        row_counts = self.file_rows(tmp_path / "published", 2)
        assert sum(row_counts) > 1000 and max(row_counts) <= 400


class TestWritingFromALargeFile:
    """Input splits must stay small because a task buffers every row it writes to a wide shuffle."""

    @pytest.fixture
    def task_sizes(self, spark, tmp_path):
        """Yield per-task row counts for an 80 MB file, without extra splitting to use idle cores."""
        file = tmp_path / "large.parquet"
        pq.write_table(
            pa.table({"noise": np.random.default_rng(0).random(10_000_000)}),
            file,
            use_dictionary=False,
        )
        partition_ids_df = spark.read.parquet(str(file)).select(
            F.spark_partition_id().alias("task")
        )
        with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
            yield partition_ids_df.groupBy("task").count().withColumn(
                "day", F.lit(date(2022, 1, 3))
            )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None

    @staticmethod
    def assert_spread(stored_df):
        row_counts = [row["count"] for row in stored_df.collect()]
        assert sum(row_counts) == 10_000_000 and max(row_counts) <= 5_000_000

    def test_dated_table_write_uses_small_input_splits(
        self, spark, task_sizes, tmp_path
    ):
        table = DatedTable(
            spark, str(tmp_path / "table"), DatePartitioning("month", "day")
        )
        table.write(task_sizes)
        self.assert_spread(table.read())

    def test_catalog_insert_uses_small_input_splits(self, spark, task_sizes):
        task_sizes.limit(0).write.saveAsTable("task_sizes")
        insert_into_catalog(task_sizes, "task_sizes")
        self.assert_spread(spark.table("task_sizes"))

    def test_export_uses_small_input_splits(self, spark, task_sizes, tmp_path):
        export = TextExport(spark, str(tmp_path / "export"))
        export.write(task_sizes, apart_by=["day"])
        self.assert_spread(export.read())


@pytest.mark.parametrize(
    "job", ["promise_backfill", "audit_order_lookup", "audit_sample_lines"]
)
def test_publishing_full_rows_uses_small_input_splits(
    spark, awkward_sources, monkeypatch, job
):
    original_write = DataFrameWriter.parquet
    split_sizes = set()

    def spy_write(writer, path):
        if "/published/" in path:
            split_sizes.add(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    JOBS[job](spark, awkward_sources)
    assert split_sizes == {"32m"}
