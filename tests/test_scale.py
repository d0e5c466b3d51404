"""Test skew handling, empty inputs and the query plan properties needed at scale."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pledgeline.jobs import JOBS, get_jobs_with_sql
from pledgeline.operators.groups import HOT_GROUP_ROWS_SETTING
from pledgeline.plans.reservations import Snapshots, earliest_reservations
from pledgeline.plans.run import DEFAULT_RUN
from tests.support import (
    assert_matches_reference_sql,
    explain_plan,
    session_settings,
    write_sources,
)

SKEW_HANDLING_JOBS = [
    "first_reservation",
    "oa_delay_cause",
    "collateral_it",
    "culprit_supplier_impact",
    "promise_lines",
    "staging_upsert",
    "fifo_overtaken_shipments",
    "reservation_moves",
    "purchase_linked_orders",
    "stream_unreserved_in_hour",
]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS)
def test_salting_hot_keys_preserves_results(spark, awkward_sources, job):
    assert (
        assert_matches_reference_sql(
            JOBS[job](spark, awkward_sources), awkward_sources, get_jobs_with_sql()[job]
        )
        > 0
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_order_with_unskewed_articles_and_releases_matches_reference_sql(
    spark, awkward_sources
):
    with session_settings(spark, {HOT_GROUP_ROWS_SETTING: "250"}):
        published_df = JOBS["promise_lines"](spark, awkward_sources)
        assert "_slice" in explain_plan(published_df)
        assert_matches_reference_sql(published_df, awkward_sources, "promise_lines")


@pytest.mark.parametrize(
    ("hot_rows", "most_in_a_task"), [("100000", 5000), ("100", 1500)]
)
def test_duplicate_snapshots_and_tied_reservations_do_not_fan_out(
    spark, tmp_path, hot_rows, most_in_a_task
):
    order = {"purchase_orders_id": 1, "partition_date": datetime(2021, 1, 1)}
    reservation = {
        "a_orderid": "1",
        "a_orderlineid": "1",
        "partition_date": datetime(2021, 1, 1),
    }
    source_dir = write_sources(
        tmp_path,
        oms_orders=[order | {"tc_purchase_orders_id": "001-380-1", "num_bu": "001"}],
        oms_order_lines=[
            order | {"purchase_orders_line_item_id": 1, "tc_po_line_id": "1"}
        ]
        * 200,
        oms_allocations=[
            reservation | {"a_invobjectid": f"ST{n}"} for n in range(5000)
        ],
    )
    settings = {
        HOT_GROUP_ROWS_SETTING: hot_rows,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = earliest_reservations(
            Snapshots.read(spark, source_dir), DEFAULT_RUN
        )
        rows_per_partition = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert (
        rows_per_partition.total() == 5000
        and max(rows_per_partition.values()) <= most_in_a_task
    )


@pytest.fixture(scope="module")
def empty_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_empty_tables(spark, empty_sources, job):
    if job == "promise_catalog_insert":
        JOBS["promise_lines"](spark, empty_sources).write.saveAsTable("promise_lines")
    result_df = JOBS[job](spark, empty_sources)
    if job in get_jobs_with_sql():
        assert_matches_reference_sql(result_df, empty_sources, get_jobs_with_sql()[job])
    else:
        assert result_df.collect() == []


class TestPlans:
    @pytest.fixture
    def plan(self, spark, sources):
        def explain_job(job, mode="formatted"):
            settings = {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "1000",
            }
            with session_settings(spark, settings):
                return explain_plan(JOBS[job](spark, sources), mode)

        return explain_job

    @pytest.mark.parametrize(
        "job", ["promise_lines", "line_responsibility", "late_orders", "verdict_fanout"]
    )
    def test_staging_is_scanned_once_with_no_shuffle_after_repartition_by_order(
        self, plan, job
    ):
        plan_text = plan(job, "simple")
        assert plan_text.count("staging_lines.parquet") == 1
        assert "REPARTITION_BY_COL" in re.search(r"Exchange .*", plan_text)[0]
        assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text

    def test_snapshot_date_filter_is_pushed_down(self, plan):
        filters = re.findall(r"PushedFilters: .*", plan("first_reservation"))
        assert filters and all(
            "GreaterThanOrEqual(partition_date,2020-01-01" in pushed
            for pushed in filters
        )

    def test_order_date_filter_is_pushed_down(self, plan):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(date_cre_cmd,2020-",
            plan("promise_lines"),
        )

    def test_order_level_query_prunes_comment_column(self, plan):
        assert "commentaire" not in plan("late_orders")

    def test_comment_column_is_not_shuffled_unless_published(self, plan):
        shuffles = re.findall(r"\) Exchange\nInput .*", plan("line_responsibility"))
        assert shuffles and not any("commentaire" in shuffle for shuffle in shuffles)

    def test_full_staging_rows_are_shuffled_only_once(self, spark, plan):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            shuffles = re.findall(r"\) Exchange\nInput .*", plan("promise_lines"))
        assert sum("_staging" in shuffle for shuffle in shuffles) == 1

    def test_top_n_limit_is_applied_before_shuffle(self, plan):
        assert re.search(
            r"WindowGroupLimit .*Partial", plan("top_late_articles", "simple")
        )

    @pytest.mark.parametrize(
        "job",
        [
            "promise_lines",
            "line_responsibility",
            "stage_durations",
            "contract_due_dates",
            "warehouse_rules",
        ],
    )
    def test_codegen_methods_stay_within_jit_size_limit(self, plan, job):
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(job, "codegen"))))
            <= 8000
        )
