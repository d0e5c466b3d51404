"""Load the order system's snapshots and derive current orders and order line history from them."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.operators.merge import merge_keys, date_in_condition
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.session import run_concurrently
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

SNAPSHOT_TABLES = ("oms_allocations", "oms_order_lines", "oms_orders")

SNAPSHOT_MONTH = DatePartitioning("partition_month", "partition_date")

# Orders mostly change soon after they first appear, so a day's snapshots touch few of these partitions.
FIRST_SEEN_MONTH = DatePartitioning(
    "first_seen_month", "first_seen", clustered_by=("purchase_orders_id",)
)


def overwrite_daily_snapshots(
    table: DatedTable, snapshots: DataFrame, reload_from: date = date.min
) -> None:
    """Write `snapshots` as is, overwriting the days it contains and preserving all other days.

    Days before `reload_from` that already exist in the table are treated as final and skipped.
    """
    if not table.periods:
        table.write(snapshots)
        return
    day_expr = f"date({table.period.source})"

    def collect_distinct_days(df: DataFrame) -> set[date | None]:
        return {day for (day,) in df.selectExpr(day_expr).distinct().collect()}

    days_to_load = collect_distinct_days(snapshots)
    if older_partitions := {
        table.period.of(day) for day in days_to_load if day and day < reload_from
    }:
        days_to_load -= collect_distinct_days(
            table.read(older_partitions).filter(f"{day_expr} < DATE'{reload_from}'")
        )
    load_condition = date_in_condition(day_expr, days_to_load)
    affected_files = table.files_with(
        lambda df: df.filter(load_condition), set(map(table.period.of, days_to_load))
    )
    retained_rows = table.read_files(affected_files).filter(
        f"{load_condition} IS NOT TRUE"
    )
    table.write(
        retained_rows.unionByName(snapshots.filter(load_condition)),
        replacing_files=affected_files,
    )


def merge_order_snapshots(table: DatedTable, snapshots: DataFrame) -> None:
    """Upsert order header snapshots into the current orders table. Snapshots may arrive out of order."""
    updates = snapshots.selectExpr(
        "purchase_orders_id",
        "tc_purchase_orders_id",
        "num_bu",
        "partition_date AS first_seen",
        "partition_date AS last_seen",
    )
    merge_keys(table, updates, ["purchase_orders_id"], _get_latest_orders)


def oms_partitioned_landing(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run: Run = DEFAULT_RUN,
    reload_from: date = date.min,
) -> DataFrame:
    """Load the three snapshot tables and count total and distinct rows per day in the promise job's history window.

    Each day in the sources overwrites the same day in the target. If the sources retain their full history, set
    `reload_from` to skip days already loaded before that date; older days missing from the target are still backfilled.
    """
    target = target or new_scratch_path(spark, "oms-landing")

    def load_and_count(name: str) -> DataFrame:
        table = DatedTable(spark, f"{target}/{name}", SNAPSHOT_MONTH)
        snapshots = read_table(spark, source_dir, name)
        overwrite_daily_snapshots(table, snapshots, reload_from)
        row_counts = (
            table.read_since(run.history_start)
            .groupBy(*snapshots.columns)
            .agg(F.expr("count(*) AS copies"))
        )
        return row_counts.groupBy(
            F.lit(name).alias("table_name"),
            F.expr("date(partition_date) AS partition_day"),
        ).agg(F.expr("sum(copies) AS n_rows"), F.expr("count(*) AS n_distinct"))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(load_and_count, name) for name in SNAPSHOT_TABLES)
        ),
    )


def oms_order_merge(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert all source order header snapshots, regardless of date, into the current orders table."""
    table = DatedTable(
        spark, target or new_scratch_path(spark, "current-orders"), FIRST_SEEN_MONTH
    )
    merge_order_snapshots(table, read_table(spark, source_dir, "oms_orders"))
    return table.read()


def oms_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each order line's SKU and line number.

    Snapshots are first deduplicated to one row per line and snapshot day, which bounds each window partition's size.
    """
    line_window = (
        "OVER (PARTITION BY purchase_orders_line_item_id ORDER BY partition_date)"
    )
    return (
        read_table(spark, source_dir, "oms_order_lines")
        .groupBy("purchase_orders_line_item_id", "partition_date")
        .agg(F.expr("max(struct(sku, tc_po_line_id)) AS state"))
        .withColumn(
            "changed", F.expr(f"state IS DISTINCT FROM lag(state) {line_window}")
        )
        .filter("changed")
        .selectExpr(
            "purchase_orders_line_item_id",
            f"row_number() {line_window} AS version_no",
            "state.*",
            "partition_date AS valid_from",
            f"lead(partition_date) {line_window} AS valid_to",
        )
    )


def _get_latest_orders(sightings: DataFrame) -> DataFrame:
    return (
        sightings.groupBy("purchase_orders_id")
        .agg(
            F.expr("max(struct(last_seen, tc_purchase_orders_id, num_bu)) AS latest"),
            F.expr("min(first_seen) AS first_seen"),
        )
        .select(
            "purchase_orders_id",
            "latest.tc_purchase_orders_id",
            "latest.num_bu",
            "first_seen",
            "latest.last_seen",
        )
    )
