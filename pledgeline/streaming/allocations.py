"""Streaming jobs for stock reservations."""

from pyspark.sql import DataFrame, SparkSession

from pledgeline.columns import all_not_null
from pledgeline.functions.times import minute_boundaries, truncate_to_hour
from pledgeline.operators.groups import with_group_aggregates
from pledgeline.operators.merge import KeySet, insert_missing, merge_keys
from pledgeline.operators.sequences import earliest_rows
from pledgeline.plans.reservations import (
    ENTRY_KEY,
    OMS_LINE_KEY,
    Snapshots,
    parse_reservations,
    earliest_reservations,
    with_typed_ids,
)
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path, materialize
from pledgeline.streaming.runner import AVAILABLE_NOW, Pace, foreach_batch_writer

RESERVATION_MONTH = DatePartitioning("reservation_month", "a_createddate")
ENTRY_MONTH = DatePartitioning("entry_month", "created_dttm")
WATCHED_MONTH = DatePartitioning("watched_month", "hour")

LINE_HOUR_KEY = ("purchase_orders_line_item_id", "purchase_orders_id", "hour")


def stream_allocation_landing(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated reservations, with typed IDs, into `<target>/allocations`.

    Rows with a null or malformed ID go to `<target>/quarantine` with the reason. Duplicates must be detected
    however late they arrive, so each micro-batch is checked against the stored partitions for its months.
    Stateful deduplication would retain every reservation indefinitely and shuffle all copies of a row to one task.
    """
    target = target or new_scratch_path(spark, "allocation-landing")
    table = DatedTable(spark, f"{target}/allocations", RESERVATION_MONTH)
    stream_df = pace.read(spark, source_dir, "oms_allocations")
    typed_df = with_typed_ids(stream_df)
    valid_df = typed_df.filter(all_not_null(OMS_LINE_KEY)).select(
        *OMS_LINE_KEY, "a_createddate", "a_invobjectid"
    )
    error_exprs = [
        f"CASE WHEN {raw_col} IS NULL THEN '{raw_col} is null' WHEN {typed_col} IS NULL THEN '{raw_col} is malformed' END"
        for raw_col, typed_col in zip(("a_orderid", "a_orderlineid"), OMS_LINE_KEY)
    ]
    invalid_df = typed_df.filter(f"NOT {all_not_null(OMS_LINE_KEY)}").selectExpr(
        *stream_df.columns, f"concat_ws('; ', {', '.join(error_exprs)}) AS reason"
    )
    pace.run(
        spark,
        target,
        allocations=foreach_batch_writer(
            valid_df, lambda batch_df, _: insert_missing(table, batch_df)
        ),
        quarantine=invalid_df.writeStream.format("parquet").option(
            "path", f"{target}/quarantine"
        ),
    )
    return table.read()


def stream_first_reservation(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Maintain the earliest reservation for each order line as allocations arrive.

    The overall minimum is the minimum of the per-batch minimums, so only the earliest reservations are stored.
    """
    target = target or new_scratch_path(spark, "first-reservations")
    table = DatedTable(spark, f"{target}/first_reservations", ENTRY_MONTH)
    static_snapshots = Snapshots.read(spark, source_dir)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        order_ids = KeySet(
            with_typed_ids(batch_df).selectExpr("order_id AS purchase_orders_id"),
            ["purchase_orders_id"],
        )
        batch_snapshots = Snapshots(
            batch_df,
            order_ids.matching(static_snapshots.lines),
            order_ids.matching(static_snapshots.orders),
        )
        candidates_df = materialize(
            earliest_reservations(batch_snapshots, run).distinct()
        )
        merge_keys(
            table,
            candidates_df,
            ENTRY_KEY,
            lambda rows: earliest_rows(rows, ENTRY_KEY, "a_createddate"),
        )

    stream_df = pace.read(spark, source_dir, "oms_allocations")
    pace.run(
        spark, target, first_reservations=foreach_batch_writer(stream_df, merge_batch)
    )
    return parse_reservations(table.read())


def stream_unreserved_in_hour(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream order lines and reservations, and return the line entries with no reservation within an hour.

    An entry's one-hour grace period spans the rest of its clock hour and the start of the next. Two timestamps
    per line and hour are therefore enough to evaluate every entry: the last reservation in that hour and the
    first in the next. The table stores those timestamps and the entries that are still unreserved. This avoids
    a pairwise join of entries and reservations, and a reservation that arrives weeks late still removes its
    entry from the result.
    """
    target = target or new_scratch_path(spark, "unreserved")
    table = DatedTable(spark, f"{target}/line_hours", WATCHED_MONTH)
    entries_df = (
        pace.read(spark, source_dir, "oms_order_lines")
        .filter("created_dttm IS NOT NULL")
        .withColumn("hour", truncate_to_hour("created_dttm"))
        .select(*LINE_HOUR_KEY, "created_dttm")
    )
    reservations_df = (
        with_typed_ids(pace.read(spark, source_dir, "oms_allocations"))
        .filter(all_not_null((*OMS_LINE_KEY, "a_createddate", "a_invobjectid")))
        .withColumn("own_hour", truncate_to_hour("a_createddate"))
        .selectExpr(
            "order_id AS purchase_orders_id",
            "line_id AS purchase_orders_line_item_id",
            """stack(2, own_hour, a_createddate, NULL, own_hour - INTERVAL 1 HOUR, NULL, a_createddate)
               AS (hour, last_in_hour, first_in_next_hour)""",
        )
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_keys(table, batch_df, LINE_HOUR_KEY, _compact_line_hours)

    events_df = entries_df.unionByName(reservations_df, allowMissingColumns=True)
    pace.run(spark, target, line_hours=foreach_batch_writer(events_df, merge_batch))
    unreserved_df = table.read().filter("created_dttm IS NOT NULL")
    return unreserved_df.select(
        "purchase_orders_id", "purchase_orders_line_item_id", "created_dttm"
    )


def _compact_line_hours(rows: DataFrame) -> DataFrame:
    """Compact each line and hour to its unreserved entries, plus one row with only the two reservation timestamps."""
    with_aggregates_df = with_group_aggregates(
        rows, LINE_HOUR_KEY, _last="max(last_in_hour)", _first="min(first_in_next_hour)"
    )
    return (
        with_aggregates_df.withColumn(
            "_minutes", minute_boundaries("created_dttm", "_first")
        )
        .filter("(_last >= created_dttm OR _minutes <= 60) IS NOT TRUE")
        .selectExpr(
            *LINE_HOUR_KEY,
            "created_dttm",
            "_last AS last_in_hour",
            "_first AS first_in_next_hour",
        )
        .distinct()
    )
