"""Streaming jobs for staging rows and incremental extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import ORDER_KEY, ROW_ID_COLUMNS
from pledgeline.loads.publishing import get_published_table
from pledgeline.loads.staging import ORDER_MONTH, filter_valid_updates
from pledgeline.operators.merge import KeySet, merge_keys, replace_keys, upsert
from pledgeline.operators.rule_list import first_matching_label
from pledgeline.plans.facts import with_deadlines
from pledgeline.plans.purchase_delay import Lookups
from pledgeline.plans.responsibility import EVIDENCE_COLUMNS
from pledgeline.plans.rules import FORMER_GRACE_MINUTES, missed_cutoff
from pledgeline.plans.run import DEFAULT_RUN, Run
from pledgeline.plans.verdicts import LATE_MEASURE, LATE_ORDER_ID, build_published_rows
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path, materialize
from pledgeline.streaming.runner import AVAILABLE_NOW, Pace, foreach_batch_writer

SHIP_MONTH = DatePartitioning("ship_month", "ship_day")

# Row status conditions, highest priority first. An order takes the highest-priority status among its current rows.
STATUSES = {
    "cancelled": "top_annulation = 1",
    "late": "top_retard_expedito = 1",
    "open": "datetime_livraison IS NULL",
    "delivered": "true",
}


def stream_cutoff_misses(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running count of shipments that missed their cutoff, per warehouse and day."""
    target = target or new_scratch_path(spark, "cutoff-misses")
    table = DatedTable(spark, f"{target}/cutoff_misses", SHIP_MONTH)
    shipped_df = with_deadlines(
        pace.read(spark, source_dir, "staging_lines").filter(
            "datetime_expedition IS NOT NULL"
        )
    )
    counts_df = shipped_df.groupBy(
        "code_entrepot", F.expr("date(datetime_expedition) AS ship_day")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(cutoff_at IS NULL) AS no_cutoff"),
        F.expr(f"count_if({missed_cutoff()}) AS missed"),
        F.expr(
            f"count_if({missed_cutoff(FORMER_GRACE_MINUTES)}) AS missed_over_{FORMER_GRACE_MINUTES}"
        ),
    )
    upsert_writer = foreach_batch_writer(
        counts_df,
        lambda batch_df, _: upsert(table, batch_df, ("code_entrepot", "ship_day")),
    )
    pace.run(spark, target, cutoff_misses=upsert_writer.outputMode("update"))
    return table.read()


def stream_order_status(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's current status, and when it was first flagged late, from incremental extracts.

    The stored status is merged with each micro-batch as one more row of its order. All state therefore
    lives in the table, and the streaming query is stateless.
    """
    target = target or new_scratch_path(spark, "order-status")
    table = DatedTable(spark, f"{target}/order_status", ORDER_MONTH)
    status_updates_df = filter_valid_updates(
        pace.read(spark, source_dir, "staging_updates")
    ).select(
        *ORDER_KEY,
        "extract_ts",
        first_matching_label(**STATUSES).alias("status"),
        F.expr(f"if({STATUSES['late']}, extract_ts, NULL) AS first_late_ts"),
    )
    merge_writer = foreach_batch_writer(
        status_updates_df,
        lambda batch_df, _: merge_keys(table, batch_df, ORDER_KEY, _current_statuses),
    )
    pace.run(spark, target, order_status=merge_writer)
    return table.read()


def stream_promise_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the promise job as a stream and return the main columns of the published table.

    A new row can change the verdict of earlier rows in the same order. Each micro-batch is therefore first
    appended to `<target>/received`, and the affected orders are then republished from all their received rows.
    The reference time and the other sources are fixed at startup; restart the job to refresh them.
    """
    target = target or new_scratch_path(spark, "promise")
    received_table = DatedTable(spark, f"{target}/received", ORDER_MONTH)
    published_table = get_published_table(spark, target)
    lookups = Lookups.read(spark, source_dir, run).computed()

    def republish_orders(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = KeySet(batch_df, ORDER_KEY)
        order_rows_df = _ingest_batch(received_table, batch_df, batch_id, affected_keys)
        batch_lookups = replace(
            lookups,
            reservations=materialize(
                affected_keys.matching_on(lookups.reservations, ["num_cmd"])
            ),
        )
        published_df = build_published_rows(order_rows_df, batch_lookups, run)
        replace_keys(
            published_table,
            affected_keys,
            published_df,
            dated_like=order_rows_df.filter(run.in_window),
        )

    stream_df = pace.read(spark, source_dir, "staging_lines")
    pace.run(spark, target, published=foreach_batch_writer(stream_df, republish_orders))
    return published_table.read().select(
        *ROW_ID_COLUMNS,
        "date_liv_initiale",
        *EVIDENCE_COLUMNS,
        "responsabilite",
        LATE_MEASURE,
        LATE_ORDER_ID,
    )


def _ingest_batch(
    received_table: DatedTable,
    batch_df: DataFrame,
    batch_id: int,
    affected_keys: KeySet,
) -> DataFrame:
    """Append a micro-batch unless it is already committed, and return all received rows of the affected orders.

    The newly written files contain only those orders, so only the existing files need filtering.
    """
    if received_table.notes.get("last_batch") == batch_id:
        return affected_keys.stored_in(received_table)
    existing_files = received_table.files()
    existing_df = affected_keys.stored_in(received_table) if existing_files else None
    received_table.write(batch_df, dated_like=batch_df, last_batch=batch_id)
    new_df = received_table.read_files(received_table.files() - existing_files)
    return new_df if existing_df is None else new_df.unionByName(existing_df)


def _current_statuses(sightings: DataFrame) -> DataFrame:
    """Return each order's highest-priority status in its latest extract, and when it was first flagged late."""
    priority = -F.array_position(F.lit(list(STATUSES)), F.col("status"))
    return (
        sightings.groupBy(*ORDER_KEY)
        .agg(
            F.max(F.struct("extract_ts", priority, "status")).alias("newest"),
            F.min("first_late_ts").alias("first"),
        )
        .selectExpr(
            *ORDER_KEY, "newest.extract_ts", "newest.status", "first AS first_late_ts"
        )
    )
