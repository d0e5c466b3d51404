"""Apply incremental extracts to the staging table. An extract replaces all earlier rows of its orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.columns import (
    ORDER_KEY,
    ORDER_KEY_BY_DATE,
    ORDER_KEY_BY_NUMBER,
    ROW_ID_COLUMNS,
    all_not_null,
)
from pledgeline.operators.groups import with_group_aggregates
from pledgeline.operators.merge import KeySet, append_new_rows, merge_keys
from pledgeline.session import run_concurrently
from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

# The order date is part of the order key, so an order never moves between these partitions.
ORDER_MONTH = DatePartitioning(
    "order_month", "date_cre_cmd", clustered_by=ORDER_KEY_BY_DATE
)
EXTRACT_MONTH = DatePartitioning("extract_month", "extract_ts")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with no nulls in their order key."""
    return updates.filter(all_not_null(ORDER_KEY))


def quarantine_updates(updates: DataFrame, path: str) -> None:
    """Append updates with an incomplete order key to the quarantine table at `path`."""
    append_new_rows(
        DatedTable(updates.sparkSession, path, EXTRACT_MONTH),
        updates.filter(f"NOT {all_not_null(ORDER_KEY)}"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the rows from each order's latest extract. A null `extract_ts` is treated as oldest."""
    with_latest_ts = with_group_aggregates(
        versions, ORDER_KEY_BY_NUMBER, _newest="max(extract_ts)"
    )
    return with_latest_ts.filter("extract_ts <=> _newest").drop("_newest")


def current_updates(updates: DataFrame) -> DataFrame:
    """Return the latest staging rows for each updated order."""
    return get_latest_versions(filter_valid_updates(updates)).drop("extract_ts")


def record_and_filter_latest(watermarks: DatedTable, updates: DataFrame) -> DataFrame:
    """Record each order's latest extract timestamp in `watermarks`, and return the updates that match it.

    Extracts older than one seen in any previous run are dropped. Extracts with the same timestamp are
    returned again, so a run that failed after this step can be retried.
    """
    times = filter_valid_updates(updates).select(*ORDER_KEY, "extract_ts")
    merge_keys(
        watermarks,
        times,
        ORDER_KEY,
        lambda df: df.groupBy(*ORDER_KEY).agg(F.max("extract_ts").alias("extract_ts")),
    )
    return KeySet(
        KeySet(times, ORDER_KEY).stored_in(watermarks), times.columns
    ).matching(updates)


def apply_updates(staging: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the staging rows with the updates applied, without writing or deduplicating them."""
    return (
        KeySet(filter_valid_updates(updates), ORDER_KEY)
        .others(staging)
        .unionByName(current_updates(updates))
    )


def load_staging(table: DatedTable, staging: DataFrame) -> None:
    """Initialize the table with deduplicated staging rows. Do nothing if it already exists."""
    if not table.exists:
        table.write(
            staging.distinct().withColumn(
                "extract_ts", F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
            )
        )


def merge_extracts(table: DatedTable, updates: DataFrame) -> None:
    """Merge extracts into the stored staging table. An older extract never overwrites a newer one."""
    merge_keys(
        table,
        filter_valid_updates(updates),
        ORDER_KEY,
        lambda versions: get_latest_versions(versions).distinct(),
    )


def staging_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the extracts into `<target>/staging` and return the table's main columns.

    Updates with an incomplete order key go to `<target>/quarantine`.
    """
    target = target or new_scratch_path(spark, "staging")
    table = DatedTable(spark, f"{target}/staging", ORDER_MONTH)
    updates = read_table(spark, source_dir, "staging_updates")
    run_concurrently(
        spark,
        lambda: load_staging(table, read_table(spark, source_dir, "staging_lines")),
        lambda: quarantine_updates(updates, f"{target}/quarantine"),
    )
    merge_extracts(table, updates)
    return table.read().select(
        *ROW_ID_COLUMNS,
        "top_annulation",
        "top_retard_expedito",
        "datetime_expedition",
        "datetime_livraison",
        "extract_ts",
    )
