"""Approximate metrics based on mergeable sketches, which shuffle small summaries instead of full rows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.sources.dated_table import DatedTable, DatePartitioning
from pledgeline.sources.scratch import new_scratch_path
from pledgeline.sources.tables import read_table

SKETCH_MONTH = DatePartitioning("promise_month", "promise_day")

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
DISTINCT_COUNT_BITS = 15

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000

# The count error is at most 3.5 / TRACKED_ARTICLES of the total row count.
TRACKED_ARTICLES = 10_000

# Number of intermediate tasks that merge the per-partition sketches before the final merge.
MERGE_TASKS = 256


def daily_late_sketches(staging_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of late orders and late containers for each promise day."""
    # The free-text field goes last to prevent order key collisions. The prefix ensures empty container IDs are counted.
    order_key = "string(date_cre_cmd) || '/' || string(num_cmd) || '/' || num_ett"
    container_key = "'/' || id_unique_contenant"
    return (
        staging_df.filter("retard_non_annule > 0 AND date_liv_initiale IS NOT NULL")
        .selectExpr(
            "date_liv_initiale AS promise_day",
            f"{order_key} AS orders",
            f"{container_key} AS containers",
        )
        .groupBy("promise_day")
        .agg(
            *(
                F.hll_sketch_agg(name, DISTINCT_COUNT_BITS).alias(name)
                for name in ("orders", "containers")
            )
        )
    )


def approx_late_order_counts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the daily sketches and merge them to estimate late order and container counts, monthly and overall."""
    table = DatedTable(
        spark, target or new_scratch_path(spark, "late-sketches"), SKETCH_MONTH
    )
    table.write(
        daily_late_sketches(read_table(spark, source_dir, "staging_lines")),
        replacing=table.periods,
    )
    return (
        table.read()
        .withColumn(
            "promise_period",
            F.expr("explode(array(left(string(promise_day), 7), 'all'))"),
        )
        .groupBy("promise_period")
        .agg(
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS late_orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(containers)) AS late_containers"),
        )
    )


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 minutes from order validation to delivery, per warehouse and reservation type."""
    group_keys = ("code_entrepot", "type_reservation")
    return (
        read_table(spark, source_dir, "staging_lines")
        .filter("datetime_livraison >= date_valid_cmd")
        .selectExpr(
            *group_keys,
            "(datetime_livraison - date_valid_cmd) div INTERVAL 1 MINUTE AS minutes",
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            *group_keys,
            "n_rows",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_heavy_late_articles(
    spark: SparkSession, source_dir: str, share: float = 0.005
) -> DataFrame:
    """Return articles that account for at least `share` of all late lines (heavy hitters), with estimated counts.

    The threshold is 10% below `share`. This margin far exceeds the sketch's error bound, so no qualifying
    article is missed and no article below 80% of `share` is returned.
    """
    threshold = 0.9 * share
    max_items = max(TRACKED_ARTICLES, ceil(50 / share))
    return (
        read_table(spark, source_dir, "staging_lines")
        .filter("retard_non_annule > 0 AND num_art IS NOT NULL")
        .selectExpr("num_art", f"spark_partition_id() % {MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(num_art, {max_items}) AS sketch"),
            F.expr("count(*) AS n_rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches to merge.
        .groupBy(F.lit("all").alias("merger"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.expr("sum(n_rows) AS total_late_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / threshold)})) AS (num_art, late_rows)",
            "total_late_rows",
        )
        .filter(f"late_rows >= double({threshold}) * total_late_rows")
    )
