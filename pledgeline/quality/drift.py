"""Drift detection for upstream flags. A flag that stops being set or changes meaning silently skews attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.plans.facts import distinct_lines
from pledgeline.sources.schemas import STAGING_LINES
from pledgeline.sources.tables import read_table

FLAGS = tuple(
    name
    for name, dtype in STAGING_LINES.items()
    if name.startswith(("top_", "cause_", "retard_")) and dtype in ("int", "bigint")
)


def staging_flag_drift(
    spark: SparkSession, source_dir: str, base_months: int = 12
) -> DataFrame:
    """Return counts per flag and promise month, with a z-score of the flag's rate against the preceding months.

    The score is null if the baseline is empty, or if the flag was always or never set across both periods.
    """
    promised_df = read_table(spark, source_dir, "staging_lines").filter(
        "date_liv_initiale IS NOT NULL"
    )
    flag_counts_sql = ", ".join(
        f"named_struct('flag_name', '{flag}', 'n_null', count_if({flag} IS NULL), 'n_set', count_if({flag} > 0))"
        for flag in FLAGS
    )
    # Aggregate to one row per month before unpivoting the flags.
    monthly_df = (
        distinct_lines(promised_df, "date_liv_initiale", *FLAGS)
        .groupBy(F.trunc("date_liv_initiale", "month").alias("promise_month"))
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"array({flag_counts_sql}) AS flags"))
    )
    baseline_window = f"""OVER (PARTITION BY flag_name ORDER BY 12 * year(promise_month) + month(promise_month)
                 RANGE BETWEEN {base_months:d} PRECEDING AND 1 PRECEDING)"""
    pooled_rate = "((n_set + base_set) / (n_rows + base_rows))"
    z_score = f"(n_set / n_rows - base_set / base_rows) / sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_rows + 1 / base_rows))"
    return (
        monthly_df.selectExpr("promise_month", "n_rows", "inline(flags)")
        .selectExpr(
            *("flag_name", "promise_month", "n_rows", "n_null", "n_set"),
            f"coalesce(sum(n_rows) {baseline_window}, 0) AS base_rows",
            f"coalesce(sum(n_set) {baseline_window}, 0) AS base_set",
        )
        .withColumn(
            "drift_score",
            F.expr(
                f"if(base_rows > 0 AND {pooled_rate} NOT IN (0, 1), {z_score}, NULL)"
            ),
        )
    )
