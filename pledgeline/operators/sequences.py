"""Operations on time-ordered rows, for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.times import truncate_to_hour
from pledgeline.operators.groups import (
    Groups,
    transform_by_group_size,
    join_on,
    with_group_aggregates,
)


def earliest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each group's distinct rows with the earliest `time_col`. Nulls sort first, and all ties are kept."""
    # Wrap in a struct so that null is the smallest value; a plain min() would ignore it.
    with_min_time = with_group_aggregates(df, keys, _first=f"min(struct({time_col}))")
    return (
        with_min_time.filter(f"{time_col} <=> _first.{time_col}")
        .drop("_first")
        .distinct()
    )


def min_over_later_times(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group and timestamp, with the minimum `value_col` at any strictly later time as `output_col`.

    Keys and timestamps must not be null. To bound partition sizes, one window covers the timestamps
    within a single hour, and a second covers one row per hour.
    """

    def min_after(partition_cols: Sequence[str], order_col: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"min(_least) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} DESC {frame})"

    hour_keys = ("_hour", *keys)
    per_timestamp = (
        df.groupBy(*keys, time_col)
        .agg(F.min(value_col).alias("_least"))
        .withColumn("_hour", truncate_to_hour(time_col))
    )
    per_hour = per_timestamp.groupBy(*hour_keys).agg(F.min("_least").alias("_least"))
    return join_on(
        per_timestamp.selectExpr(
            *hour_keys, time_col, f"{min_after(hour_keys, time_col)} AS _this_hour"
        ),
        per_hour.selectExpr(*hour_keys, f"{min_after(keys, '_hour')} AS _later_hours"),
        hour_keys,
    ).selectExpr(*keys, time_col, f"least(_this_hour, _later_hours) AS {output_col}")


def summarize_value_changes(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per group whose value changes across its distinct (`time_col`, `value_col`) pairs.

    Outputs `n_changes`, `n_values`, `first_value`, `first_at`, `last_value` and `last_at`. Timestamp
    ties are ordered by value. Inputs must not be null. Rows are aggregated per timestamp, then per
    hour, so only the hourly summaries are merged for each group.
    """

    def summarize(subset: DataFrame, groups: Groups) -> DataFrame:
        with_bounds = groups.with_totals(
            subset, keys, _low=f"min({value_col})", _high=f"max({value_col})"
        )
        pairs = (
            with_bounds.filter("_low <> _high")
            .select(*keys, time_col, value_col)
            .distinct()
        )
        per_timestamp = pairs.groupBy(*keys, F.col(time_col).alias("first_at")).agg(
            F.min(value_col).alias("first_value"),
            F.max(value_col).alias("last_value"),
            F.expr("count(*) - 1 AS n_changes"),
        )
        per_timestamp = per_timestamp.withColumns(
            {"last_at": F.col("first_at"), "_hour": truncate_to_hour("first_at")}
        )
        per_group = _merge_segments(
            _merge_segments(per_timestamp, (*keys, "_hour")), keys
        )
        return join_on(
            per_group,
            pairs.groupBy(*keys).agg(F.count_distinct(value_col).alias("n_values")),
            keys,
        )

    return transform_by_group_size(
        df.select(*keys, time_col, value_col), keys, summarize
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive timeline segments, counting a change at each boundary where the value differs."""
    boundary_changed = f"lag(last_value) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_at) <> first_value"
    return (
        segments.withColumn("_seam", F.expr(boundary_changed))
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_changes) + count_if(_seam) AS n_changes"),
            F.expr("min_by(first_value, first_at) AS first_value"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max_by(last_value, last_at) AS last_value"),
            F.expr("max(last_at) AS last_at"),
        )
    )
