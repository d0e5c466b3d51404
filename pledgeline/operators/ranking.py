"""Ranks and exact quantiles that never sort a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.operators.groups import join_on


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group by the SQL ordering, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task shuffles only its local
    top `n` rows per group.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")


def rank_by_count(
    df: DataFrame, count_col: str, rank_col: str, cumulative_share_col: str
) -> DataFrame:
    """Rank all rows by `count_col` descending, and add the cumulative share of the total at each rank.

    Only the distinct counts are sorted and broadcast. Counts that sum to N have at most
    sqrt(2N) + 1 distinct values, which is 1.4 million for a trillion.
    """
    running_window = f"OVER (ORDER BY {count_col} DESC)"
    total_window = f"OVER (ORDER BY {count_col} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    count_ranks = (
        df.groupBy(count_col)
        .agg(F.expr("count(*) AS _ties"))
        .selectExpr(
            count_col,
            f"sum(_ties) {running_window} - _ties + 1 AS {rank_col}",
            f"try_divide(sum(_ties * {count_col}) {running_window}, sum(_ties * {count_col}) {total_window}) AS {cumulative_share_col}",
        )
    )
    return join_on(df, F.broadcast(count_ranks), [count_col])


def with_cumulative_weight(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Prepare a histogram (one row per group and value) for `histogram_quantile`. Null values get zero weight."""
    weight_sum = f"sum(if({value_col} IS NULL, 0, {weight_col}))"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return histogram.selectExpr(
        "*",
        f"{weight_sum} OVER ({partition_by} ORDER BY {value_col}) AS _weight_so_far",
        f"{weight_sum} OVER ({partition_by}) AS _weight",
    )


def histogram_quantile(value_col: str, percent: int) -> Column:
    """Build an aggregate for the smallest value whose cumulative weight reaches `percent` of the group's total."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE _weight_so_far * 100 >= _weight * {percent:d})"
    )
