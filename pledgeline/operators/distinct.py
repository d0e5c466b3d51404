"""Full-row deduplication that shuffles only the columns needed downstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_DIGEST = "_row_digest"


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the values in `columns`.

    Spark's hash functions skip nulls, so null markers are included to distinguish (1, null) from (null, 1).
    """
    hash_args = ", ".join(f"isnull({column}), {column}" for column in columns)
    return F.expr(
        f"struct(xxhash64({hash_args}), xxhash64({', '.join(reversed(columns))})) AS {ROW_DIGEST}"
    )


def select_distinct_rows(
    df: DataFrame, dedup_cols: Sequence[str], *output_cols: str | Column
) -> DataFrame:
    """Deduplicate rows on `dedup_cols` and select `output_cols`.

    The projected rows may still contain duplicates. Equivalent to `distinct()` followed by `select`, but
    avoids shuffling wide rows and long text fields.
    """
    return df.select(*output_cols, row_digest(dedup_cols)).distinct().drop(ROW_DIGEST)
