"""Shared operator helpers for reading tables, materializing intermediate results and size-checked broadcast joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.session import step_defaults
from pledgeline.sources.scratch import materialize

# Row limit for broadcasting a narrow table (a few numbers or words per row). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# For steps whose shuffle depends on input order: lets Spark detect a retry that partitions rows differently.
ORDER_SENSITIVE_SETTINGS = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held in memory, all off-heap. The setting is not restored, because an
    operator's last step is evaluated lazily, when the caller uses the result.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def store(df: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files.

    This also lets adaptive query execution (AQE) split skewed partitions when the results are joined.
    """
    use_small_batches(df.sparkSession)
    with step_defaults(df.sparkSession, {**_STEP_SETTINGS, **(settings or {})}):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `MAX_BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is longer than any existing one, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + name


def left_join_value(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a key-value lookup table with unique keys. Return the result and the generated value column name."""
    key_col = unused_column_name(df, "key")
    value_col = unused_column_name(df, "value")
    return (
        df.join(lookup.toDF(key_col, value_col), key == F.col(key_col), "left").drop(
            key_col
        ),
        value_col,
    )


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the smallest hash of the unique `key`.

    A prefilter limits any single task to about twice that many rows.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(F.xxhash64(key))
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_rows` labelled documents, sampled by id hash.

    Null ids and labels are ignored. Duplicate ids are resolved by taking the maximum label and the maximum text.
    """
    labels_by_doc = (
        labels.select(F.col("doc_id").cast("long"), "label").dropna().groupBy("doc_id")
    )
    texts = select_doc_texts(docs)
    matched_labels = labels_by_doc.agg(F.max("label").alias("label")).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = F.broadcast(hash_sample(store(matched_labels), "doc_id", max_rows))
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
