"""Synthetic documents and embeddings for the corpus operator tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "size label score spans rate copy profile set_id row_key text_key item bin count part first run _key".split()


def words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "abcdeéghij")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def random_text(rng: Random, count: int, vocab_size: int = 10**6) -> str:
    return " ".join(words(rng, count, vocab_size))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a cached DataFrame with at most three partitions and `CONFLICTING_COLUMNS` appended."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
    ).cache()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")
