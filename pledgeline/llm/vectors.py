"""Helpers shared by both vector searches: validation, matrix conversion, bounded-size tiling and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgeline.llm.steps import read

# In a self-search, rows whose id is divisible by this value are used as queries.
QUERY_STRIDE = 50


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as doubles) from rows with a non-null id and only finite components."""
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def load_vectors_and_queries(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all embeddings and the subset used as queries."""
    vectors = read(spark, source_dir, "embeddings")
    return vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def search_tiles(
    df: DataFrame,
    queries: DataFrame,
    partitions: int,
    buckets: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run `search` on the vectors and queries of each `part`, returning hits (`query_id`, `vec_id`, `score`).

    Each partition's queries are hashed into `buckets` groups, so both inputs to a call are bounded in size.
    Scores have the same type as the vector components.
    """
    spark = df.sparkSession
    score_type = df.schema["embedding"].dataType.elementType.simpleString()

    def search_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if len(tile_vectors) and len(tile_queries):
            return search(tile_vectors.sort_by("vec_id"), tile_queries)
        scores = pa.array([], tile_vectors.schema.field("embedding").type.value_type)
        return pa.table(
            {
                "query_id": pa.array([], pa.int64()),
                "vec_id": pa.array([], pa.int64()),
                "score": scores,
            }
        )

    # Set the task count explicitly: AQE sizes partitions by bytes and would underestimate the compute cost.
    num_tasks = min(
        4 * partitions * buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    df = df.selectExpr(
        "bigint(part) AS part",
        f"explode(sequence(0L, {buckets - 1})) AS lane",
        "vec_id",
        "embedding",
    )
    queries = queries.selectExpr(
        "bigint(part) AS part",
        f"pmod(xxhash64(query_id), {buckets}) AS lane",
        *queries.drop("part").columns,
    )
    df, queries = (
        side.repartition(num_tasks, "part", "lane").groupBy("part", "lane")
        for side in (df, queries)
    )
    return df.cogroup(queries).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query with their `rank`, breaking ties by smallest id.

    Each task keeps only its local top `k` before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
