"""Exact top-k search by integer inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
Each vector dimension is a term. Documents with consecutive ids form a block that stores each term's minimum and
maximum weight, giving an upper bound on a query's scores in that block. Blocks are scored through their forward
index in descending order of upper bound, stopping at the first bound below the query's k-th score.

Spark range-partitions the documents by id and searches the ranges against query blocks in waves of growing size.
Each query's current k-th score is its pruning threshold for the next wave, so a range only returns hits that improve
on earlier waves. Pruning is effective for sparse vectors or when nearby ids have similar vectors, not for random ones.
"""

from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import store
from pledgeline.llm.vectors import (
    as_matrix,
    rank_top_k,
    search_tiles,
    load_vectors_and_queries,
    select_valid_vectors,
)

# Query blocks of this size or smaller are not split further just to increase parallelism.
_SMALL_QUERY_BLOCK = 512

# Each wave multiplies the total number of ranges searched by this factor.
_WAVE_GROWTH = 8

# Reference query for validating `top_inner_products` with DuckDB on small datasets.
TOP_INNER_PRODUCTS_SQL = """
WITH terms AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY sum(q.weight * d.weight) DESC, d.vec_id)::INT AS rank,
    d.vec_id, sum(q.weight * d.weight)::BIGINT AS score
FROM terms q
JOIN terms d USING (term)
WHERE q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
GROUP BY q.vec_id, d.vec_id
QUALIFY rank <= 5
"""


class BlockIndex:
    """Forward index of document term weights, with each term's maximum and minimum per block."""

    def __init__(self, weights: np.ndarray, block_rows: int):
        self._count = len(weights)
        self._block_rows = block_rows
        num_blocks = ceil(self._count / block_rows)
        padded = weights.take(np.arange(num_blocks * block_rows), axis=0, mode="clip")
        self._forward = padded.reshape(num_blocks, block_rows, -1)
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self.blocks_scored = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_row: int = -1,
        to_beat: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` rows scoring above `to_beat`, breaking ties by lowest index."""
        threshold = -inf if to_beat is None else to_beat
        upper_bounds = _clip_to_int64(
            self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(query, 0)
        )
        candidate_blocks = np.flatnonzero(upper_bounds > threshold)
        pending_blocks = candidate_blocks[np.argsort(-upper_bounds[candidate_blocks])]
        rows = np.empty(0, np.intp)
        scores = np.empty(0, query.dtype)
        batch_size = 1
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            self.blocks_scored += len(blocks)
            new_rows = (
                blocks[:, None] * self._block_rows + np.arange(self._block_rows)
            ).ravel()
            new_scores = _clip_to_int64(
                self._forward[blocks].reshape(len(new_rows), -1) @ query
            )
            is_candidate = (
                (new_rows < self._count)
                & (new_rows != excluded_row)
                & (new_scores > threshold)
            )
            if len(rows) == k:
                is_candidate &= new_scores >= scores[-1]
            rows = np.append(rows, new_rows[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_idx = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_idx], scores[top_idx]
            if len(rows) == k:
                # A block whose upper bound equals the k-th score may still win the tie-break.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 4
        return rows, scores


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Drop invalid vectors and quantise each component `x` to `floor(scale * x)`, saturating at 64 bits."""
    return select_valid_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(scale * x))
    )


def top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 8,
    range_rows: int = 16_384,
    query_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` documents by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `embedding`. Ties are broken by smallest id and self-matches are
    excluded. A query returns fewer than `k` results only if there are too few documents. Rows with a null id,
    vector or component are dropped. Duplicate ids keep their lexicographically greatest vector. Shorter vectors
    are zero-padded, and scores saturate at 64 bits.
    Each task holds about `range_rows` documents and up to about `query_rows` queries in memory.
    """
    (documents, num_docs, dim), (queries, num_queries, query_dim) = (
        _deduplicate_vectors(documents),
        _deduplicate_vectors(queries),
    )
    dim = max(dim, query_dim, 1)
    partitioned_docs = documents.repartitionByRange(
        max(1, ceil(num_docs / range_rows)), "vec_id"
    )
    documents = store(partitioned_docs.withColumn("part", F.spark_partition_id()))
    num_partitions = (documents.agg(F.max("part")).first()[0] or 0) + 1

    def search_range(doc_batch: pa.Table, query_batch: pa.Table) -> pa.Table:
        doc_ids = doc_batch["vec_id"].to_numpy()
        query_ids = query_batch["query_id"].to_numpy()
        doc_weights, query_weights = _cast_to_exact_dtype(
            as_matrix(doc_batch["embedding"], dim), as_matrix(query_batch["query"], dim)
        )
        index = BlockIndex(doc_weights, block_rows)
        row_by_id = dict(zip(doc_ids.tolist(), range(len(doc_ids))))
        search_args = zip(query_ids, query_weights, query_batch["to_beat"].to_pylist())
        hit_rows, scores = zip(
            *(
                index.search(query, k, row_by_id.get(query_id, -1), threshold)
                for query_id, query, threshold in search_args
            )
        )
        return pa.table(
            {
                "query_id": np.repeat(query_ids, list(map(len, hit_rows))),
                "vec_id": doc_ids[np.concatenate(hit_rows)],
                "score": np.concatenate(scores).astype(np.int64),
            }
        )

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_hits = queries.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
    )
    for wave in iter_range_waves(num_partitions):
        # Later waves have larger ids and lose tie-breaks, so they must strictly exceed the k-th score.
        kth_scores = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS to_beat"
        )
        probes = queries.toDF("query_id", "query").join(kth_scores, "query_id", "left")
        hits = search_tiles(
            documents.filter(F.col("part").between(wave[0], wave[-1])),
            probes.selectExpr("*", f"explode(sequence({wave[0]}, {wave[-1]})) AS part"),
            len(wave),
            choose_query_block_count(num_queries, len(wave), tasks, query_rows),
            search_range,
        )
        top_hits = store(rank_top_k(hits.union(top_hits.drop("rank")), k))
    return top_hits


def iter_range_waves(ranges: int) -> Iterator[range]:
    """Yield all range partition ids in ascending order, in waves of geometrically increasing size."""
    start, end = 0, 1
    while start < ranges:
        yield range(start, min(end, ranges))
        start, end = end, end * _WAVE_GROWTH


def choose_query_block_count(
    queries: int, ranges: int, tasks: int, query_rows: int
) -> int:
    """Return the smallest number of query blocks that fit in memory and provide enough parallelism for `tasks`.

    The count is minimised because each query block requires a shuffle of all documents.
    """
    blocks_for_parallelism = min(
        ceil(tasks / ranges), ceil(queries / _SMALL_QUERY_BLOCK)
    )
    return max(1, ceil(queries / query_rows), blocks_for_parallelism)


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five matches by inner product for every 50th embedding, quantised with a scale of 256."""
    return top_k(*map(quantised, load_vectors_and_queries(spark, source_dir)))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop rows with nulls and deduplicate by id. Return the vectors, their count and their maximum dimension."""
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    non_null = typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)"
    )
    deduplicated = store(
        non_null.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
    num_rows, dim = deduplicated.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return deduplicated, num_rows, dim or 0


def _cast_to_exact_dtype(
    doc_weights: np.ndarray, query_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that computes scores and bounds without rounding or overflow."""
    score_bound = (
        np.abs(doc_weights.astype(float)).max()
        * np.abs(query_weights.astype(float)).sum(axis=1).max()
    )
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
    return doc_weights.astype(dtype), query_weights.astype(dtype)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-(2**63), 2**63 - 1) if scores.dtype == object else scores
