"""Approximate nearest neighbour search by cosine similarity, using multiple shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling Curves" (2001).
Each curve applies a low-dimensional random projection and a shift, then sorts the vectors by Hilbert key.
Spark range-partitions the sorted keys and splits them into pages. Each query is compared with the pages in a window
around its key on every curve, and the candidates from all curves are merged and ranked by exact cosine similarity.

The required window size depends on the data, so it is calibrated: brute-force search provides the ground truth for
a sample of queries, and the smallest window that reaches the target recall is used. For clustered vectors, only a
small fraction of the table is scanned. For unstructured vectors most of it is, and the search is no faster
than brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import hash_sample, store
from pledgeline.llm.vectors import (
    as_matrix,
    rank_top_k,
    search_tiles,
    load_vectors_and_queries,
    select_valid_vectors,
)

# Maximum number of rows and approximate number of queries that a task compares at once.
_PAGE_ROWS = 2048
_QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class CurveConfig:
    """Settings for `count` Hilbert curves, each over a random projection to `dimensions` dimensions.

    The curves are fitted on at most `sample_rows` vectors, and the window is calibrated on at most
    `sample_queries` queries to reach the target `recall`. Each curve shuffles all vectors, so only
    `at_once` curves are searched at a time to limit disk usage.
    """

    count: int = 12
    dimensions: int = 12
    recall: float = 0.96
    sample_rows: int = 4096
    sample_queries: int = 256
    seed: int = 0
    at_once: int = 2

    def keys(self, vectors: np.ndarray, mean: np.ndarray, std: float) -> np.ndarray:
        """Compute the Hilbert key of each unit vector on each curve, returning one row per curve."""
        rng = np.random.default_rng(self.seed)
        dimensions = min(self.dimensions, len(mean), 63)
        bits = min(63 // dimensions, 16)
        keys = []
        for _ in range(self.count):
            projection = np.linalg.qr(rng.standard_normal((len(mean), dimensions)))[0]
            shifted = (vectors - mean) @ projection / std + rng.uniform(
                -0.25, 0.25, dimensions
            )
            # Approximate the normal CDF so that vectors are distributed roughly uniformly across cells.
            uniform_coords = (1 + np.tanh(0.85 * shifted)) / 2
            keys.append(
                hilbert_keys(
                    np.minimum(uniform_coords * 2**bits, 2**bits - 1).astype(np.int64),
                    bits,
                )
            )
        return np.stack(keys)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert key of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code, decoded as they are appended.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding`. The output has `query_id`, `rank`, `vec_id`, the exact cosine
    similarity as `score`, and the `window` size used.

    Ties are broken by smallest id and self-matches are excluded. A query returns fewer than `k` results only if
    there are too few vectors. Rows with a null id or a null, zero or non-finite vector are dropped. Duplicate ids
    keep their lexicographically greatest vector. Shorter vectors are zero-padded. Among identical vectors, only
    the `k + 1` smallest ids can be returned, so only those are indexed. Identical queries are searched once.
    """
    ranked_duplicates = _deduplicate_vectors(vectors).selectExpr(
        "*", "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    rows = store(ranked_duplicates.filter(f"copy <= {k + 1}").drop("copy"))
    all_queries = store(_deduplicate_vectors(queries).toDF("asker", "query"))
    unique_queries = store(
        all_queries.groupBy("query")
        .agg(F.min("asker").alias("query_id"))
        .select("query_id", "query")
    )
    points = rows.withColumn("is_row", F.lit(True)).union(
        unique_queries.withColumn("is_row", F.lit(False))
    )
    num_rows, dim = points.agg(F.count_if("is_row"), F.max(F.size("embedding"))).first()
    if not num_rows:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double, window long"
        )

    positions = _compute_curve_positions(points, num_rows, dim, curves)
    row_positions = positions.filter("is_row").select("vec_id", "curve", "place")
    query_positions = positions.filter("NOT is_row").selectExpr(
        "vec_id AS query_id", "curve", "place AS query_place"
    )
    window = max(
        k + 1,
        _calibrate_window(
            rows, unique_queries, row_positions, query_positions, dim, k, curves
        ),
    )

    page_rows = min(max(window // 2, 32), _PAGE_ROWS)
    num_pages = ceil(num_rows / page_rows)
    start = f"greatest(query_place - {window}, 0)"
    end = f"least(query_place + {window}, {num_rows - 1})"
    probes = store(
        query_positions.selectExpr(
            "*",
            f"explode(sequence({start} div {page_rows}, {end} div {page_rows})) AS page",
        ).selectExpr("query_id", f"curve * {num_pages} + page AS part")
    )
    max_queries_per_page = (
        probes.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    )
    row_partitions = row_positions.groupBy("vec_id").agg(
        F.expr(
            f"sort_array(collect_list(curve * {num_pages} + place div {page_rows})) AS parts"
        )
    )
    index = store(rows.join(row_partitions, "vec_id"))

    def search_curve_batch(first_curve: int) -> DataFrame:
        batch_rows = index.withColumn(
            "part", F.explode(F.slice("parts", first_curve + 1, curves.at_once))
        )
        batch_probes = probes.filter(
            F.col("part").between(
                first_curve * num_pages, (first_curve + curves.at_once) * num_pages - 1
            )
        )
        batch_hits = search_tiles(
            batch_rows,
            batch_probes.join(unique_queries, "query_id"),
            curves.at_once * num_pages,
            ceil(max_queries_per_page / _QUERIES_PER_BLOCK),
            lambda page, query_batch: _exact_knn(page, query_batch, dim, k + 1),
        )
        return store(batch_hits)

    hits = reduce(
        DataFrame.union, map(search_curve_batch, range(0, curves.count, curves.at_once))
    )
    top_hits = store(
        rank_top_k(hits.distinct(), k + 1)
        .join(unique_queries, "query_id")
        .drop("query_id")
    )
    neighbours = (
        all_queries.join(top_hits, "query")
        .filter("asker <> vec_id")
        .withColumnRenamed("asker", "query_id")
    )
    return rank_top_k(neighbours, k).withColumn("window", F.lit(window).cast("long"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every 50th embedding."""
    return nearest_neighbours(*load_vectors_and_queries(spark, source_dir))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    non_zero = select_valid_vectors(vectors).filter("exists(embedding, x -> x <> 0)")
    return non_zero.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _scale_vectors(embeddings: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their L2 norms. Scaling by powers of two prevents overflow without rounding."""
    vectors = as_matrix(embeddings, dim)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _exact_knn(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's exact `k` nearest neighbours in `rows` by cosine similarity."""
    (vectors, norms), (query_vectors, query_norms) = _scale_vectors(
        rows["embedding"], dim
    ), _scale_vectors(queries["query"], dim)
    approx_scores = (query_vectors / query_norms) @ (vectors / norms).T
    kth = max(len(vectors) - k, 0)
    query_idx, row_idx = np.nonzero(
        approx_scores >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
    )
    # Matrix product rounding depends on position. Rescore each pair so its score is identical in every window.
    scores = np.concatenate(
        [
            (vectors[candidates] * query_vectors[i]).sum(axis=1)
            / (norms[candidates, 0] * query_norms[i])
            for i, candidates in enumerate(
                np.split(row_idx, np.flatnonzero(np.diff(query_idx)) + 1)
            )
        ]
    )
    ids = rows["vec_id"].to_numpy()[row_idx]
    top_idx = np.lexsort((ids, -scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.table(
        {
            "query_id": queries["query_id"].to_numpy()[query_idx[top_idx]],
            "vec_id": ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _compute_curve_positions(
    points: DataFrame, num_rows: int, dim: int, curves: CurveConfig
) -> DataFrame:
    """Compute the position (`place`) of each row and query on each `curve`, as the number of preceding rows."""
    sample = hash_sample(
        points.filter("is_row"), "vec_id", curves.sample_rows
    ).toArrow()
    unit_vectors = np.divide(*_scale_vectors(sample["embedding"], dim))
    mean = unit_vectors.mean(axis=0)
    std = float(np.sqrt(unit_vectors.var(axis=0).mean())) or 1.0

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(
                    np.divide(*_scale_vectors(batch["embedding"], dim)), mean, std
                )
            ):
                id_columns = {"is_row": batch["is_row"], "vec_id": batch["vec_id"]}
                yield pa.record_batch(
                    {"curve": np.full(len(keys), curve), "key": keys} | id_columns
                )

    keyed = points.mapInArrow(
        compute_curve_keys, "curve long, key long, is_row boolean, vec_id long"
    )
    partitioned = store(
        keyed.repartitionByRange(*keyed.columns).withColumn(
            "range", F.spark_partition_id()
        )
    )

    # The unpartitioned window below only processes one row per shuffle partition.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sizes = partitioned.groupBy("range").agg(F.count_if("is_row").alias("size"))
    offsets = sizes.selectExpr(
        "range",
        f"coalesce(sum(size) OVER (ORDER BY range {preceding_frame}), 0) AS offset",
    )
    local_position = f"count_if(is_row) OVER (PARTITION BY range ORDER BY {', '.join(keyed.columns)} {preceding_frame})"
    with_offsets = partitioned.join(F.broadcast(offsets), "range")
    return store(
        with_offsets.selectExpr(
            "vec_id",
            "is_row",
            "curve",
            f"offset + {local_position} - curve * {num_rows} AS place",
        )
    )


def _calibrate_window(
    rows: DataFrame,
    queries: DataFrame,
    row_positions: DataFrame,
    query_positions: DataFrame,
    dim: int,
    k: int,
    curves: CurveConfig,
) -> int:
    """Return the smallest window that reaches the target recall on a query sample, using each pair's closest curve."""
    sample = hash_sample(queries, "query_id", curves.sample_queries).toArrow()
    if not len(sample):
        return 0

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(batch, sample, dim, k + 1).to_batches()

    hits = rows.mapInArrow(
        search_brute_force, "query_id long, vec_id long, score double"
    )
    # Small enough to broadcast: at most `sample_queries * k` pairs per curve.
    ground_truth = row_positions.join(
        F.broadcast(rank_top_k(hits.filter("query_id <> vec_id"), k)), "vec_id"
    )
    pairs = query_positions.join(
        F.broadcast(ground_truth), ["query_id", "curve"]
    ).groupBy("query_id", "vec_id")
    distances = sorted(
        row.distance
        for row in pairs.agg(
            F.expr("min(abs(place - query_place)) AS distance")
        ).collect()
    )
    return distances[ceil(curves.recall * len(distances)) - 1] if distances else 0
