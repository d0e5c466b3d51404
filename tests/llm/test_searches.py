from itertools import product
from math import inf, nan

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pledgeline.llm.block_max import (
    TOP_INNER_PRODUCTS_SQL,
    BlockIndex,
    quantised,
    choose_query_block_count,
    top_inner_products,
    top_k,
    iter_range_waves,
)
from pledgeline.llm.curve_search import (
    CurveConfig,
    hilbert_keys,
    nearest_embeddings,
    nearest_neighbours,
)
from tests.llm.support import make_embeddings
from tests.support import assert_same_rows

INVALID_EMBEDDINGS = [
    (None, [1.0, 1.0]),
    (900, None),
    (901, [1.0, None]),
    (902, [nan, 1.0]),
    (903, [1.0, -inf]),
]


def brute_force(vectors, query_ids, score_fn, k=5):
    for query_id in query_ids:
        ranked = sorted(
            (-score_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def inner_product(one, other):
    return max(min(sum(a * b for a, b in zip(one, other)), 2**63 - 1), -(2**63))


def cosine(one, other):
    return float(np.dot(one, other) / np.sqrt(np.dot(one, one) * np.dot(other, other)))


def recall(results, vectors, query_ids):
    assert len(results) == 5 * len(query_ids)
    assert [row.score for row in results] == pytest.approx(
        [cosine(vectors[row[0]], vectors[row[2]]) for row in results], rel=1e-13
    )
    ground_truth = {(row[0], row[2]) for row in brute_force(vectors, query_ids, cosine)}
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


class TestExactSearch:
    def test_sample_embeddings_match_reference_sql(self, spark, sample_data):
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_data}/sf0.1/embeddings.parquet'"
        )
        assert_same_rows(
            top_inner_products(spark, f"{sample_data}/sf0.1"),
            connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall(),
        )

    @pytest.mark.parametrize("magnitude", [1, 10**4, 3 * 10**9])
    def test_many_ranges_with_ties_uneven_lengths_and_large_weights_match_brute_force(
        self, spark, magnitude
    ):
        rng = np.random.default_rng(10)
        vectors = {
            n: (magnitude * rng.integers(-2, 3, n % 5) + rng.integers(0, 2)).tolist()
            for n in range(300)
        }
        df = make_embeddings(
            spark,
            [
                *vectors.items(),
                (3, vectors[3]),
                (None, [1]),
                (900, None),
                (903, [None]),
            ],
            "long",
        )
        results = top_k(
            df, df.filter("vec_id % 3 = 0"), block_rows=4, range_rows=70, query_rows=40
        )
        assert_same_rows(results, brute_force(vectors, range(0, 300, 3), inner_product))

    def test_queries_are_split_only_to_fit_in_memory_or_increase_parallelism(self):
        assert (
            choose_query_block_count(
                queries=2_000_000, ranges=6_000, tasks=4_000, query_rows=20_000
            )
            == 100
        )
        assert (
            choose_query_block_count(
                queries=20_000, ranges=2, tasks=16, query_rows=20_000
            )
            == 8
        )
        assert (
            choose_query_block_count(
                queries=1_000, ranges=2, tasks=4_000, query_rows=20_000
            )
            == 2
        )
        assert (
            choose_query_block_count(queries=0, ranges=1, tasks=8, query_rows=20_000)
            == 1
        )

    def test_three_waves_with_duplicate_vectors_match_brute_force(self, spark):
        points = np.random.default_rng(15).integers(-3, 4, (240, 4))
        points[::3] = 3
        vectors = dict(enumerate(points.tolist()))
        df = make_embeddings(spark, vectors.items(), "long")
        assert list(iter_range_waves(60)) == [range(1), range(1, 8), range(8, 60)]
        results = top_k(df, df.filter("vec_id % 7 = 0"), block_rows=2, range_rows=4)
        assert_same_rows(results, brute_force(vectors, range(0, 240, 7), inner_product))

    def test_prunes_blocks_that_cannot_exceed_threshold_from_earlier_waves(self):
        index = BlockIndex(np.arange(800)[:, None], 8)
        assert (
            len(index.search(np.array([1]), 5, to_beat=799)[0])
            == index.blocks_scored
            == 0
        )
        assert (
            list(index.search(np.array([1]), 50, to_beat=797)[0]) == [799, 798]
            and index.blocks_scored == 1
        )

    def test_prunes_most_blocks_when_vectors_are_clustered_by_id(self):
        rng = np.random.default_rng(11)
        weights = np.repeat(
            rng.integers(-50, 50, (100, 16)), 40, axis=0
        ) + rng.integers(-3, 3, (4000, 16))
        index = BlockIndex(weights, 8)
        rows, _ = index.search(weights[1234], 5)
        assert (
            list(rows) == list(np.argsort(-weights @ weights[1234], kind="stable")[:5])
            and index.blocks_scored < 25
        )

    def test_ignores_invalid_vectors_and_handles_fewer_than_k_rows(self, spark):
        df = quantised(
            make_embeddings(
                spark, [*INVALID_EMBEDDINGS, (1, [0.5, -0.001]), (2, [0.0, 1.0])]
            )
        )
        assert_same_rows(top_k(df, df), [(1, 1, 2, -256), (2, 1, 1, -256)])
        assert (
            top_k(df.limit(0), df).collect() == top_k(df, df.limit(0)).collect() == []
        )


class TestApproximateSearch:
    @pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
    def test_hilbert_curve_visits_every_cell_once_in_unit_steps(self, dimensions, bits):
        cells = np.array(list(product(range(2**bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}

    def test_recall_on_sample_embeddings(self, spark, sample_data):
        sample = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").to_pylist()
        vectors = {row["vec_id"]: np.array(row["embedding"]) for row in sample}
        assert (
            recall(
                nearest_embeddings(spark, f"{sample_data}/sf0.1").collect(),
                vectors,
                range(0, 2000, 50),
            )
            >= 0.9
        )

    def test_narrow_window_reaches_recall_on_clustered_vectors_including_unsampled_queries(
        self, spark
    ):
        rng = np.random.default_rng(12)
        points = (
            3
            + rng.standard_normal((60, 24))[rng.integers(0, 60, 3000)]
            + 0.1 * rng.standard_normal((3000, 24))
        )
        points[::3] = points[0]
        df = make_embeddings(spark, enumerate(points.tolist()))
        results = nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), curves=CurveConfig(sample_queries=30)
        ).collect()
        assert (
            recall(results, dict(enumerate(points)), range(0, 3000, 20)) >= 0.9
            and results[0].window < 30
        )
        assert [row.vec_id for row in sorted(results) if row.query_id == 60] == [
            0,
            3,
            6,
            9,
            12,
        ]

    def test_results_are_independent_of_curve_batch_size(self, spark):
        df = make_embeddings(
            spark,
            enumerate(np.random.default_rng(14).standard_normal((1500, 24)).tolist()),
        )
        multi_batch, single_batch = (
            nearest_neighbours(
                df,
                df.filter("vec_id % 20 = 0"),
                curves=CurveConfig(3, recall=0.5, at_once=batch_size),
            )
            for batch_size in (2, 3)
        )
        assert_same_rows(multi_batch, single_batch)

    def test_ignores_invalid_vectors_and_handles_fewer_than_k_rows(self, spark):
        valid_rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [1e300]), (3, [2.0, 0.0])]
        df = make_embeddings(
            spark, [*INVALID_EMBEDDINGS, (904, [0.0, -0.0]), (905, []), *valid_rows]
        )
        expected = [
            (1, 1, 2, 0.6),
            (1, 2, 3, 0.6),
            (2, 1, 3, 1.0),
            (2, 2, 1, 0.6),
            (3, 1, 2, 1.0),
            (3, 2, 1, 0.6),
        ]
        assert_same_rows(nearest_neighbours(df, df).drop("window"), expected)
        assert (
            nearest_neighbours(df.limit(0), df).collect()
            == nearest_neighbours(df, df.limit(0)).collect()
            == []
        )
