"""The insults in these tests are made-up words."""

from random import Random

import numpy as np
import pytest

from pledgeline.llm.toxicity import Ftrl, drop_toxic, fit_toxicity, toxicity_scores
from tests.llm.support import make_documents, random_text, table


def test_single_step_matches_published_ftrl_update():
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=2)
    z = np.array([-3.0, 0.5, 7.0])
    n = np.array([4.0, 0.0, 1.0])
    assert list(learner.weights(z, n)) == [0.25, 0, -1]
    learner.learn(z, n, np.array([0, 1]), 1)
    gradient = 1 / (1 + np.exp(-0.25)) - 1
    assert n == pytest.approx([4 + gradient**2, gradient**2, 1])
    assert z == pytest.approx(
        [-3 + gradient - (np.sqrt(n[0]) - 2) / 0.5 * 0.25, 0.5 + gradient, 7]
    )


def test_sharded_training_learns_sparse_model_for_toxic_skip_gram(spark):
    rng = Random(6)

    def make_text(is_toxic):
        first, second = ("grob", "snarf") if is_toxic else ("snarf", "grob")
        return f"{random_text(rng, 10, 900)} {first} {random_text(rng, 1)} {second} {random_text(rng, 10, 900)}"

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(3000)]
    edge_cases = [
        (None, make_text(False)),
        (-1, None),
        (-2, ""),
        rows[1],
        (-3, random_text(rng, 100_000)),
    ]
    docs = make_documents(
        spark,
        [*rows, *edge_cases, (-4, random_text(rng, 100_000) + " GROB, you snarf!")],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(2500)] + [
        (None, 1),
        (-1, 0),
        (2, None),
        (5, 0),
    ]
    model = fit_toxicity(
        docs, table(spark, labels, "doc_id long, toxic int"), shard_examples=1000
    )

    assert 0 < len(model.weights) < 300
    non_toxic = drop_toxic(docs, model)
    assert non_toxic.dtypes == docs.dtypes
    expected = [doc_id for doc_id, _ in rows if doc_id % 5] + [
        doc_id for doc_id, _ in edge_cases
    ]
    assert sorted((row.doc_id for row in non_toxic.collect()), key=str) == sorted(
        expected, key=str
    )


def test_holdout_meets_precision_and_recall_without_label_leakage(
    spark, sample_data, tmp_path
):
    labels = spark.read.parquet(str(sample_data / "sf0.1" / "labels.parquet"))
    flip_holdout_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flip_holdout_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        sample_data / "sf0.1" / "documents.parquet"
    )
    scores = (
        toxicity_scores(spark, str(tmp_path)).join(labels, "doc_id", "left").toPandas()
    )
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].dropna()
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8


@pytest.mark.parametrize(
    ("rows", "toxic"), [([], 1), ([(1, "calm"), (2, None)], 0), ([(1, None)], 1)]
)
def test_returns_scores_with_insufficient_training_data(spark, rows, toxic):
    docs = make_documents(spark, rows)
    model = fit_toxicity(
        docs, table(spark, [(1, toxic)], "doc_id long, toxic int"), rounds=1
    )
    assert [row[0] for row in docs.select(model.score(spark, "text")).collect()] == [
        toxic / 2
    ] * len(rows)
