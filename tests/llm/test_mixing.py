from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgeline.llm.mixing import (
    TARGET_WEIGHTS,
    Mixture,
    domain_mixture,
    fit_domain_classifier,
    fit_sampling_rates,
    mix_domains,
    compute_sampling_rates,
)
from pledgeline.llm.steps import read
from tests.llm.support import make_documents, random_text, table


def compute_fitted_rates(spark, token_counts, posteriors, mixture):
    rows = [
        ((int(count), posterior.tolist()),)
        for count, posterior in zip(token_counts, posteriors)
    ]
    profiles_df = (
        spark.createDataFrame(
            rows, "profile struct<tokens: long, posterior: array<double>>"
        )
        .coalesce(2)
        .cache()
    )
    rates = fit_sampling_rates(profiles_df, ("a", "b", "c"), mixture)
    return np.array(
        [row[0] for row in profiles_df.select(rates.of(F.col("profile"))).collect()]
    )


def test_soft_memberships_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(7)
    token_counts = rng.integers(1, 900, 2000)
    posteriors = rng.dirichlet([1.2, 0.4, 0.3], 2000)
    rates = compute_fitted_rates(
        spark,
        token_counts,
        posteriors,
        Mixture({"a": 1, "b": 2, "c": 2, "unknown": 5}, budget=0.25, max_rate=2),
    )
    assert rates.min() == 0 and rates.max() == 2
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.05, 0.1, 0.1], abs=1e-3
    )


def test_domain_with_unreachable_target_is_sampled_at_max_rate(spark):
    rates = compute_fitted_rates(
        spark,
        [80, 10, 10, 0],
        np.eye(3)[[0, 1, 2, 2]],
        Mixture({"a": 1, "b": 1}, max_rate=2),
    )
    assert rates == pytest.approx([50 / 80, 2, 0, 0], abs=1e-3)


def test_sample_matches_planned_copy_counts_and_target_proportions(spark):
    rng = Random(8)
    rows = [
        (
            n,
            (
                random_text(rng, 30)
                if n % 5
                else " ".join(map(str, rng.sample(range(999), 30)))
            ),
        )
        for n in range(2000)
    ]
    docs_df = make_documents(
        spark,
        [
            *rows,
            rows[0],
            (None, rows[1][1]),
            (-1, None),
            (-2, " "),
            (-3, "x"),
            (-4, "y" * 10**6),
        ],
    )
    labels_df = table(
        spark,
        [(n, "prose" if n % 5 else "numbers") for n in range(200)] + [(-1, None)],
        "doc_id long, domain string",
    )
    mixing_args = (
        docs_df,
        fit_domain_classifier(docs_df, labels_df),
        Mixture({"prose": 1, "numbers": 1}),
    )

    sampling_plan = compute_sampling_rates(*mixing_args).collect()
    assert len(sampling_plan) == 2006 and {
        row.rate for row in sampling_plan if row.doc_id in (-1, -2)
    } == {0}
    mixed_df = mix_domains(*mixing_args)
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_ids = [row.doc_id for row in mixed_df.collect()]
    assert Counter(sampled_ids) == Counter(
        row.doc_id for row in sampling_plan for _ in range(row.copies)
    )
    assert np.mean([(doc_id or 1) % 5 == 0 for doc_id in sampled_ids]) == pytest.approx(
        0.5, abs=0.03
    )


def test_sample_documents_are_classified_and_mixed(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    unlabelled_df = read(spark, data_dir, "documents").join(
        read(spark, data_dir, "labels"), "doc_id", "anti"
    )
    sampling_plan = (
        domain_mixture(spark, data_dir)
        .join(unlabelled_df.select("doc_id", "lang"), "doc_id", "left")
        .collect()
    )
    total_tokens = sum(row.tokens for row in sampling_plan)
    proportions = {
        domain: sum(
            row.rate * row.tokens * row.posterior[domain] for row in sampling_plan
        )
        / total_tokens
        for domain in TARGET_WEIGHTS
    }
    assert proportions == pytest.approx(TARGET_WEIGHTS, abs=2e-3)
    assert (
        np.mean(
            [
                max(("de", "en", "es", "fr"), key=row.posterior.get) == row.lang
                for row in sampling_plan
                if row.lang
            ]
        )
        > 0.93
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_preserves_corpus_proportions_without_labels(spark, rows):
    docs_df = make_documents(spark, rows)
    classifier = fit_domain_classifier(
        docs_df, table(spark, [], "doc_id long, domain string")
    )
    assert [
        row[:2]
        for row in mix_domains(
            docs_df, classifier, Mixture(TARGET_WEIGHTS, budget=2)
        ).collect()
    ] == rows * 2
