"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier, trained on a labelled table, gives each document `i` a posterior `p[i, k]` over the domains.
Sampling it at rate `r[i]` adds `r[i] * tokens[i] * p[i, k]` expected tokens to domain `k`. Accelerated
projected gradient descent (Beck and Teboulle, 2009) finds the rates in `[0, max_rate]` that minimize the
squared error between these totals and their targets.

Rates are not materialized during optimization. A document's rate is recomputed from its posterior and the
small residual vectors of earlier steps, so each step is one pass over the posteriors, without a shuffle.

Tokens are counted as words. A null or empty text has no tokens and a sampling rate of 0.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import (
    labelled_sample,
    read,
    store,
    select_doc_texts,
    unused_column_name,
)
from pledgeline.llm.vectors import as_lists, as_matrix
from pledgeline.llm.words import Words, mix64, text_slices

# Target token shares for high-quality text in each language, and for low-quality text in any language.
LOW_QUALITY = "low_quality"
TARGET_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05}

_BYTE_PAIR_BUCKETS = 256
_PROFILE_SCHEMA = "tokens long, posterior array<double>"


@dataclass(frozen=True)
class Mixture:
    """Target mixture: `budget` times the corpus token count, split by `weights`, with rates capped at `max_rate`.

    A domain without a weight has a target of 0. Weights of domains unknown to the classifier are redistributed
    to the others; if all are unknown, the corpus keeps its proportions. A `budget` of None selects the largest
    budget that the scarcest target domain can supply at `max_rate`, ignoring domains with no tokens.
    """

    weights: Mapping[str, float]
    budget: float | None = 1.0
    max_rate: float = 4.0

    def __post_init__(self):
        if min([self.budget or 0, self.max_rate, *self.weights.values()]) < 0:
            raise ValueError("weights, budget and max_rate cannot be negative")

    def with_budget(self, domains: tuple[str, ...], available: np.ndarray) -> "Mixture":
        """Return this mixture, deriving `budget` from the `available` tokens per domain if it is None."""
        if self.budget is not None:
            return self
        unit_targets = replace(self, budget=1.0).targets(domains, available)
        is_limiting = (unit_targets > 0) & (available > 0)
        return replace(
            self,
            budget=self.max_rate
            * float(
                min(available[is_limiting] / unit_targets[is_limiting], default=1.0)
            ),
        )

    def targets(self, domains: tuple[str, ...], available: np.ndarray) -> np.ndarray:
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        return self.budget * (
            weights / weights.sum() * available.sum() if weights.any() else available
        )


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on a text's hashed byte bigrams, length and lexical diversity."""

    domains: tuple[str, ...]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and its posterior probabilities in the order of `domains`."""
        token_counts, features = _extract_features(texts)
        logits = features @ self.coefficients.T + self.intercepts
        return token_counts, np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        )

    def profile(self, text: Column | str) -> Column:
        """Apply `classify` to a text column, returning a struct of `tokens` and `posterior`."""

        def domain_profile(texts: pa.Array) -> pa.Array:
            token_counts, posterior = self.classify(texts)
            return pa.StructArray.from_arrays(
                [pa.array(token_counts), as_lists(posterior)], ["tokens", "posterior"]
            )

        return F.arrow_udf(domain_profile, _PROFILE_SCHEMA)(text)


@dataclass(frozen=True)
class SamplingRateModel:
    """Computes sampling rates by replaying gradient descent `steps`, each a (momentum, domain residuals) pair.

    `available`, `targets` and `expected` are token totals per domain. Where the last two differ, the targets
    were infeasible.
    """

    mixture: Mixture
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def at(self, token_counts: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        """Return each document's sampling rate (expected number of copies)."""
        # Dividing by a row sum of the Hessian gives each document a step size that cannot overshoot.
        scaled_posterior = (
            posterior / np.maximum(posterior @ self.available, 1e-9)[:, None]
        )
        rate = prev_rate = np.full(
            len(posterior), min(self.mixture.budget, self.mixture.max_rate), float
        )
        for momentum, residuals in self.steps:
            unclipped_rate = (
                rate + momentum * (rate - prev_rate) - scaled_posterior @ residuals
            )
            prev_rate = rate
            rate = np.clip(unclipped_rate, 0, self.mixture.max_rate)
        return rate * (token_counts > 0)

    def of(self, profile: Column) -> Column:
        """Apply `at` to a profile column, returning a column of sampling rates."""

        def sampling_rate(token_counts: pa.Array, posteriors: pa.Array) -> pa.Array:
            return pa.array(
                self.at(
                    token_counts.to_numpy(), as_matrix(posteriors, len(self.available))
                )
            )

        return F.arrow_udf(sampling_rate, "double")(
            profile["tokens"], profile["posterior"]
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train on up to `max_examples` of the `docs` found in `labels` (`doc_id`, `domain`), deduplicated by ID.

    Null domains are ignored. With fewer than two domains, every document gets one domain with probability 1.
    """

    def text_features(texts: pa.Array) -> pa.Array:
        return as_lists(_extract_features(texts)[1])

    sample = labelled_sample(
        docs, labels.selectExpr("doc_id", "string(domain) AS label"), max_examples
    )
    examples = store(
        sample.select(
            "doc_id",
            "label",
            F.arrow_udf(text_features, "array<double>")("text").alias("x"),
        )
    )
    domains = sorted(row.label for row in examples.select("label").distinct().collect())
    if len(domains) < 2:
        return DomainClassifier(
            tuple(domains or ["unlabelled"]),
            np.zeros((1, _BYTE_PAIR_BUCKETS + 2)),
            np.zeros(1),
        )

    # The sample size is bounded, so use a single sorted partition to make training deterministic.
    training_data = (
        examples.coalesce(1)
        .sortWithinPartitions("doc_id")
        .select(
            (F.array_position(F.lit(domains), F.col("label")) - 1).alias("label"),
            array_to_vector("x").alias("features"),
        )
    )
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(
        training_data
    )
    return DomainClassifier(
        tuple(domains),
        model.coefficientMatrix.toArray(),
        model.interceptVector.toArray(),
    )


def fit_sampling_rates(
    profiles: DataFrame,
    domains: tuple[str, ...],
    mixture: Mixture,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> SamplingRateModel:
    """Fit sampling rates to a materialized DataFrame with a `profile` column.

    Optimization stops when every domain total is within `tolerance` times the token budget of its target,
    or when the totals plateau, as they do for infeasible targets.
    """

    def sum_domain_tokens(rate: Column) -> np.ndarray:
        weighted = profiles.select(
            (rate * F.col("profile.tokens")).alias("tokens"), "profile.posterior"
        )
        totals = weighted.agg(
            *(
                F.sum(F.col("tokens") * F.col("posterior")[k])
                for k in range(len(domains))
            )
        ).first()
        return np.array([total or 0.0 for total in totals])

    available = sum_domain_tokens(F.lit(1.0))
    mixture = mixture.with_budget(domains, available)
    targets = mixture.targets(domains, available)
    model = SamplingRateModel(
        mixture, available, targets, min(mixture.budget, mixture.max_rate) * available
    )
    prev_expected = model.expected
    steps_since_restart = 0
    abs_tolerance = tolerance * targets.sum()
    while (
        len(model.steps) < max_steps
        and np.abs(model.expected - targets).max() > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so they can be extrapolated without another pass over the data.
        residuals = (
            model.expected + momentum * (model.expected - prev_expected) - targets
        )
        prev_expected = model.expected
        model = replace(model, steps=(*model.steps, (momentum, residuals)))
        model = replace(model, expected=sum_domain_tokens(model.of(F.col("profile"))))
        if np.abs(model.expected - prev_expected).max() <= abs_tolerance / 50:
            break
        steps_since_restart = (
            steps_since_restart + 1
            if np.linalg.norm(model.expected - targets)
            < np.linalg.norm(prev_expected - targets)
            else 0
        )
    return model


def compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, `tokens`, `posterior` by domain, `rate` and the `copies` `mix_domains` emits."""
    profiles = store(
        select_doc_texts(docs).select(
            "doc_id",
            _uniform_hash(seed).alias("draw"),
            classifier.profile("text").alias("profile"),
        )
    )
    model = fit_sampling_rates(profiles, classifier.domains, mixture)
    return profiles.withColumn("rate", model.of(F.col("profile"))).select(
        "doc_id",
        "profile.tokens",
        F.map_from_arrays(F.lit(list(classifier.domains)), "profile.posterior").alias(
            "posterior"
        ),
        "rate",
        F.expr("int(rate + draw) AS copies"),
    )


def mix_domains(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Resample the corpus, replicating each row by its stochastically rounded rate. All columns are preserved.

    Rounding uses a hash of ID, text and seed, so it is the same across task retries and duplicate rows.
    Texts are classified a second time, which is cheaper than shuffling them to join with their rates.
    """
    profiles = store(docs.select(classifier.profile("text").alias("profile")))
    model = fit_sampling_rates(profiles, classifier.domains, mixture)

    def sampling_rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.at(*classifier.classify(texts)))

    copy_col = unused_column_name(docs, "copy")
    num_copies = (
        F.arrow_udf(sampling_rate, "double")("text") + _uniform_hash(seed)
    ).cast("int")
    return docs.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop(copy_col)


def fit_language_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for the `TARGET_WEIGHTS` domains, using `docs.lang` and `labels.quality`."""
    labelled_docs = (
        docs.select("doc_id", "lang")
        .distinct()
        .join(labels.select("doc_id", "quality").distinct(), "doc_id")
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") > 0, F.col("lang")
    )
    return fit_domain_classifier(docs, labelled_docs.withColumn("domain", domain))


def domain_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute every document's sampling rate for `TARGET_WEIGHTS`, with a token budget equal to the corpus size."""
    docs = read(spark, source_dir, "documents")
    return compute_sampling_rates(
        docs,
        fit_language_quality_classifier(docs, read(spark, source_dir, "labels")),
        Mixture(TARGET_WEIGHTS),
    )


def _uniform_hash(seed: int) -> Column:
    return (
        F.pmod(
            F.xxhash64(F.col("doc_id").cast("long"), "text", F.lit(seed)), F.lit(2**32)
        )
        / 2**32
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and feature vector of each text."""
    bigram_buckets = (
        mix64(np.arange(1 << 16, dtype=np.uint64)) % _BYTE_PAIR_BUCKETS
    ).astype(np.intp)
    token_counts = np.zeros(len(texts), np.int64)
    features = np.zeros((len(texts), _BYTE_PAIR_BUCKETS + 2))
    for batch_slice in text_slices(texts):
        words = Words(texts[batch_slice]).hashes()
        token_counts[batch_slice] = words.sizes
        for row, text, hashes in zip(
            features[batch_slice],
            texts[batch_slice].cast(pa.large_binary()).to_pylist(),
            words.runs(),
        ):
            if len(hashes):
                bigrams = np.ndarray(len(text) - 1, "<u2", text, strides=(1,))
                row[:-2] = np.sqrt(
                    np.bincount(
                        bigram_buckets.take(bigrams), minlength=_BYTE_PAIR_BUCKETS
                    )
                    / len(text)
                )
                row[-2:] = np.log(len(hashes)), np.count_nonzero(
                    np.diff(np.sort(hashes))
                ) / len(hashes)
    return token_counts, features
