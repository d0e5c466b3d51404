"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each shard of
the examples trains from the same state, and the states are averaged after every round. L1 regularization
keeps the model sparse, so scoring is one pass over the corpus with a small broadcast and no shuffle.

Features use full 64-bit hashes. With only a few million buckets, a long clean text would be likely to have
a hash collision with a toxic feature.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import (
    labelled_sample,
    read,
    store,
    select_doc_texts,
    use_small_batches,
)
from pledgeline.llm.words import (
    SPLIT_ON_WHITESPACE_AND_PUNCTUATION,
    Ragged,
    Words,
    combine_hashes,
    distinct,
    rebatch_by_text_size,
    text_slices,
)

TOXICITY_THRESHOLD = 0.3

# Features take many times more memory than their text, so use smaller slices than the default.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts word n-grams, skip-grams with gaps of up to `max_skip` words, and prefix stems."""

    max_ngram: int = 2
    max_skip: int = 2
    stem_bytes: tuple[int, ...] = (4, 5, 6)

    def hashes(self, texts: pa.Array) -> Ragged:
        """Return the feature hashes of each text, including duplicates."""
        words = Words(texts, SPLIT_ON_WHITESPACE_AND_PUNCTUATION)
        unigrams = words.hashes()
        words_remaining = (
            np.repeat(unigrams.bounds[1:], unigrams.sizes)
            - np.arange(len(unigrams.values))
            - 1
        )

        def extend_ngrams(prefixes: np.ndarray, distance: int) -> np.ndarray:
            pairs = combine_hashes(
                prefixes + distance, np.roll(unigrams.values, -distance)
            )
            return np.where(words_remaining >= distance, pairs, unigrams.values)

        feature_groups = [unigrams.values]
        for distance in range(1, self.max_ngram):
            feature_groups.append(extend_ngrams(feature_groups[-1], distance))
        feature_groups += [
            extend_ngrams(unigrams.values, skip + 1)
            for skip in range(1, self.max_skip + 1)
        ]
        feature_groups += [words.hashes(length).values for length in self.stem_bytes]
        return Ragged(
            np.stack(feature_groups, axis=1).ravel().view(np.int64),
            unigrams.bounds * len(feature_groups),
        )


class _Vocabulary:
    """Maps feature hashes to indices. A bitmap filters out most unknown features before the binary search."""

    _MASK = (1 << 22) - 1

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._maybe = np.zeros(self._MASK + 1, bool)
        self._maybe[sorted_hashes & self._MASK] = True

    def places(self, features: Ragged) -> Ragged:
        """Return the distinct vocabulary indices of each text's features."""
        candidates = np.flatnonzero(self._maybe[features.values & self._MASK])
        vocab_indices = np.searchsorted(self._known, features.values[candidates])
        is_known = (
            self._known.take(vocab_indices, mode="clip") == features.values[candidates]
        )
        text_indices = (
            np.searchsorted(features.bounds, candidates[is_known], "right") - 1
        )
        pairs = distinct(text_indices << 32 | vocab_indices[is_known])
        return Ragged(
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs >> 32, np.arange(len(features.bounds))),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, where `n` is the sum of squared gradients.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal step. A weight is zero until the accumulated gradient `|z|` exceeds `l1`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, indices: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example, whose binary features are 1 at `indices`."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = _sigmoid(weights.sum()) - label
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that holds the non-zero weights, sorted by feature hash."""

    features: FeatureExtractor
    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. A null or empty text is scored on the bias alone."""
        use_small_batches(spark)
        model_bc = spark.sparkContext.broadcast((self.hashes, self.weights))
        extractor, bias = self.features, self.bias

        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hashes, weights = model_bc.value
            vocabulary = _Vocabulary(hashes)
            for texts in batches:
                margins = np.full(len(texts), bias)
                for text_slice in text_slices(texts, _SLICE_BYTES):
                    indices = vocabulary.places(extractor.hashes(texts[text_slice]))
                    margins[text_slice] += np.bincount(
                        indices.owners, weights[indices.values], len(indices.sizes)
                    )
                yield pa.array(_sigmoid(margins))

        return F.arrow_udf(toxicity, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    extractor: FeatureExtractor = FeatureExtractor(),
    optimizer: Ftrl = Ftrl(),
    max_examples: int = 50_000,
    max_features: int = 500_000,
    shard_examples: int = 10_000,
    rounds: int = 4,
) -> ToxicityModel:
    """Train a model on the `docs` (`doc_id`, `text`) that have a match in `labels` (`doc_id`, `toxic`).

    Uses at most `max_examples` documents, deduplicated by id and never truncated. Null labels are ignored,
    and conflicting labels resolve to toxic. A feature must occur in at least two toxic examples, and only
    the `max_features` most frequent are kept, which bounds the model size. If there are no toxic examples,
    every text scores 0.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    sample = store(labelled_sample(docs, binary_labels, max_examples))
    num_examples, num_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not num_toxic:
        return ToxicityModel(extractor, np.empty(0, np.int64), np.empty(0), -np.inf)

    vocab_hashes = _select_features(sample.filter("label = 1"), extractor, max_features)
    examples = store(_encode_feature_indices(sample, extractor, vocab_hashes))
    state = np.zeros((2, len(vocab_hashes) + 1))
    for epoch in range(rounds):
        state = _run_training_round(
            examples, state, optimizer, ceil(num_examples / shard_examples), epoch
        )
    weights = optimizer.weights(*state)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        extractor, vocab_hashes[nonzero], weights[nonzero], float(weights[-1])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and classify every document, using a model trained with a quarter of the labels held out.

    Rows with a null id are still scored; their `held_out` is null.
    """
    docs = select_doc_texts(read(spark, source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read(spark, source_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark, "text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _delta_encode(sorted_indices: np.ndarray) -> bytes:
    """Delta-encode and compress indices for storage and shuffling. The deltas are small and compress well."""
    return zlib.compress(np.diff(sorted_indices, prepend=0).astype("<i4").tobytes(), 1)


def _delta_decode(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<i4").cumsum()


def _select_features(
    toxic_docs: DataFrame, extractor: FeatureExtractor, limit: int
) -> np.ndarray:
    def extract_distinct_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "hash": np.concatenate(
                        list(map(distinct, extractor.hashes(batch["text"]).runs()))
                    )
                }
            )

    counts = (
        toxic_docs.select("text")
        .mapInArrow(extract_distinct_features, "hash long")
        .groupBy("hash")
        .count()
    )
    top_features = (
        counts.filter("count >= 2").orderBy(F.desc("count"), "hash").limit(limit)
    )
    return np.sort(store(top_features.select("hash")).toArrow()["hash"].to_numpy())


def _encode_feature_indices(
    sample: DataFrame, extractor: FeatureExtractor, vocab_hashes: np.ndarray
) -> DataFrame:
    """Encode each example as its active feature indices. The last index is the bias, which is always active."""
    vocab_bc = sample.sparkSession.sparkContext.broadcast(vocab_hashes)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(vocab_bc.value)
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            indices_per_doc = vocabulary.places(extractor.hashes(batch["text"])).runs()
            packed = [
                _delta_encode(np.append(indices, len(vocab_bc.value)))
                for indices in indices_per_doc
            ]
            yield batch.select(["doc_id", "label"]).append_column(
                "present", pa.array(packed, pa.binary())
            )

    return sample.mapInArrow(encode_batches, "doc_id long, label int, present binary")


def _run_training_round(
    examples: DataFrame, state: np.ndarray, optimizer: Ftrl, shards: int, epoch: int
) -> np.ndarray:
    """Reshuffle the examples, train each shard from `state`, and average the states weighted by shard size."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = state_bc.value.copy()
        num_examples = 0
        for batch in batches:
            num_examples += len(batch)
            for packed_indices, label in zip(
                batch["present"].to_pylist(), batch["label"].to_pylist()
            ):
                optimizer.learn(z, n, _delta_decode(packed_indices), label)
        yield pa.record_batch(
            {
                "place": np.arange(len(z)),
                "z": z,
                "n": n,
                "seen": np.full(len(z), num_examples),
            }
        )

    key = F.xxhash64("doc_id", F.lit(epoch))
    sharded = examples.repartitionById(
        shards, F.pmod(key, F.lit(shards)).cast("int")
    ).sortWithinPartitions(key)
    states = sharded.mapInArrow(
        train_shard, "place long, z double, n double, seen long"
    )
    weighted_means = [
        F.expr(f"sum({column} * seen) / sum(seen) AS {column}") for column in "zn"
    ]
    averaged = (
        store(states.groupBy("place").agg(*weighted_means)).toArrow().sort_by("place")
    )
    state_bc.unpersist()
    return np.stack([averaged["z"].to_numpy(), averaged["n"].to_numpy()])
