"""Exact size-aware Jaccard similarity self-join on word shingles.

Applies the join from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
to set prefixes. With shingles ordered by ascending frequency, two similar sets share two shingles within
their prefixes. Sets with a small prefix (light) enumerate its two-element subsets and join on those. Sets
with a large prefix (heavy) scan the posting lists of its shingles. The heavy/light boundary is the prefix
size with the lowest estimated cost. Every candidate pair is then verified exactly.

Three lossless reductions run first. Identical shingle sets are deduplicated. A set is pruned if so many of
its shingles are unique to it that it cannot reach the threshold. Shingles that occur in exactly the same
sets are merged into one weighted *atom*, so a near-duplicate takes only a few numbers regardless of length.

Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size produces a
single shingle. A null text, or one without words, has an empty set and matches nothing. Shingles and sets
are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import (
    broadcast_if_small,
    left_join_value,
    read,
    store,
    select_doc_texts,
)
from pledgeline.llm.words import (
    Words,
    distinct,
    mix64,
    hash_shingles,
    rebatch_by_text_size,
)
from pledgeline.operators.components import connected_components

# Sets in a posting list longer than this are first compared with the list's anchor set instead of pairwise.
LONG_POSTING_LIST_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have Jaccard similarity >= `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
        """Return each text's distinct shingle hashes in ascending order, plus the `set_id` and `size` columns."""
        sets = [
            distinct(hashes)
            for hashes in hash_shingles(
                Words(texts).hashes(), self.shingle_words
            ).runs()
        ]
        set_ids = mix64(
            np.array([shingles.sum() for shingles in sets], np.uint64)
        ).view(np.int64)
        return [shingles.view(np.int64) for shingles in sets], {
            "set_id": set_ids,
            "size": np.array(list(map(len, sets))),
        }

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self.ratio
        return -(-numerator * size // denominator)

    def covers(self, overlap: str, size: str) -> str:
        """Build a SQL predicate that checks whether `overlap` is at least `least_overlap(size)`."""
        numerator, denominator = self.ratio
        return f"{denominator} * ({overlap}) >= {numerator} * {size}"

    def links(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate that checks whether sets with these sizes and overlap meet the threshold."""
        return self.covers(overlap, f"({size} + {other_size} - ({overlap}))")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

    Rows match on text only, and duplicate rows or IDs each produce an output row. Null IDs sort last.
    Sets already known to be connected are not compared, which keeps the cost of a large cluster of
    near-duplicates linear in its size.
    """
    doc_sets, clusters = _build_clusters(select_doc_texts(docs), similarity)
    return doc_sets.join(
        broadcast_if_small(clusters.select("set_id", "first_id")), "set_id", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, with all its columns. Rows without words are all kept."""
    doc_sets, clusters = _build_clusters(select_doc_texts(docs), similarity)
    keep_flags = store(
        doc_sets.join(clusters, "set_id")
        .selectExpr("row_key", "row_key = first_key AS stays")
        .distinct()
    )
    flagged_docs, keep_col = left_join_value(
        docs, _row_key(), broadcast_if_small(keep_flags)
    )
    # Cluster representatives may have exact duplicates; only these rows are shuffled for deduplication.
    representatives = flagged_docs.filter(keep_col).dropDuplicates(["doc_id", "text"])
    return flagged_docs.filter(F.isnull(keep_col)).union(representatives).drop(keep_col)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct sets (`one`, `other`, `jaccard`) and each row's set (`doc_id`, `set_id`).

    The number of pairs is quadratic in cluster size; `cluster_near_duplicates` avoids that cost.
    `boundary` overrides the maximum light prefix size, which affects performance but never the result.
    Rows with the same set match each other. Rows without words do not, so their `set_id` is null.
    """
    doc_sets = _assign_set_ids(select_doc_texts(docs), similarity)
    sets = _build_weighted_sets(select_doc_texts(docs), doc_sets, similarity)
    entries = _build_prefix_index(sets, similarity).selectExpr(
        "*", "set_id AS label", "set_id = anchor AS inside"
    )
    links = _verified(
        _heavy_light_candidates(entries, similarity, boundary), sets, similarity
    )
    return links, doc_sets.selectExpr("doc_id", "if(size > 0, set_id, NULL) AS set_id")


def count_links(links: DataFrame, doc_sets: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `n_links` (number of other rows it matches) from `find_similar_pairs` output.

    Rows with the same set are counted without being paired. Duplicate rows match; a row without words has 0.
    """
    nonempty_docs = doc_sets.filter("set_id IS NOT NULL")
    doc_counts = store(
        nonempty_docs.groupBy("set_id").agg(F.expr("count(*) AS copies"))
    )
    neighbors = links.selectExpr(
        "stack(2, one, other, other, one) AS (set_id, partner)"
    )
    match_counts = (
        neighbors.join(doc_counts.toDF("partner", "copies"), "partner")
        .select("set_id", "copies")
        .union(doc_counts)
    )
    link_counts = store(
        match_counts.groupBy("set_id").agg(F.expr("sum(copies) - 1 AS n_links"))
    )
    empty_docs = doc_sets.filter("set_id IS NULL").selectExpr("doc_id", "0L AS n_links")
    return (
        nonempty_docs.join(broadcast_if_small(link_counts), "set_id")
        .select("doc_id", "n_links")
        .union(empty_docs)
    )


def jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using five-word shingles and a threshold of 0.8."""
    return cluster_near_duplicates(read(spark, source_dir, "documents"))


def choose_heavy_light_boundary(costs: list[tuple[int, int, int]]) -> int:
    """Return the largest prefix size to treat as light, given (prefix size, subsets if light, postings if heavy)."""
    costs = sorted(costs)
    cost_deltas = accumulate(subsets - scans for _, subsets, scans in costs)
    return min([(0, 0), *zip(cost_deltas, (size for size, _, _ in costs))])[1]


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _assign_set_ids(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_set_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            keys = {"doc_id": batch["doc_id"], "row_key": batch["row_key"]}
            yield pa.record_batch(keys | similarity.sets(batch["text"])[1])

    keyed_texts = texts.withColumn("row_key", _row_key())
    return store(
        keyed_texts.mapInArrow(
            compute_set_ids, "doc_id long, row_key long, set_id long, size long"
        )
    )


def _build_clusters(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set and, for each set in a multi-row cluster, the representative row's ID and key."""
    doc_sets = _assign_set_ids(texts, similarity)
    labels = _label_components(
        _build_weighted_sets(texts, doc_sets, similarity), similarity
    )
    first_row = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"
    )
    labelled_sets = store(
        doc_sets.filter("size > 0")
        .groupBy("set_id")
        .agg(first_row, F.expr("count(*) AS copies"))
        .join(labels, "set_id", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .selectExpr("set_id", "coalesce(label, set_id) AS label", "first")
    )
    representatives = store(
        labelled_sets.groupBy("label").agg(F.min("first").alias("first"))
    )
    clusters = labelled_sets.drop("first").join(representatives, "label")
    return doc_sets, store(
        clusters.selectExpr(
            "set_id", "first.doc_id AS first_id", "first.row_key AS first_key"
        )
    )


def _find_prunable_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find sets that provably match no other set, using about a quarter of the shingles.

    Each set emits a prefix of its smallest hashes: the maximum number it can leave unmatched, plus a margin.
    Two matching sets then both emit their smallest shared hashes, at least as many as the smaller margin.
    """

    def prefix_margin(size: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(size) // 16)

    def emit_prefix_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets, columns = similarity.sets(batch["text"])
            min_overlap = similarity.least_overlap(columns["size"])
            prefix_sizes = (
                columns["size"] - min_overlap + prefix_margin(columns["size"])
            )
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(
                        [
                            shingles[:count]
                            for shingles, count in zip(sets, prefix_sizes)
                        ]
                    ),
                    "set_id": np.repeat(columns["set_id"], prefix_sizes),
                    "allowed": np.repeat(
                        prefix_sizes - prefix_margin(min_overlap), prefix_sizes
                    ),
                }
            )

    postings = texts.select("text").mapInArrow(
        emit_prefix_hashes, "shingle long, set_id long, allowed long"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"),
        F.max("set_id").alias("last"),
        F.min("allowed").alias("allowed"),
    )
    return (
        shingle_stats.filter("set_id = last")
        .groupBy("set_id", "allowed")
        .count()
        .filter("count > allowed")
        .select("set_id")
    )


def _build_weighted_sets(
    texts: DataFrame, doc_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `set_id`, `size` and `atoms` for the sets that could have a match.

    An atom's `weight` is its shingle count, and `rest` is its weight plus that of all more frequent atoms.
    """

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets, columns = similarity.sets(batch["text"])
            yield pa.record_batch(
                columns | {"shingles": pa.array(sets, pa.list_(pa.int64()))}
            )

    distinct_sets = (
        doc_sets.filter("size > 0")
        .groupBy("set_id")
        .agg(F.min("row_key").alias("row_key"))
    )
    candidate_keys = store(
        distinct_sets.join(
            _find_prunable_sets(texts, similarity), "set_id", "anti"
        ).select("row_key")
    )
    candidate_texts = (
        texts.join(
            broadcast_if_small(candidate_keys), _row_key() == F.col("row_key"), "semi"
        )
        .select("text")
        .distinct()
    )
    shingle_sets = store(
        candidate_texts.mapInArrow(
            compute_shingle_sets, "set_id long, size long, shingles array<long>"
        )
    )
    postings = shingle_sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")

    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS frequency"), F.expr("bit_xor(set_id) AS atom")
    )
    atoms = (
        postings.join(store(shingle_stats.filter("frequency > 1")), "shingle")
        .groupBy("set_id", "size", "frequency", "atom")
        .agg(F.expr("count(*) AS weight"))
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY set_id ORDER BY frequency DESC, atom DESC) AS rest",
        )
    )
    sets = atoms.groupBy("set_id", "size").agg(
        F.expr("collect_list(struct(atom, weight, rest)) AS atoms"),
        F.expr("sum(weight) AS shared"),
    )
    return store(sets.filter(similarity.covers("shared", "size")).drop("shared"))


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of each `token` that can be the first or second shingle shared by matching sets.

    A pair joined on that token shares at most `rest + 1` shingles. Only two shingles per atom are needed.
    Token 0 is a sentinel appended to every set; it acts as the second shingle when one is enough for a match.
    A posting list's `anchor` is its most typical set: the one with the fewest rarer shingles.
    """
    atoms = sets.selectExpr(
        "set_id",
        "size",
        "inline(array_append(atoms, (0L AS atom, 1L AS weight, 0L AS rest)))",
    )
    entries = (
        atoms.selectExpr("*", "explode(sequence(0L, least(weight - 1, 1L))) AS nth")
        .selectExpr("set_id", "size", "atom ^ nth AS token", "rest - nth AS rest")
        .filter(similarity.covers("rest + 1", "size"))
    )
    token_stats = entries.groupBy("token").agg(
        F.expr("count(*) AS length"),
        F.expr(
            "min_by(set_id, shiftleft(size - rest, 31) + (set_id & 2147483647)) AS anchor"
        ),
        F.expr(
            f"min(size) FILTER (WHERE {similarity.links('rest + 1', 'size', 'size')}) AS smallest_partner"
        ),
    )
    postings = entries.join(
        store(token_stats.filter("length > 1 AND smallest_partner IS NOT NULL")),
        "token",
    )
    return store(
        postings.filter(similarity.links("rest + 1", "size", "smallest_partner")).drop(
            "smallest_partner"
        )
    )


def _label_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `set_id` and connected component `label` of every set that has a match."""

    def compute_labels(links: DataFrame) -> DataFrame:
        components = connected_components(links, "one", "other")
        return store(
            components.selectExpr(
                "explode(array(node, component)) AS set_id", "component AS label"
            ).distinct()
        )

    entries = _build_prefix_index(sets, similarity)
    long_list_entries = entries.filter(
        f"length > {LONG_POSTING_LIST_THRESHOLD} AND set_id <> anchor"
    )
    initial_labels = compute_labels(
        _verified(
            long_list_entries.selectExpr("set_id AS one", "anchor AS other").distinct(),
            sets,
            similarity,
        )
    )

    label_lookup = broadcast_if_small(initial_labels)
    labelled_entries = (
        entries.join(label_lookup, "set_id", "left")
        .join(label_lookup.toDF("anchor", "anchor_label"), "anchor", "left")
        .withColumn("label", F.coalesce("label", "set_id"))
        .withColumn("inside", F.expr("label = coalesce(anchor_label, anchor)"))
    )
    links = _verified(
        _heavy_light_candidates(labelled_entries, similarity), sets, similarity
    )
    return compute_labels(links.select("one", "other").union(initial_labels))


def _heavy_light_candidates(
    entries: DataFrame, similarity: SimilarityConfig, boundary: int | None = None
) -> DataFrame:
    """Generate candidate pairs of sets that have different labels and share at least two tokens.

    An entry is `inside` if it has the same label as its posting list's anchor. Two such entries need no comparison.
    """
    token_stats = entries.groupBy("token").agg(
        F.expr("count(*) AS entries"), F.expr("count_if(NOT inside) AS outside")
    )
    active_entries = store(
        entries.join(
            store(token_stats.filter("outside > 0 AND entries > 1")), "token"
        ).selectExpr(
            *("set_id", "size", "label", "token", "rest", "inside"),
            "if(inside, outside, entries) AS scans",
            "count(*) OVER (PARTITION BY set_id) AS prefix",
        )
    ).filter("prefix > 1")
    if boundary is None:
        # Safe to collect: one row per distinct prefix size, which is bounded by the text length.
        costs = (
            active_entries.groupBy("prefix")
            .agg(F.expr("count(*) * (prefix - 1) div 2"), F.sum("scans"))
            .collect()
        )
        boundary = choose_heavy_light_boundary(costs)
    light = active_entries.filter(f"prefix <= {boundary}")
    heavy = active_entries.filter(f"prefix > {boundary}")

    subsets = (
        light.join(
            light.selectExpr("set_id", "token AS second", "rest AS second_rest"),
            "set_id",
        )
        .filter("token < second")
        .withColumns(
            {
                "token": F.xxhash64("token", "second"),
                "rest": F.least("rest", "second_rest"),
            }
        )
    )
    dedup_condition = "b.inside OR a.set_id < b.set_id"
    light_pairs = _join_prefix_entries(
        subsets.filter("NOT inside"), subsets, dedup_condition, similarity
    ).distinct()

    heavy_pairs = _join_prefix_entries(
        heavy.filter("NOT inside"),
        active_entries,
        f"{dedup_condition} OR b.prefix <= {boundary}",
        similarity,
    ).union(
        _join_prefix_entries(
            heavy.filter("inside"), light.filter("NOT inside"), "true", similarity
        )
    )
    return light_pairs.union(
        heavy_pairs.groupBy("one", "other").count().filter("count >= 2").drop("count")
    )


def _join_prefix_entries(
    probes: DataFrame, entries: DataFrame, condition: str, similarity: SimilarityConfig
) -> DataFrame:
    positional_filter = similarity.links(
        "least(a.rest, b.rest) + 1", "a.size", "b.size"
    )
    join_condition = F.expr(
        f"a.token = b.token AND a.label <> b.label AND ({condition}) AND {positional_filter}"
    )
    joined = probes.alias("a").join(entries.alias("b"), join_condition)
    return joined.selectExpr(
        "least(a.set_id, b.set_id) AS one", "greatest(a.set_id, b.set_id) AS other"
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact `jaccard` similarity."""
    weights = sets.selectExpr(
        "set_id", "size", "map_from_arrays(atoms.atom, atoms.weight)"
    )
    shared_weights = "map_values(map_zip_with(weights, other_weights, (atom, own, others) -> if(own = others, own, 0L)))"
    return (
        pairs.join(weights.toDF("one", "size", "weights"), "one")
        .join(weights.toDF("other", "other_size", "other_weights"), "other")
        .withColumn(
            "overlap",
            F.explode(
                F.array(
                    F.expr(
                        f"aggregate({shared_weights}, 0L, (total, part) -> total + part)"
                    )
                )
            ),
        )
        .filter(similarity.links("overlap", "size", "other_size"))
        .selectExpr(
            "one", "other", "overlap / (size + other_size - overlap) AS jaccard"
        )
    )
