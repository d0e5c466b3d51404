import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from pledgeline.llm import jaccard_join
from pledgeline.llm.jaccard_join import (
    SimilarityConfig,
    choose_heavy_light_boundary,
    drop_near_duplicates,
    jaccard_components,
    count_links,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import make_documents, random_text, words
from tests.support import assert_same_rows


def shingle_set(text, width=5):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_links(shingle_sets, threshold):
    for left, right in combinations(set(shingle_sets) - {frozenset()}, 2):
        if (overlap := len(left & right)) and (
            jaccard := Fraction(overlap, len(left) + len(right) - overlap)
        ) >= threshold:
            yield left, right, float(jaccard)


def brute_force_classes(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    clusters = {shingles: {shingles} for shingles in shingle_sets}
    for left, right, _ in brute_force_links(shingle_sets, Fraction(4, 5)):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(shingles):
        return min(
            (
                doc_id
                for (doc_id, _), other in zip(rows, shingle_sets)
                if other in clusters[shingles] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, len(shingles), get_min_doc_id(shingles) if shingles else doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def apply_random_edits(rng, base_words, num_edits):
    edited_words = list(base_words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited_words))
        edited_words[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), 30)
    return " ".join(edited_words)


def test_clustering_matches_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    rng = Random(1)
    cluster_words = words(rng, 90)
    chain_words = words(rng, 400)
    long_doc_words = words(rng, 60_000)
    threshold_words = words(rng, 14)
    texts = [
        apply_random_edits(rng, cluster_words, rng.randrange(5)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        apply_random_edits(rng, base_words, 2)
        for base_words in [words(rng, 70) for _ in range(30)]
        for _ in range(3)
    ]
    texts += [
        " ".join(cluster_words[:40]) + " " + random_text(rng, 40) for _ in range(30)
    ]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(rng, long_doc_words, 500),
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        " ".join(threshold_words[3:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[0],
        rows[0],
        (None, texts[1]),
        (None, "alone"),
        (rows[2][0], "another text"),
    ]
    assert_same_rows(
        cluster_near_duplicates(make_documents(spark, rows)), brute_force_classes(rows)
    )


def test_clustering_matches_brute_force_on_sample_documents(spark, sample_data):
    documents = pq.read_table(sample_data / "sf0.01" / "documents.parquet")
    rows = list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    assert_same_rows(
        jaccard_components(spark, str(sample_data / "sf0.01")),
        brute_force_classes(rows),
    )


@pytest.mark.parametrize(
    ("threshold", "boundary"), [("0.5", 0), ("0.3", 5), ("0.8", 1000)]
)
def test_pairs_match_brute_force_for_any_heavy_light_boundary(
    spark, threshold, boundary
):
    rng = Random(boundary)
    texts = [random_text(rng, rng.randrange(1, 25), 14) for _ in range(150)]
    links_df, members_df = find_similar_pairs(
        make_documents(spark, enumerate(texts)),
        SimilarityConfig(float(threshold), 1),
        boundary,
    )
    set_ids = {
        shingle_set(texts[doc_id], 1): set_id for doc_id, set_id in members_df.collect()
    }
    expected = [
        (*sorted((set_ids[a], set_ids[b])), jaccard)
        for a, b, jaccard in brute_force_links(set_ids, Fraction(threshold))
    ]
    assert expected
    assert_same_rows(links_df, expected)


def test_link_counts_match_brute_force_and_blank_texts_have_null_set_id(spark):
    rng = Random(3)
    base_words = words(rng, 80)
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(3)) for _ in range(40)
    ] + [None, "", " ", "alone", "a b", "A  b"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    shingle_sets = [shingle_set(text) for _, text in rows]
    expected = [
        (
            doc_id,
            (
                sum(
                    5 * len(shingles & other) >= 4 * len(shingles | other)
                    for other in shingle_sets
                )
                - 1
                if shingles
                else 0
            ),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    links_df, members_df = find_similar_pairs(make_documents(spark, rows))
    assert_same_rows(count_links(links_df, members_df), expected)
    assert_same_rows(
        members_df.filter("set_id IS NULL"), [(40, None), (41, None), (42, None)]
    )
    assert count_links(links_df.limit(0), members_df.limit(0)).collect() == []


def test_heavy_light_boundary_is_at_cost_crossover():
    assert (
        choose_heavy_light_boundary(
            [(50, 1225, 100), (2, 1, 40), (3, 30, 20), (4, 6, 90)]
        )
        == 4
    )
    assert (
        choose_heavy_light_boundary([(9, 36, 18)])
        == choose_heavy_light_boundary([])
        == 0
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplication_keeps_one_row_per_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    original_verify = jaccard_join._verified
    candidate_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    rng = Random(2)
    base_words = words(rng, 300)
    near_duplicates = [
        (10 + n, apply_random_edits(rng, base_words, 1)) for n in range(400)
    ]
    other_rows = [(1, None), (2, ""), (3, ""), (4, "twice"), (None, "unnamed")]
    docs_df = make_documents(
        spark,
        [
            *near_duplicates,
            near_duplicates[0],
            *other_rows,
            (4, "twice"),
            (None, "twice"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [near_duplicates[0], *other_rows]
    )
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < 10 * len(
        near_duplicates
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
