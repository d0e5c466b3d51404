import re
from collections import defaultdict
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgeline.llm import passages
from pledgeline.llm.passages import (
    SearchConfig,
    compact_windows,
    find_repeats,
    remove_repeats,
    repeated_passages,
)
from pledgeline.llm.words import Ragged, mix64
from tests.llm.support import make_documents, random_text, words
from tests.llm.test_jaccard_join import shingle_set


def assert_sound_and_complete(rows, repeats):
    """Assert that reported similarities are correct and every 50-word window seen in an earlier document is covered."""
    texts = defaultdict(list)
    repeats_by_doc = defaultdict(list)
    for doc_id, text in rows:
        texts[doc_id].append(text or "")
    for repeat in repeats:
        assert (
            repeat.source_doc_id < repeat.doc_id
            and repeat.words >= 50
            and repeat.similarity >= 0.8
        )
        repeat_sets = [
            shingle_set(text[repeat.start : repeat.end])
            for text in texts[repeat.doc_id]
        ]
        source_sets = [
            shingle_set(text[repeat.source_start : repeat.source_end])
            for text in texts[repeat.source_doc_id]
        ]
        assert repeat.similarity in [
            len(a & b) / len(a | b) for a in repeat_sets for b in source_sets if a
        ]
        repeats_by_doc[repeat.doc_id].append(repeat)

    first_doc_by_window = {}
    for doc_id in sorted(texts.keys() - {None}):
        for text in texts[doc_id]:
            tokens = list(re.finditer(r"[^ \t-\r]+", text))
            lowered = [token[0].encode().lower() for token in tokens]
            for i in range(len(tokens) - 49):
                if (
                    first_doc_by_window.setdefault(
                        hash(tuple(lowered[i : i + 50])), doc_id
                    )
                    < doc_id
                ):
                    assert any(
                        r.start <= tokens[i].start() and tokens[i + 49].end() <= r.end
                        for r in repeats_by_doc[doc_id]
                    )


@pytest.mark.parametrize("vocabulary", [1, 3, 10**6])
def test_compact_windows_assign_each_passage_its_min_hash_exactly_once(vocabulary):
    sizes = np.array([0, 9, 10, 300, 11])
    hashes = Ragged.of_sizes(
        mix64(
            np.random.default_rng(0).integers(1, vocabulary + 1, sizes.sum(), np.uint64)
        ),
        sizes,
    )
    covered = [
        (start, hashes.values[centre])
        for left, centre, right in compact_windows(hashes, 10)
        for start in range(max(left, centre - 9), min(centre, right - 10) + 1)
    ]
    starts = [
        i
        for first, end in zip(hashes.bounds, hashes.bounds[1:])
        for i in range(first, end - 9)
    ]
    assert covered == [(i, hashes.values[i : i + 10].min()) for i in starts]


@pytest.mark.usefixtures("nothing_is_small")
def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = Random(3)
    passage = random_text(rng, 50)
    too_short = random_text(rng, 49)
    long_text = random_text(rng, 40_000)
    original = words(rng, 300)
    reworded = [*original[:100], "inserted", *original[100:200], *original[201:]]
    contexts = {
        doc_id: (f"\U0001f600 {random_text(rng, 30)}\n", f" {random_text(rng, 30)}")
        for doc_id in range(100, 160)
    }
    unchanged = [
        *(
            (0, None),
            (1, ""),
            (2, "short"),
            (3, "short"),
            (None, passage),
            (5, long_text),
            (6, " ".join(original)),
        ),
        *(
            (7, passage),
            (7, passage),
            (8, "same " * 500),
            (9, (random_text(rng, 60) + " ") * 2),
            (100, random_text(rng, 200)),
        ),
        *(
            (doc_id, f"{random_text(rng, 30)} {too_short} {random_text(rng, 30)}")
            for doc_id in range(10, 30)
        ),
    ]
    partial_duplicates = [
        (doc_id, prefix + passage.replace("w", "W") + suffix)
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    full_duplicates = [
        (50, long_text),
        (51, " ".join(reworded)),
        (52, "same " * 70 + "same"),
    ]
    docs = make_documents(
        spark, rows := [*unchanged, *partial_duplicates, *full_duplicates]
    )

    repeats = find_repeats(docs).cache()
    assert_sound_and_complete(rows, repeats.collect())
    assert repeats.count() == len(partial_duplicates) + len(full_duplicates)
    cleaned = remove_repeats(docs, repeats)
    assert cleaned.dtypes == docs.dtypes
    expected = [
        *unchanged,
        *((doc_id, "".join(context)) for doc_id, context in contexts.items()),
        (50, ""),
        (51, ""),
        (52, ""),
    ]
    assert sorted((row[:2] for row in cleaned.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_finds_exact_duplicate_when_earlier_fragments_contain_all_its_signatures(spark):
    rng = Random(4)
    passage = words(rng, 50)
    fragments = [
        f"{random_text(rng, 30)} {' '.join(passage[i : i + 49])} {random_text(rng, 30)}"
        for i in (0, 1) * 10
    ]
    rows = list(
        enumerate(
            [
                *fragments,
                " ".join(passage),
                f"{random_text(rng, 9)} {' '.join(passage)}",
            ]
        )
    )
    repeats = find_repeats(make_documents(spark, rows)).collect()
    assert [
        (repeat.doc_id, repeat.source_doc_id, repeat.words) for repeat in repeats
    ] == [(21, 20, 50)]
    assert_sound_and_complete(rows, repeats)


def brute_force_near_duplicates(rows):
    """Return 50-word spans that match an earlier document's in their first and last five words, with Jaccard >= 0.8."""
    windows_by_boundary = defaultdict(list)
    duplicates = []
    for doc_id, text in sorted(rows):
        tokens = list(re.finditer(r"\S+", text))
        for first, last in zip(tokens, tokens[49:]):
            passage = text[first.start() : last.end()]
            shingles, candidates = (
                shingle_set(passage),
                windows_by_boundary[(*passage.split()[:5], *passage.split()[-5:])],
            )
            if any(
                other_id < doc_id
                and len(shingles & other) / len(shingles | other) >= 0.8
                for other_id, other in candidates
            ):
                duplicates.append((doc_id, first.start(), last.end()))
            candidates.append((doc_id, shingles))
    return duplicates


@pytest.mark.parametrize("tile_runs", [1000, 2])
def test_near_duplicates_with_earlier_fragments_match_brute_force(
    spark, monkeypatch, tile_runs
):
    monkeypatch.setattr("pledgeline.llm.passages._TILE_RUNS", tile_runs, raising=False)
    rng, texts, expected = Random(16), [], []
    for _ in range(10):
        passage = words(rng, 60)
        copies = [
            [*passage[:30], word, *passage[31:]]
            for word in (passage[30], "one", "other", "third")
        ]
        fragments = [passage[i : i + 49] for i in (0, 4, 8, 11) * 2]
        texts += [
            " ".join(words(rng, 20) + tokens + words(rng, 20))
            for tokens in fragments + copies
        ]
        expected += [(len(texts) - offset, 60) for offset in (3, 2, 1)]
    rows = list(enumerate(texts))
    # With this many signatures every similar pair shares one, so a miss can only come from a skipped candidate source.
    repeats = find_repeats(
        make_documents(spark, rows), SearchConfig(signatures=12)
    ).collect()
    assert_sound_and_complete(rows, repeats)
    expected_spans = brute_force_near_duplicates(rows)
    assert {repeat.doc_id for repeat in repeats} == {
        doc_id for doc_id, _, _ in expected_spans
    }
    for doc_id, start, end in expected_spans:
        assert any(
            r.doc_id == doc_id and r.start <= start and end <= r.end for r in repeats
        )
    assert sorted((repeat.doc_id, repeat.words) for repeat in repeats) == expected


def test_earlier_fragments_do_not_reduce_near_duplicate_recall(spark):
    rng, fragments, pairs = Random(17), [], []
    for _ in range(100):
        passage = words(rng, 60)
        fragments += [
            " ".join(words(rng, 20) + tokens + words(rng, 20))
            for tokens in (passage[:49], passage[11:])
        ]
        pairs += [" ".join(passage), " ".join([*passage[:30], "other", *passage[31:]])]
    without_fragments, with_fragments = (
        {
            repeat.doc_id
            for repeat in find_repeats(
                make_documents(spark, enumerate(earlier + pairs, -len(earlier)))
            ).collect()
        }
        for earlier in ([], fragments)
    )
    assert (
        len(with_fragments) == len(without_fragments) >= 97
        and with_fragments == without_fragments
    )


def test_sample_documents_match_brute_force(spark, sample_data):
    sample = pq.read_table(sample_data / "sf0.01" / "documents.parquet")
    rows = zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist())
    assert_sound_and_complete(
        rows, repeated_passages(spark, str(sample_data / "sf0.01")).collect()
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_repeats(make_documents(spark, [])).collect() == []


def test_config_rejects_min_shared_above_signature_count():
    with pytest.raises(ValueError, match="min_shared"):
        SearchConfig(signatures=2, min_shared=3)


def test_recall_for_near_duplicates_just_above_threshold(spark):
    rng, rows = Random(14), []
    for pair in range(200):
        passage = words(rng, 100)
        reworded = [*passage[:33], "one", *passage[34:66], "other", *passage[67:]]
        rows += [
            (2 * pair + n, " ".join(words(rng, 40) + tokens + words(rng, 40)))
            for n, tokens in enumerate((passage, reworded))
        ]
    repeats = find_repeats(make_documents(spark, rows)).collect()
    assert_sound_and_complete(rows, repeats)
    assert len({repeat.doc_id for repeat in repeats}) >= 190


@pytest.mark.parametrize("surrounding", [0, 40])
def test_recall_for_minimum_length_near_duplicates_at_threshold(spark, surrounding):
    # Changing one interior word of 50 gives a Jaccard similarity of 41/51, at which 1.6% of pairs share no signature.
    rng, rows = Random(15), []
    for pair in range(1000):
        passage, position = words(rng, 50), rng.randrange(5, 45)
        rows += [
            (
                2 * pair + n,
                " ".join(words(rng, surrounding) + tokens + words(rng, surrounding)),
            )
            for n, tokens in enumerate(
                (passage, [*passage[:position], "other", *passage[position + 1 :]])
            )
        ]
    repeats = find_repeats(make_documents(spark, rows)).collect()
    assert_sound_and_complete(rows, repeats)
    assert len({repeat.doc_id for repeat in repeats}) >= 970


@pytest.mark.parametrize("batch_rows", [1000, 7])
def test_prunes_candidates_below_threshold_before_pairwise_comparison(
    monkeypatch, batch_rows
):
    # With four adjacent words changed, texts share 38 of their 46 shingles but have a Jaccard similarity of only 38/54.
    rng = Random(18)
    passage = words(rng, 50)
    texts = [[*passage[:20], *words(rng, 4), *passage[24:]] for _ in range(200)]
    texts.append([*texts[150][:21], "other", *texts[150][22:]])
    unrelated = [{"text_hash": -1, "first": 0, "last": 0}]
    run = {
        "signature": 1,
        "tile": 0,
        "first": 0,
        "offset": 0,
        "holds": True,
        "settled": unrelated,
    }
    tile = pa.Table.from_pylist(
        [
            run | {"doc_id": n, "text_hash": n, "text": " ".join(t)}
            for n, t in enumerate(texts)
        ]
    )
    stub_df = SimpleNamespace(
        mapInArrow=lambda verify, _: verify(iter(tile.to_batches(batch_rows)))
    )
    monkeypatch.setattr(passages, "_tiles", lambda *_: stub_df)
    monkeypatch.setattr(passages, "store", pa.Table.from_batches)
    monkeypatch.setattr(
        passages,
        "_similar_spans",
        comparison_spy := Mock(wraps=passages._similar_spans),
    )

    matches = passages._match_other_sources(
        None, None, None, SearchConfig()
    ).to_pylist()
    assert [
        (row["doc_id"], row["source_doc_id"], row["similarity"]) for row in matches
    ] == [(200, 150, 41 / 51)]
    assert comparison_spy.call_count == 1


def test_tile_count_for_frequent_signature_is_linear_in_run_count(spark, monkeypatch):
    monkeypatch.setattr(passages, "_TILE_RUNS", 2)
    texts = make_documents(
        spark, [(n, random_text(Random(n), 50)) for n in range(50)]
    ).select("doc_id", "text")
    runs = texts.selectExpr("1L AS signature", "doc_id", "0L AS first", "0L AS last")
    unresolved_runs = runs.selectExpr(
        "*", "array(struct(0L AS text_hash, 0L AS first, 0L AS last)) AS settled"
    )
    rows = passages._tiles(texts, runs, unresolved_runs, SearchConfig()).collect()
    assert len({row.tile for row in rows}) <= 25
    candidate_pairs = [
        (a.doc_id, b.doc_id)
        for a in rows
        if a.settled
        for b in rows
        if b.holds and a.tile == b.tile
    ]
    assert sorted(candidate_pairs) == [(a, b) for a in range(50) for b in range(50)]
