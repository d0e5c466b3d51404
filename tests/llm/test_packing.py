import os
import tracemalloc
from collections import defaultdict
from math import ceil
from pathlib import Path
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pledgeline.llm import tokens
from pledgeline.llm.packing import (
    pack_best_fit,
    pack_pieces,
    packed_documents,
    assemble_sequences,
)
from pledgeline.llm.tokens import DEFAULT_TOKENIZER, build_encoder, token_pieces
from tests.llm.support import make_documents, random_text, table
from tests.support import assert_same_rows


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_chunks(rows, chunk_size):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), chunk_size):
            yield doc_id, start // chunk_size, start, len(
                token_ids[start : start + chunk_size]
            ), token_ids[start : start + chunk_size].tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 100)
    rng = Random(9)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encode = build_encoder(read_tokenizer_definition(name))
    fragments = [
        *map(chr, range(0x180)),
        *[" ", "the", "É", "'s", "."] * 40,
        *["\u0301", "Σ", "\u2003", "中", "<|endoftext|>"] * 5,
    ]
    for text in [
        "a" * 500,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)),
    ]:
        assert (
            list(np.frombuffer(encode(text.encode()), "<u4"))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(("letters", "occurrences"), [(8, 1), (60, 2)])
def test_encoder_does_not_cache_single_occurrence_or_long_words(letters, occurrences):
    rng = Random(3)
    encode = build_encoder(read_tokenizer_definition())
    texts = [
        ("".join(rng.choices(ascii_lowercase, k=letters)) + " ").encode() * occurrences
        for _ in range(20_000)
    ]
    tracemalloc.start()
    try:
        assert all(map(encode, texts))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 200_000


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    assert pack_best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_sample_documents_pack_into_near_optimal_sequence_count(spark, sample_data):
    documents = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    expected = list(
        reference_chunks(
            zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()), 2048
        )
    )
    packed_rows = packed_documents(spark, str(sample_data / "sf0.001")).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], crc32(chunk[4])) for chunk in expected],
    )
    assert count_gapless_sequences(packed_rows, 2048) <= 1.02 * ceil(
        sum(row.length for row in packed_rows) / 2048
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 15),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, random_text(Random(1), 5000)),
    ]
    packed_df = pack_pieces(token_pieces(make_documents(spark, rows), 16), 16).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual_chunks, reference_chunks(rows, 16))


@pytest.mark.parametrize(
    ("lengths", "most"),
    [([1, 2, 3, None, 0] * 80, 6), ([60] * 150, 150), ([45, 70] * 60, 90)],
)
def test_merges_underfilled_bins_across_groups(spark, lengths, most):
    chunks_df = table(
        spark, [(length, "stale") for length in lengths], "length long, offset string"
    )
    packed_rows = pack_pieces(chunks_df, 100, group_items=70).collect()
    assert sorted((row.length for row in packed_rows), key=str) == sorted(
        lengths, key=str
    )
    assert count_gapless_sequences(packed_rows, 100) <= most + 1


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(spark):
    assert pack_pieces(token_pieces(make_documents(spark, []), 16)).collect() == []
    with pytest.raises(ValueError, match="outside 0 to 16"):
        pack_pieces(table(spark, [(17,)], "length long"), 16)
