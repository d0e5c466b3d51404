import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgeline.llm.words import Words, hash_shingles, text_slices

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ\0\x1c\xa0\U0001f600 \t\n\x0b", max_size=40), max_size=6
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    tokenised = Words(pa.array(texts, pa.string()))
    pairs = set()
    for text, hashes, spans in zip(
        texts,
        hash_shingles(tokenised.hashes(), 3).runs(),
        tokenised.spans().runs(),
        strict=True,
    ):
        matches = list(re.finditer(r"[^ \t-\r]+", text or ""))
        assert [match.span() for match in matches] == list(map(tuple, spans))
        tokens = tuple(match[0].replace("A", "a") for match in matches)
        pairs |= set(
            zip(
                [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))],
                hashes,
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({shingle_hash for _, shingle_hash in pairs})
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * length for length in range(1, 101)
    ]
    assert len(np.unique(Words(pa.array(variants)).hashes().values)) == 200


def test_slices_cover_all_rows_and_split_after_long_text():
    texts = pa.array(["a", None, "b" * 100, "c", "d"])
    assert (
        text_slices(texts, 50) == [slice(0, 3), slice(3, 5)]
        and text_slices(texts[:0]) == []
    )
