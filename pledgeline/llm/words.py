"""Vectorized word splitting and shingling of Arrow batches into flat arrays of 64-bit hashes."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of text bytes to process at once. A longer text is never split across slices.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )


# Byte translation tables that lowercase A-Z and map word separators to spaces.
SPLIT_ON_WHITESPACE = _build_translation_table(whitespace)
SPLIT_ON_WHITESPACE_AND_PUNCTUATION = _build_translation_table(whitespace + punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * _GOLDEN_RATIO + second)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class Ragged(NamedTuple):
    """Ragged array with one row per text; row `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def runs(self) -> list[np.ndarray]:
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


class Words:
    """A batch of texts split into words. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array, translation_table: bytes = SPLIT_ON_WHITESPACE):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with trailing spaces so an 8-byte read from the start of any word stays in bounds.
        self._bytes = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self._text_starts = np.cumsum([1] + [len(text) + 1 for text in encoded])
        in_word = np.frombuffer(self._bytes, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = edges[::2].copy()
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def hashes(self, stem_bytes: int | None = None) -> Ragged:
        """Hash each word, or only its first `stem_bytes` bytes if given."""
        lengths = (
            self._lengths
            if stem_bytes is None
            else np.minimum(self._lengths, stem_bytes)
        )
        windows = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        totals = (
            windows[self._starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * _GOLDEN_RATIO
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = (
            windows[self._starts[indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[indices] - offsets, 8)]
        )
        np.add.at(totals, indices, combine_hashes(offsets.view(np.uint64), chunks))
        return Ragged(mix64(totals), self.bounds)

    def spans(self) -> Ragged:
        """Return the start and exclusive end of each word within its text, in code points."""
        continuations = np.flatnonzero(
            np.frombuffer(self._bytes, np.uint8) >> 6 == 0b10
        )
        edges = np.stack([self._starts, self._starts + self._lengths], axis=1)
        text_offsets = self._text_starts[:-1] - np.searchsorted(
            continuations, self._text_starts[:-1]
        )
        spans = (
            edges
            - np.searchsorted(continuations, edges)
            - np.repeat(text_offsets, np.diff(self.bounds))[:, None]
        )
        return Ragged(spans, self.bounds)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` consecutive words. A non-empty text with fewer words yields one shingle."""
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    sizes, starts = words.sizes, words.bounds[:-1]
    rolling_hashes = np.zeros(len(words.values), np.uint64)
    text_hashes = np.zeros(len(sizes), np.uint64)
    for step in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[step : step + len(rolling_hashes)]
        is_last_word = sizes == step + 1
        text_hashes[is_last_word] = rolling_hashes[starts[is_last_word]]
    is_short = (sizes > 0) & (sizes < width)
    rolling_hashes[starts[is_short]] = text_hashes[is_short]
    counts = np.where(is_short, 1, np.maximum(sizes - width + 1, 0))
    return Ragged.of_sizes(mix64(rolling_hashes[concat_ranges(starts, counts)]), counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into consecutive slices of about `slice_bytes` to limit memory use per task."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `slice_bytes` in its `text` column."""
    for batch in batches:
        for text_slice in text_slices(batch["text"], slice_bytes):
            yield batch[text_slice]
