"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pledgeline.llm.steps import select_doc_texts
from pledgeline.llm.words import rebatch_by_text_size

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# These limits cap the word token cache at about 35 MB per Python worker.
MAX_KNOWN_WORDS = 170_000
MAX_ENTRY_BYTES = 64

# Number of one-byte hash fingerprints kept for recent cache misses, used to detect a word's second occurrence.
_SEEN_WORDS_CAPACITY = 1 << 18

# Normalizers and pre-tokenizers of a tokenizer that lowercases, drops whitespace and treats words independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters followed by common punctuation. For such words, the steps above only lowercase and split once.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;?]*)")
_PIECES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "ids": pa.binary()}
)


class _WordTokenCache(dict):
    """Cache of packed token ids per word, which avoids calling the tokenizer for every occurrence.

    Most distinct words occur only once and would pollute the cache, so a word is admitted on its second occurrence.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model_alphabet = {
            code: pre_tokenize(chr(code))[0][0] for code in range(0xC0, 0x100)
        }
        self._sightings = bytearray(_SEEN_WORDS_CAPACITY)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            ids = _encode_to_bytes(self._tokenizer, text)
        elif text in (letters := plain_match[1].lower(), plain_match[2]):
            tokens = self._model.tokenize(
                text if text.isascii() else text.translate(self._model_alphabet)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = self[letters.encode()] + self[plain_match[2].encode()]
        slot, fingerprint = divmod(hash(word) % (256 * _SEEN_WORDS_CAPACITY), 256)
        if self._sightings[slot] != fingerprint:
            self._sightings[slot] = fingerprint
        elif len(word) + len(ids) <= MAX_ENTRY_BYTES:
            if len(self) >= MAX_KNOWN_WORDS:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(MAX_KNOWN_WORDS // 4):
                    self.popitem()
            self[word] = ids
        return ids


def build_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed 32-bit token ids, given a tokenizer's JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_cache_words = (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
    if not can_cache_words:
        return lambda text: _encode_to_bytes(tokenizer, text.decode(errors="replace"))
    encode_word = _WordTokenCache(tokenizer).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def token_pieces(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32). `eos_id` is appended to each
    document, so a null or empty text yields one token. Each row is a separate document, even if its id is null
    or duplicated. The tokenizer file, by default in `TOKENIZER_DIR`, is read on the driver and need not exist
    on the executors.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )
    eos_bytes = array("I", [eos_id]).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encode" not in tokenizer_bc.value:
            tokenizer_bc.value["encode"] = build_encoder(
                tokenizer_bc.value["definition"]
            )
        encode = tokenizer_bc.value["encode"]
        for batch in rebatch_by_text_size(batches):
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(),
                batch["text"].cast(pa.large_binary()).to_pylist(),
            ):
                ids = encode(text or b"") + eos_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // 4, max_length)
                ):
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            ids[4 * start : 4 * (start + max_length)],
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECES_SCHEMA)

    pieces = select_doc_texts(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, ids binary"
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length(ids) div 4 AS length", "ids"
    )


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
