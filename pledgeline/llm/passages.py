"""Detect and remove exact and near-duplicate passages across documents.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). Tokens are word shingles. For a given hash function, each node in the Cartesian
tree of a text's token hashes is a *compact window*: all subsequences within it that cross its centre have the
same min-hash. Only windows at least as wide as a passage are needed, about one for every 24 words.

1. Interval-join the windows of several hash functions to get *runs* of passages that share a signature.
2. Match each run whose signature occurs in an earlier document against the earliest such document.
3. Verify candidates by comparing the texts where runs of enough signatures overlap and have the same source.
4. The earliest document with a signature may be a false positive. Match unresolved passages by exact
   fingerprint against all documents with that signature, so an exact duplicate is never missed.
5. Compare the remaining passages with the signature's other earlier documents until one matches or none
   are left. A near-duplicate that shares no signature with its source is missed.

The earliest document is the one with the smallest id, and it keeps the passage. Words are split on ASCII
whitespace, and A-Z is lower-cased. Rows with a null id, and texts that are null or shorter than a passage, are
ignored. Rows with the same id count as one document and are never matched against each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pledgeline.llm.spans import replace_spans
from pledgeline.llm.steps import (
    ORDER_SENSITIVE_SETTINGS,
    broadcast_if_small,
    left_join_value,
    read,
    store,
    select_doc_texts,
)
from pledgeline.llm.words import (
    Ragged,
    Words,
    combine_hashes,
    distinct,
    concat_ranges,
    run_starts,
    hash_shingles,
    rebatch_by_text_size,
    text_slices,
)

# Invertible multiplicative hash for 32-bit positions. The modular inverse recovers the position.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1

# A signature's low bits encode its index among the signatures of a passage.
_MAX_SIGNATURES = 16

# Base number of source runs and of unresolved runs per tile. Skewed signatures are split across several tiles.
# Tile dimensions grow with the square root of the count, up to a capped factor, to shuffle fewer copies of each excerpt.
_TILE_RUNS = 1000
_MAX_TILE_GROWTH = 16
_BATCH_ROWS = 10_000

# Number of (source, shingle of an unresolved run) pairs evaluated per block.
_BLOCK_CELLS = 1 << 16
_ROUNDING_TOLERANCE = 1e-3

_RUN_COLUMNS = ("signature", "doc_id", "first", "last")
_SOURCE_COLUMNS = ("source_doc_id", "source_start", "source_end")
_PASSAGE_COLUMNS = (
    "doc_id",
    "text_hash",
    "first_word",
    "end_word",
    "start",
    "end",
    *_SOURCE_COLUMNS,
)
_PIECE_COLUMNS = (*_PASSAGE_COLUMNS, "first", "last", "source_first", "source_last")


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding passages of at least `min_words` with a shingle Jaccard index of at least `threshold`.

    A passage has `signatures` signatures of `hashes` min-hashes each. A range that shares `min_shared` signatures with
    their earliest document is verified as a whole, and other ranges run by run. Two passages of similarity `s` share no
    signature with probability `(1 - s ** hashes) ** signatures`: 1.7% at 0.8.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    signatures: int = 4
    hashes: int = 2
    min_shared: int = 1

    def __post_init__(self):
        if (
            not 1 <= self.min_shared <= self.signatures <= _MAX_SIGNATURES
            or self.min_words <= self.shingle_words
        ):
            raise ValueError(
                f"need 1 <= min_shared <= signatures <= {_MAX_SIGNATURES} and min_words > shingle_words"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(hashes: Ragged, width: int) -> np.ndarray:
    """Return the start, centre and exclusive end of each Cartesian tree node spanning at least `width` hashes.

    All trees are built together, one level at a time. Ties between hashes are broken pseudo-randomly, which keeps
    the tree of a repetitive text shallow.
    """
    positions = (
        np.arange(len(hashes.values), dtype=np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    )
    keys = np.append(hashes.values >> 32 << 32 | positions, np.uint64(0))
    intervals = np.stack([hashes.bounds[:-1], hashes.bounds[1:]], axis=1)
    nodes = [np.empty((0, 3), np.int64)]
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: intervals[-1, 1] + 1], intervals.ravel())[
            ::2
        ]
        centres = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
        nodes.append(np.stack([intervals[:, 0], centres, intervals[:, 1]], axis=1))
        intervals = np.stack(
            [intervals[:, 0], centres, centres + 1, intervals[:, 1]], axis=1
        ).reshape(-1, 2)
    windows = np.concatenate(nodes)
    return windows[np.argsort(windows[:, 1])]


def find_repeats(docs: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Return one row per duplicate passage, with its location, its source location and their verified `similarity`.

    `start`, `end`, `source_start` and `source_end` are code point offsets, with exclusive ends. `text_hash`
    distinguishes different texts with the same id. Passages in a document may overlap, but none contains another.
    """
    texts = select_doc_texts(docs).where("doc_id IS NOT NULL")
    runs = _find_shared_runs(texts, search)
    matches = _find_earliest_matches(runs)
    verified = _verified(texts, _find_candidates(matches, search), search)
    candidate_runs = runs.join(
        broadcast_if_small(_find_unresolved_signatures(matches, verified, search)),
        "signature",
        "semi",
    )
    passages = verified.unionByName(
        store(
            _find_exact_matches(texts, store(candidate_runs.drop("signature")), search)
        )
    )

    fragments = _match_other_sources(
        texts, runs, _find_unresolved_runs(texts, matches, passages, search), search
    )
    # Merge adjacent fragments from the same source if the combined passage meets the similarity threshold.
    merged = _verified(
        texts, _find_candidates(fragments, replace(search, min_shared=1)), search
    )

    passage_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        "start", F.desc("end"), F.desc("similarity"), *_SOURCE_COLUMNS
    )
    max_previous_end = F.max("end").over(
        passage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.unionByName(merged)
        .unionByName(fragments.select(passages.columns))
        .withColumn("reach", max_previous_end)
        .where("reach IS NULL OR end > reach")
        .selectExpr(
            "doc_id",
            "start",
            "end",
            "end_word - first_word AS words",
            *_SOURCE_COLUMNS,
            "similarity",
            "text_hash",
        )
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the passages returned by `find_repeats` from `text`, preserving all rows and columns."""
    sorted_spans = F.expr(
        "sort_array(collect_list(struct(int(start) AS start, int(end) AS end)))"
    )
    spans = repeats.groupBy(F.xxhash64("doc_id", "text_hash")).agg(sorted_spans)
    joined, spans_col = left_join_value(
        docs, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")), spans
    )
    deduplicated_text = replace_spans(
        F.col("text"), F.col(spans_col), lambda span: F.lit("")
    )
    return joined.withColumn(
        "text", F.when(F.isnull(spans_col), F.col("text")).otherwise(deduplicated_text)
    ).drop(spans_col)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are near-duplicates of a passage in an earlier document."""
    return find_repeats(read(spark, source_dir, "documents")).drop("text_hash")


def _compute_signature_runs(
    tokens: Ragged, signature_index: int, search: SearchConfig
) -> np.ndarray:
    """Return four rows: signature, text index, and the first and last start word of passages with that signature."""
    window_starts, min_hashes = [], []
    for seed in range(
        signature_index * search.hashes, (signature_index + 1) * search.hashes
    ):
        starts, centres, _ = compact_windows(
            Ragged(combine_hashes(tokens.values, seed), tokens.bounds), search.width
        ).T
        window_starts.append(np.maximum(starts, centres - search.width + 1))
        min_hashes.append(tokens.values[centres])
    # Each hash function's windows partition a text's passage starts, so the interval join just merges their boundaries.
    boundaries = distinct(np.concatenate(window_starts))
    signatures = np.zeros(len(boundaries), np.uint64)
    for window_start, min_hash in zip(window_starts, min_hashes):
        signatures = combine_hashes(
            signatures, min_hash[np.searchsorted(window_start, boundaries, "right") - 1]
        )
    text_indices = np.searchsorted(tokens.bounds, boundaries, "right") - 1
    is_run_start = run_starts(signatures) | run_starts(text_indices)
    boundaries = boundaries[is_run_start]
    text_indices = text_indices[is_run_start]
    signatures = signatures[is_run_start] * _MAX_SIGNATURES + signature_index
    last_starts = np.minimum(
        np.append(boundaries[1:], len(tokens.values)) - 1,
        tokens.bounds[text_indices + 1] - search.width,
    )
    return np.stack(
        [
            signatures.view(np.int64),
            text_indices,
            boundaries - tokens.bounds[text_indices],
            last_starts - tokens.bounds[text_indices],
        ]
    )


def _find_shared_runs(texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Return `signature`, `doc_id`, `first` and `last` for runs whose signature occurs more than once.

    Each task detects frequent signatures locally and salts their runs to avoid skew. It sends a single marker row
    to the signature's unsalted partition, where the runs that could not be classified locally are counted.
    """

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_signatures = np.empty(0, np.int64)
        for batch in rebatch_by_text_size(batches):
            tokens = hash_shingles(Words(batch["text"]).hashes(), search.shingle_words)
            runs = np.hstack(
                [
                    _compute_signature_runs(tokens, index, search)
                    for index in range(search.signatures)
                ]
            )
            signatures, text_indices, first_starts, last_starts = runs[
                :, np.argsort(runs[0])
            ]
            is_first = run_starts(signatures)
            has_marker = np.searchsorted(hot_signatures, signatures) < np.searchsorted(
                hot_signatures, signatures, "right"
            )
            is_salted = has_marker | ~(is_first & np.roll(is_first, -1))
            hot_signatures = signatures[is_salted & is_first]
            markers = signatures[is_salted & is_first & ~has_marker]
            # Pack each run into one long to reduce the size of the largest shuffle. Salted runs are negative.
            packed = (first_starts << 32 | last_starts) ^ -is_salted.astype(np.int64)
            yield pa.record_batch(
                {
                    "signature": signatures,
                    "doc_id": batch["doc_id"].take(text_indices),
                    "run": packed,
                }
            )
            nulls = pa.nulls(len(markers), pa.int64())
            yield pa.record_batch({"signature": markers, "doc_id": nulls, "run": nulls})

    runs = texts.mapInArrow(generate_runs, "signature long, doc_id long, run long")
    salted = runs.selectExpr(
        "*", "if(run < 0, monotonically_increasing_id(), -1) AS salt"
    )
    counted = salted.selectExpr(
        "*", "count(*) OVER (PARTITION BY signature, salt) AS holders"
    )
    shared = counted.where("run < 0 OR (run >= 0 AND holders > 1)").withColumn(
        "run", F.expr("if(run < 0, ~run, run)")
    )
    unpacked = shared.selectExpr(
        "signature",
        "doc_id",
        "shiftright(run, 32) AS first",
        f"run & {_LOW_32_MASK} AS last",
    )
    return store(unpacked, ORDER_SENSITIVE_SETTINGS)


def _find_earliest_matches(runs: DataFrame) -> DataFrame:
    """Join each run to the first run with the same signature, if that run is in an earlier document."""
    earliest = runs.groupBy("signature").agg(
        F.expr("min(struct(doc_id, first, last)) AS run"),
        F.expr("max(doc_id) AS latest"),
    )
    sources = store(earliest.where("run.doc_id < latest").select("signature", "run.*"))
    matched = runs.join(
        sources.toDF("signature", "source_doc_id", "source_first", "source_last"),
        "signature",
    )
    return store(matched.where("doc_id > source_doc_id").distinct())


def _find_candidates(matches: DataFrame, search: SearchConfig) -> DataFrame:
    """Merge matched runs into ranges per document and source, keeping those where `min_shared` runs overlap at some point."""
    running_window = "OVER (PARTITION BY doc_id, source_doc_id ORDER BY at, step ROWS UNBOUNDED PRECEDING)"
    previous_position = (
        "lag(at) OVER (PARTITION BY doc_id, source_doc_id ORDER BY at, step)"
    )
    events = matches.selectExpr("*", "stack(2, first, 1, last + 1, -1) AS (at, step)")
    grouped_events = events.selectExpr(
        "*", f"sum(step) {running_window} AS depth", f"at - {previous_position} AS gap"
    ).selectExpr(
        "*",
        f"count_if(depth = 1 AND step = 1 AND gap > {search.width}) {running_window} AS stretch",
    )
    spans = grouped_events.groupBy("doc_id", "source_doc_id", "stretch").agg(
        F.expr("min(at) AS first"),
        F.expr("max(at) - 1 AS last"),
        F.expr("min(source_first) AS source_first"),
        F.expr("max(source_last) AS source_last"),
        F.expr("max(depth) AS depth"),
    )
    return store(
        spans.where(F.col("depth") >= search.min_shared).drop("stretch", "depth")
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _extract_excerpts(
    texts: DataFrame, requests: DataFrame, search: SearchConfig
) -> DataFrame:
    """Extract the `text` and document `offset` covering the passages that start from word `first` to word `last`.

    Other columns of `requests` are passed through.
    """
    schema = requests.selectExpr(
        "*", "0L AS text_hash", "0L AS offset", "'' AS text"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            spans, request_batch = Words(
                batch["text"]
            ).spans(), pa.RecordBatch.from_struct_array(batch["requests"].flatten())
            text_indices = _list_parent_indices(batch["requests"])
            first_starts, last_starts = (
                spans.bounds[text_indices] + request_batch[name].to_numpy()
                for name in ("first", "last")
            )
            ends = np.minimum(
                last_starts + search.min_words, spans.bounds[text_indices + 1]
            )
            if len(valid := np.flatnonzero(ends - first_starts >= search.min_words)):
                text_indices, starts, ends = (
                    text_indices[valid],
                    spans.values[first_starts[valid], 0],
                    spans.values[ends[valid] - 1, 1],
                )
                documents, locations = batch["text"].to_pylist(), zip(
                    text_indices.tolist(), starts.tolist(), ends.tolist()
                )
                columns = {
                    name: request_batch[name].take(valid)
                    for name in request_batch.schema.names
                }
                columns |= {
                    name: batch[name].take(text_indices)
                    for name in ("doc_id", "text_hash")
                }
                columns |= {
                    "offset": starts,
                    "text": [
                        documents[index][start:end] for index, start, end in locations
                    ],
                }
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # The number of distinct requests per document is bounded by its length, however many documents duplicate it.
    distinct_requests = F.collect_set(F.struct(*requests.drop("doc_id").columns))
    requests_by_doc = requests.groupBy("doc_id").agg(
        distinct_requests.alias("requests")
    )
    requested_texts = texts.join(
        broadcast_if_small(requests.select("doc_id").distinct()), "doc_id", "semi"
    ).distinct()
    joined = requested_texts.join(requests_by_doc, "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return store(joined.mapInArrow(slice_texts, schema))


def _parse_excerpts(
    excerpts: pa.Array, offsets: pa.Array, search: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each excerpt's shingle hashes and document-relative word spans."""
    for chunk in text_slices(excerpts):
        words = Words(excerpts[chunk])
        spans = (
            local_spans + offset
            for local_spans, offset in zip(
                words.spans().runs(), offsets[chunk].to_pylist()
            )
        )
        yield from zip(
            hash_shingles(words.hashes(), search.shingle_words).runs(), spans
        )


def _similar_spans(
    own: np.ndarray, source: np.ndarray, search: SearchConfig
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield span pairs from two shingle sequences that meet the length and similarity thresholds, with their Jaccard index.

    A span begins and ends on shared shingles. Spans below the similarity threshold are split at the largest gap.
    """
    order = np.argsort(source, kind="stable")
    match_indices = order.take(np.searchsorted(source[order], own), mode="clip")
    positions = np.flatnonzero(source[match_indices] == own)
    pending = [(positions, match_indices[positions])]
    while pending:
        positions, source_positions = pending.pop()
        if not len(positions) or positions[-1] + 1 - positions[0] < search.width:
            continue
        bounds = (
            positions[0],
            positions[-1] + 1,
            source_positions.min(),
            source_positions.max() + 1,
        )
        shingles = distinct(own[bounds[0] : bounds[1]])
        source_shingles = distinct(source[bounds[2] : bounds[3]])
        union_size = len(distinct(np.concatenate([shingles, source_shingles])))
        if (
            similarity := (len(shingles) + len(source_shingles) - union_size)
            / union_size
        ) >= search.threshold:
            yield *bounds, similarity
        else:
            gaps = np.maximum(np.diff(positions), np.abs(np.diff(source_positions)))
            max_gap_indices = np.flatnonzero(gaps == gaps.max())
            split = max_gap_indices[len(max_gap_indices) // 2] + 1
            pending += [
                (positions[:split], source_positions[:split]),
                (positions[split:], source_positions[split:]),
            ]


def _verified(
    texts: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare each candidate with its source text and return the passages that meet the similarity threshold."""
    shingle_overlap = search.shingle_words - 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = []
            pairs = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("doc_id", "text_hash", "first", "source_doc_id")
                )
            )
            parsed = (
                _parse_excerpts(
                    batch[f"{prefix}text"], batch[f"{prefix}offset"], search
                )
                for prefix in ("", "source_")
            )
            for (
                (doc_id, text_hash, first, source_id),
                (shingles, spans),
                (source, source_spans),
            ) in zip(pairs, *parsed):
                for start, end, source_start, source_end, similarity in _similar_spans(
                    shingles, source, search
                ):
                    location = (
                        first + start,
                        first + end + shingle_overlap,
                        spans[start, 0],
                        spans[end + shingle_overlap - 1, 1],
                    )
                    source_location = (
                        source_id,
                        source_spans[source_start, 0],
                        source_spans[source_end + shingle_overlap - 1, 1],
                    )
                    passages.append(
                        (doc_id, text_hash, *location, *source_location, similarity)
                    )
            if passages:
                yield pa.record_batch(
                    list(map(np.array, zip(*passages))),
                    names=[*_PASSAGE_COLUMNS, "similarity"],
                )

    keys = ["doc_id", "first", "last"]
    source_keys = [f"source_{key}" for key in keys]
    excerpts = _extract_excerpts(
        texts, candidates.select(keys).union(candidates.select(source_keys)), search
    )
    sources = excerpts.toDF(*(f"source_{name}" for name in excerpts.columns))
    pairs = candidates.join(excerpts, keys).join(sources, source_keys)
    return store(
        pairs.mapInArrow(
            verify,
            ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
            + ", similarity double",
        )
    )


def _find_unresolved_signatures(
    matches: DataFrame, verified: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the first signature of each passage whose signatures all occur earlier but that no verified passage covers."""
    first_signature = f"if(pmod(signature, {_MAX_SIGNATURES}) = 0, signature, NULL)"
    match_events = matches.selectExpr(
        "doc_id",
        f"stack(2, first, 1, {first_signature}, last + 1, -1, NULL) AS (at, step, opened)",
    )
    verified_events = verified.selectExpr(
        "doc_id",
        f"stack(2, first_word, -1, NULL, end_word - {search.min_words - 1}, 1, NULL)",
    )
    running_window = "OVER (PARTITION BY doc_id ORDER BY at)"
    coverage = match_events.union(verified_events).selectExpr(
        f"sum(step) {running_window} AS depth",
        f"last(opened, true) {running_window} AS signature",
    )
    return store(
        coverage.where(F.col("depth") >= search.signatures)
        .select("signature")
        .distinct()
    )


def _find_exact_matches(
    texts: DataFrame, runs: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find the passages in `runs` that exactly match a passage in an earlier document's runs."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words(batch["text"])
            hashes = hash_shingles(words.hashes(), search.min_words)
            spans = words.spans().values
            rows = batch.drop_columns(["text"]).take(hashes.owners)
            word_offsets = np.arange(len(hashes.values)) - hashes.bounds[hashes.owners]
            word_indices = words.bounds[hashes.owners] + word_offsets
            char_offsets = rows["offset"].to_numpy()
            yield pa.record_batch(
                {
                    "print": hashes.values.view(np.int64),
                    "doc_id": rows["doc_id"],
                    "text_hash": rows["text_hash"],
                    "word": rows["first"].to_numpy() + word_offsets,
                    "start": char_offsets + spans[word_indices, 0],
                    "end": char_offsets + spans[word_indices + search.min_words - 1, 1],
                }
            )

    schema = "print long, doc_id long, text_hash long, word long, start long, end long"
    fingerprints = store(
        _extract_excerpts(texts, runs, search).mapInArrow(compute_fingerprints, schema)
    )
    earliest = fingerprints.groupBy("print").agg(
        F.expr("min(struct(doc_id, text_hash, word, start, end)) AS source"),
        F.expr("max(doc_id) AS latest"),
    )
    duplicates = fingerprints.join(
        store(earliest.where("source.doc_id < latest")), "print"
    ).where("doc_id > source.doc_id")
    aligned = duplicates.selectExpr(
        "*", "struct(source.doc_id, source.text_hash, word - source.word) AS alignment"
    )
    island_id = "word - row_number() OVER (PARTITION BY doc_id, text_hash, alignment ORDER BY word) AS streak"
    islands = aligned.selectExpr("*", island_id).groupBy(
        "doc_id", "text_hash", "alignment", "streak"
    )
    return islands.agg(
        F.expr("min(word) AS first_word"),
        F.expr(f"max(word) + {search.min_words} AS end_word"),
        F.expr("min(start) AS start"),
        F.expr("max(end) AS end"),
        F.expr("min(source.doc_id) AS source_doc_id"),
        F.expr("min(source.start) AS source_start"),
        F.expr("max(source.end) AS source_end"),
    ).select(*_PASSAGE_COLUMNS, F.lit(1.0).alias("similarity"))


def _find_unresolved_runs(
    texts: DataFrame, matches: DataFrame, passages: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the matched runs not contained in any of `passages`, with their resolved start ranges in `settled`."""
    start_range = (
        f"struct(text_hash, first_word AS first, end_word - {search.min_words} AS last)"
    )
    # A run does not record which of an id's texts it came from, so runs with duplicate ids are checked on their excerpts.
    duplicate_ids = (
        texts.groupBy("doc_id")
        .agg(F.expr("count(*) > 1 AS repeated"))
        .where("repeated")
    )
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.expr(f"collect_set({start_range}) AS passages")
    )
    runs = matches.join(
        store(passages_by_doc.join(duplicate_ids, "doc_id", "left")), "doc_id", "left"
    )
    resolved_ranges = F.expr(
        "filter(coalesce(passages, array()), own -> own.first <= last AND own.last >= first)"
    )
    is_covered = "exists(settled, own -> own.first <= first AND own.last >= last)"
    return store(
        runs.withColumn("settled", resolved_ranges)
        .where(f"repeated OR NOT {is_covered}")
        .select(*_RUN_COLUMNS, "settled")
    )


def _tiles(
    texts: DataFrame, runs: DataFrame, unresolved_runs: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return excerpts of unresolved runs and their candidate sources, sorted by signature, `tile` and document.

    Both sides are salted, and a tile is a pair of salts, so each (unresolved run, source) pair is in exactly one tile.
    Within a tile, a row is a source if `holds` is true, and needs matching if `settled` is not null.
    """
    num_salts = f"ceil(greatest(sqrt(count(*) / {_TILE_RUNS}), count(*) / {_TILE_RUNS * _MAX_TILE_GROWTH}))"
    unresolved_stats = store(
        unresolved_runs.groupBy("signature").agg(
            F.expr("max(doc_id) AS latest"), F.expr(f"{num_salts} AS open_salts")
        )
    )
    sources = store(
        runs.join(broadcast_if_small(unresolved_stats), "signature")
        .where("doc_id <= latest")
        .drop("latest")
    )
    source_stats = store(
        sources.groupBy("signature").agg(F.expr(f"{num_salts} AS held_salts"))
    )
    requests = sources.join(broadcast_if_small(source_stats), "signature").join(
        unresolved_runs, list(_RUN_COLUMNS), "left"
    )
    salted = _extract_excerpts(texts, store(requests), search).selectExpr(
        "*",
        *(
            f"pmod(xxhash64(doc_id, first), {side}_salts) AS {side}_salt"
            for side in ("open", "held")
        ),
    )
    source_tiles = (
        "transform(sequence(0, open_salts - 1), salt -> salt * held_salts + held_salt)"
    )
    unresolved_tiles = (
        "sequence(open_salt * held_salts, (open_salt + 1) * held_salts - 1)"
    )
    tile = f"explode(if(settled IS NULL, {source_tiles}, array_union({source_tiles}, {unresolved_tiles}))) AS tile"
    roles = (
        "tile % held_salts = held_salt AS holds",
        "if(tile DIV held_salts = open_salt, settled, NULL) AS settled",
    )
    tiles = salted.selectExpr("*", tile).selectExpr(
        "signature", "tile", "doc_id", "first", "text_hash", "offset", "text", *roles
    )
    return tiles.repartition("signature", "tile").sortWithinPartitions(
        tiles.columns[:5]
    )


def _tile_starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return run_starts(rows["signature"].to_numpy()) | run_starts(
        rows["tile"].to_numpy()
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into small tables without splitting any tile."""
    buffered = []
    for batch in rebatch_by_text_size(batches):
        rows = pa.Table.from_batches([*buffered, batch])
        if last_tile_start := int(np.flatnonzero(_tile_starts(rows))[-1]):
            yield rows[:last_tile_start]
        buffered = rows[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


class _TileIndex:
    """Inverted index over a batch of complete tiles, mapping each shingle in a tile to its distinct source excerpts.

    All shingles are stored in one flat array. A minimum-length passage is identified by its start index in that array.
    """

    def __init__(self, rows: pa.Table, search: SearchConfig):
        self._rows = rows
        self._search = search
        texts = rows["text"]
        chunks = [
            hash_shingles(Words(texts[chunk]).hashes(), search.shingle_words)
            for chunk in text_slices(texts)
        ]
        tokens = Ragged.of_sizes(
            *map(
                np.concatenate, zip(*((chunk.values, chunk.sizes) for chunk in chunks))
            )
        )
        token_rows = tokens.owners
        row_indices = np.arange(len(rows))
        is_tile_start = _tile_starts(rows)
        tile_starts = np.maximum.accumulate(row_indices * is_tile_start)
        document_starts = np.maximum.accumulate(
            row_indices * (is_tile_start | run_starts(rows["doc_id"].to_numpy()))
        )

        # Deduplicate source excerpts, keeping the first. A row's earlier sources range from `_lows` to `_highs`.
        positions = (np.arange(len(token_rows)) - tokens.bounds[token_rows]).view(
            np.uint64
        )
        fingerprints = np.add.reduceat(
            combine_hashes(tokens.values, positions), tokens.bounds[:-1]
        ) + tile_starts.view(np.uint64)
        source_rows = np.flatnonzero(rows["holds"].to_numpy())
        self._tokens = tokens
        self._holders = np.sort(
            source_rows[np.unique(fingerprints[source_rows], return_index=True)[1]]
        )
        self._lows, self._highs = np.searchsorted(
            self._holders, [tile_starts, document_starts]
        )
        source_indices = np.full(len(rows), len(rows))
        source_indices[self._holders] = np.arange(len(self._holders))

        active_tokens = np.flatnonzero(
            ((source_indices < len(rows)) | rows["settled"].is_valid().to_numpy())[
                token_rows
            ]
        )
        order = active_tokens[np.argsort(tokens.values[active_tokens], kind="stable")]
        is_new_shingle = run_starts(tokens.values[order]) | run_starts(
            tile_starts[token_rows[order]]
        )
        is_first_in_row = is_new_shingle | run_starts(token_rows[order])
        token_sources = source_indices[token_rows[order]]
        # A shingle changes a sliding window's distinct count only if there is no duplicate of it within the window.
        is_first_in_window = is_first_in_row | (
            np.diff(order, prepend=0) >= search.width
        )
        self._fresh, self._enters, self._leaves, seen_earlier = np.zeros(
            (4, len(token_rows)), bool
        )
        self._fresh[order], self._enters[order], self._leaves[order] = (
            is_first_in_row,
            is_first_in_window,
            np.roll(is_first_in_window, -1),
        )
        posting_list_ids = np.cumsum(is_new_shingle) - 1
        is_posting = is_first_in_row & (token_sources < len(rows))
        self._keys = np.zeros(len(token_rows), np.int64)
        self._keys[order] = posting_list_ids << 32
        self._entries, self._ranks = (posting_list_ids << 32 | token_sources)[
            is_posting
        ], np.cumsum(self._fresh)[order[is_posting]]
        self._repeats_none = np.logical_and.reduceat(self._fresh, tokens.bounds[:-1])
        self._sizes = np.maximum(
            self._count_distinct(np.ones(len(token_rows), bool), slice(None)), 1
        )

        earliest_sources = np.minimum.reduceat(
            token_sources, np.flatnonzero(is_new_shingle)
        )
        seen_earlier[order] = (
            earliest_sources[posting_list_ids] < self._highs[token_rows[order]]
        )
        self._open = self._open_starts(seen_earlier, token_rows)

    def repeats(self) -> Iterator[tuple[int, int, int, int, int, int, float]]:
        """Match unresolved starts against the earliest sources, yielding both row indices, both spans and their similarity."""
        values = self._tokens.values
        bounds = self._tokens.bounds.tolist()
        width = self._search.width
        for row in np.flatnonzero(
            np.logical_or.reduceat(self._open, bounds[:-1])
        ).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            unresolved = self._open[row_slice][: 1 - width]
            block_size = max(_BLOCK_CELLS // (row_slice.stop - row_slice.start), 1)
            seen_layouts = set()
            for low in range(self._lows[row], self._highs[row], block_size):
                for source, is_candidate in self._possible(
                    row_slice,
                    unresolved,
                    low,
                    min(low + block_size, self._highs[row]),
                    seen_layouts,
                ):
                    if pending := (is_candidate & unresolved).nonzero()[0].tolist():
                        source_shingles = values[bounds[source] : bounds[source + 1]]
                        for start, end, *rest in _find_covering_spans(
                            values[row_slice],
                            source_shingles,
                            set(pending),
                            self._search,
                        ):
                            unresolved[start : end - width + 1] = False
                            yield row, source, start, end, *rest
                    if not unresolved.any():
                        break
                if not unresolved.any():
                    break

    def _count_distinct(self, mask: np.ndarray, own: slice) -> np.ndarray:
        """Count the distinct shingles selected by `mask` in each minimum-length passage of the slice `own`."""
        width = self._search.width
        leaving = mask[..., : 1 - width] & self._leaves[own][: 1 - width]
        return (
            (mask & self._enters[own]).cumsum(-1)[..., width - 1 :]
            - leaving.cumsum(-1)
            + leaving
        )

    def _open_starts(
        self, seen_earlier: np.ndarray, token_rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of unresolved starts, pruning those that cannot match even all earlier shingles combined."""
        rows = self._rows
        bounds = self._tokens.bounds
        width = self._search.width
        resolved = rows["settled"].combine_chunks()
        counts = self._tokens.sizes - width + 1
        is_unresolved = np.zeros(len(token_rows), bool)
        is_unresolved[
            concat_ranges(
                bounds[:-1], counts * resolved.is_valid().to_numpy(zero_copy_only=False)
            )
        ] = True
        ranges = resolved.flatten()
        range_rows = _list_parent_indices(resolved)
        first, last = (
            ranges.field(name).to_numpy() - rows["first"].to_numpy()[range_rows]
            for name in ("first", "last")
        )
        low, high = np.clip([first, last + 1], 0, counts[range_rows])
        same_text = (
            ranges.field("text_hash").to_numpy()
            == rows["text_hash"].to_numpy()[range_rows]
        )
        is_unresolved[
            concat_ranges(bounds[range_rows] + low, (high - low) * same_text)
        ] = False

        starts = np.flatnonzero(is_unresolved)
        prefix_sums = np.append(0, np.cumsum(seen_earlier))
        meets_threshold = (
            self._count_distinct(seen_earlier, slice(None))[starts]
            / self._sizes[starts]
            >= self._search.threshold
        )
        # A span must begin and end on shared shingles.
        has_shared_start = (
            prefix_sums[starts + 1] > prefix_sums[bounds[token_rows[starts]]]
        )
        has_shared_end = (
            prefix_sums[bounds[token_rows[starts] + 1]]
            > prefix_sums[starts + width - 1]
        )
        is_unresolved[starts] = meets_threshold & has_shared_start & has_shared_end
        return is_unresolved

    def _possible(
        self,
        own: slice,
        unresolved: np.ndarray,
        low: int,
        high: int,
        seen_layouts: set[bytes | int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row of each candidate source from `low` to `high`, with a mask of the unresolved starts it may match."""
        keys = self._keys[own]
        threshold = self._search.threshold
        width = self._search.width
        posting_starts = self._entries.searchsorted(keys + low)
        counts = self._entries.searchsorted(keys + high) - posting_starts
        hits = concat_ranges(posting_starts, counts)
        ranks = np.zeros((high - low, len(keys)), np.int64)
        ranks[
            (self._entries[hits] & _LOW_32_MASK) - low,
            np.arange(len(keys)).repeat(counts),
        ] = self._ranks[hits]
        shared = ranks > 0
        is_candidate = unresolved & (
            self._count_distinct(shared, own) / self._sizes[own][: len(unresolved)]
            >= threshold
        )
        candidates = is_candidate.any(1).nonzero()[0]
        shared = shared[candidates]
        ranks = ranks[candidates]

        # A span's union includes its unshared shingles and every source shingle that first occurs between the span's
        # ends, counted by rank. So `intersection - threshold * union` is bounded above by a difference of two
        # prefix sums, and a running minimum and maximum give the best span around each start.
        scores = (
            np.where(shared, 1, -threshold * self._fresh[own]).cumsum(1)
            - threshold * ranks
        )
        prefix_min = np.minimum.accumulate(
            np.where(shared, scores, np.inf)[:, : len(unresolved)], 1
        )
        suffix_max = np.maximum.accumulate(
            np.where(shared, scores, -np.inf)[:, : width - 2 : -1], 1
        )[:, ::-1]
        is_candidate = is_candidate[candidates] & (
            suffix_max - prefix_min >= threshold - 1 - _ROUNDING_TOLERANCE
        )

        # Sources with the same shingles at the same relative offsets give the same result, unless they repeat a shingle.
        layouts = np.where(shared, ranks - ranks.max(1, keepdims=True), 1)
        for index in is_candidate.any(1).nonzero()[0].tolist():
            source = int(self._holders[low + candidates[index]])
            if (
                layout := (
                    layouts[index].tobytes() if self._repeats_none[source] else source
                )
            ) not in seen_layouts:
                seen_layouts.add(layout)
                yield source, is_candidate[index]


def _find_covering_spans(
    own: np.ndarray, source: np.ndarray, pending: set[int], search: SearchConfig
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield similar spans covering the minimum-length passages at `pending` starts, trying all of `own`, then each passage."""
    for low, high in [
        (0, len(own)),
        *((position, position + search.width) for position in sorted(pending)),
    ]:
        if pending.isdisjoint(range(low, high - search.width + 1)):
            continue
        for start, end, *rest in _similar_spans(own[low:high], source, search):
            if covered := pending.intersection(
                range(low + start, low + end - search.width + 1)
            ):
                pending -= covered
                yield low + start, low + end, *rest


def _pieces(rows: pa.Table, search: SearchConfig) -> Iterator[pa.RecordBatch]:
    """Yield matching passages for the unresolved runs in complete tiles, each with its run and source run."""
    shingle_overlap = search.shingle_words - 1

    def locate_spans(
        row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        unique_rows, text_indices = np.unique(row_indices, return_inverse=True)
        spans = Words(rows["text"].take(unique_rows)).spans()
        row = {
            name: rows[name].to_numpy()[row_indices]
            for name in ("doc_id", "text_hash", "first", "offset")
        }
        return row | {
            "last": row["first"] + spans.sizes[text_indices] - search.min_words,
            "first_word": row["first"] + starts,
            "end_word": row["first"] + ends + shingle_overlap,
            "start": row["offset"]
            + spans.values[spans.bounds[text_indices] + starts, 0],
            "end": row["offset"]
            + spans.values[spans.bounds[text_indices] + ends + shingle_overlap - 1, 1],
        }

    matches = _TileIndex(rows, search).repeats()
    while batch := list(islice(matches, _BATCH_ROWS)):
        target, source, start, end, source_start, source_end, similarity = map(
            np.array, zip(*batch)
        )
        columns = locate_spans(target, start, end) | {"similarity": similarity}
        columns |= {
            f"source_{name}": values
            for name, values in locate_spans(source, source_start, source_end).items()
        }
        yield pa.record_batch(
            {name: columns[name] for name in (*_PIECE_COLUMNS, "similarity")}
        )


def _match_other_sources(
    texts: DataFrame, runs: DataFrame, unresolved_runs: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find passages in unresolved runs that match any earlier source with their signature, each with its run and source run."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield from _pieces(rows, search)

    schema = (
        ", ".join(f"{name} long" for name in _PIECE_COLUMNS) + ", similarity double"
    )
    return store(
        _tiles(texts, runs, unresolved_runs, search).mapInArrow(verify, schema)
    )
