"""Pack documents into fixed-length training sequences without splitting documents that fit in one sequence.

Pieces are partitioned into bounded-size groups and packed by best-fit decreasing, as in Ding et al., "Fewer
Truncations Improve Language Modeling" (2024). Nearly full bins are final. The underfull bins of all groups
become the items of the next round, which has far fewer groups, and this tree reduction continues until one
group remains. Only IDs and lengths are shuffled between rounds.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.steps import left_join_value, read, store, unused_column_name
from pledgeline.llm.tokens import token_pieces

SEQUENCE_LENGTH = 2048


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin ID and offset in the bin.

    A bin's ID is the index of its first item.
    """
    bin_ids, offsets = [], []
    open_bins: list[tuple[int, int]] = []
    for index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, index)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.99,
    group_items: int = 100_000,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, without gaps. Other columns are preserved.

    Each row, including duplicates, is an item of size `length`. A null length counts as 0, and a length that
    is negative or exceeds `capacity` raises ValueError. Each task packs about `group_items` items at a time.
    """
    item_col = unused_column_name(pieces, "item")
    indexed_pieces = store(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    items = indexed_pieces.selectExpr(
        f"{item_col} AS item", "coalesce(bigint(length), 0) AS length"
    )
    num_items, num_invalid = items.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    rounds = []
    while True:
        num_groups = max(1, ceil(num_items / group_items))
        rounds.append(store(_pack_groups(items, capacity, num_groups, len(rounds))))
        if num_groups == 1:
            break
        underfull_bins = rounds[-1].filter(
            (F.col("item") == F.col("bin"))
            & (F.col("fill") < fill_threshold * capacity)
        )
        items = underfull_bins.selectExpr("item", "fill AS length")
        prev_num_items, (num_items, min_length) = (
            num_items,
            items.agg(F.count("*"), F.min("length")).first(),
        )
        if (
            num_items < 2
            or 2 * min_length > capacity
            or (num_items == prev_num_items and len(rounds) > 1)
        ):
            break

    assignments = rounds.pop().select("item", "bin", "offset")
    for prev_round in reversed(rounds):
        assignments = prev_round.join(
            assignments.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(outer_offset, 0) AS offset",
        )
    packed, assignment_col = left_join_value(
        indexed_pieces,
        F.col(item_col),
        assignments.select("item", F.struct("bin", "offset")),
    )
    return packed.withColumns(
        {
            "sequence_id": F.col(assignment_col)["bin"],
            "offset": F.col(assignment_col)["offset"],
        }
    ).drop(item_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return `sequence_id`, concatenated token `ids` and piece start `offsets` from packed `token_pieces` output."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    )
    concat_expr = "aggregate(parts.ids, X'', (done, part) -> concat(done, part))"
    return parts.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "parts.offset AS offsets"
    )


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token IDs."""
    pieces = token_pieces(docs, SEQUENCE_LENGTH, tokenizer_file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the packing plan for all documents, using sequences of 2,048 tokens."""
    return build_packing_plan(read(spark, source_dir, "documents"))


def _pack_groups(
    items: DataFrame, capacity: int, num_groups: int, round_index: int
) -> DataFrame:
    """Run one packing round. Return each `item`, its `bin` (ID of the first item), `offset` and the bin's `fill`."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bin_ids, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_ids],
                "offset": offsets,
                "fill": bin_loads[bin_ids],
            }
        )

    bucketed_items = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(round_index)), F.lit(num_groups))
    )
    return bucketed_items.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )
