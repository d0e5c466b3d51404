"""Column expressions that find and replace text spans. Offsets are in code points, with an exclusive end.

The expressions avoid recomputing intermediate results for every span of a long text.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used repeatedly or inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(
    numbers: Column, op: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the running aggregate of an array of non-negative integers, with a leading 0.

    Each append copies the array, so the input is scanned in blocks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, op(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(values) + 1, width),
            lambda pos: F.slice(values, pos, width),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: op(acc, x)),
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, F.size(block)),
        )
        return F.array_prepend(F.flatten(scanned), 0)

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `value` for each leftmost non-overlapping regex match.

    The pattern must never produce an empty match.
    """

    def to_spans(matches: Column) -> Column:
        # Skip the second regex pass when the text has no matches.
        gaps = F.slice(
            F.split(F.when(F.size(matches) == 0, "").otherwise(text), pattern),
            1,
            F.size(matches),
        )
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            F.slice(ends, 2, F.size(matches)),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of `spans` (`start`, `end`, sorted by start) in the text.

    Spans may overlap. A span fully covered by earlier spans gets no replacement of its own.
    """

    def rewrite(inputs: Column) -> Column:
        # UTF-32 is fixed-width, so slicing is O(length). Slicing a string has to scan from its start.
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(inputs["units"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), code_units), "UTF-32")

        def build_segment(span: Column, prev_end: Column) -> Column:
            tail = F.when(span.isNull(), slice_text(prev_end, F.length(text)))
            return tail.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        running_max_ends = prefix_scan(
            F.transform(inputs["spans"], lambda span: span["end"]), F.greatest
        )
        return F.array_join(
            F.zip_with(inputs["spans"], running_max_ends, build_segment), ""
        )

    return let(
        F.struct(F.encode(text, "UTF-32").alias("units"), spans.alias("spans")), rewrite
    )
