"""Extract all visible text from web pages, formatted as a text browser would render it.

Python converts each page's element tree into blocks, each a small grid of strings. Spark SQL then aligns the
columns, applies indentation and spacing, and concatenates the blocks. Boilerplate is not removed.

Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a new line. List
items get a marker and a hanging indent. Whitespace is collapsed outside `pre`. The output excludes scripts, styles,
titles, fallback content, closed `details` and `dialog` content, and anything hidden by the `hidden` attribute, an
inline style or a stylesheet rule. Tables with a nested table or a single column are treated as layout tables,
and their cells are rendered as ordinary blocks.
"""

import re
from itertools import zip_longest
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pledgeline.llm.html_style import Stylesheet
from pledgeline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)
from pledgeline.llm.spans import let
from pledgeline.llm.steps import read

# Cells are padded to at most this width. Longer cells overflow and are not truncated.
MAX_COLUMN_WIDTH = 80

# Tables with more columns are not aligned, since spans and padding could inflate a small page without bound.
MAX_COLUMNS = 100

# Per block: `gap` counts preceding line breaks, `lead` is the first line's indent and list marker,
# and `lines` holds the cells of each line.
BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "gap": pa.int32(),
            "lead": pa.string(),
            "lines": pa.list_(pa.list_(pa.string())),
        }
    )
)

_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
_LINE_BREAKS_BY_TAG = dict.fromkeys(
    (*BLOCK_TAGS, *CELL_TAGS, "caption", "option", "textarea", "tr"), 1
) | dict.fromkeys(
    (
        *HEADING_TAGS,
        *LIST_TAGS,
        "blockquote",
        "dl",
        "figure",
        "hr",
        "p",
        "pre",
        "table",
    ),
    2,
)

_SPACES = re.compile(r"[ \t\n\r\f]+")
_WIDE_CHAR_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\x{FF01}-\x{FF60}]"
)

# Roman numeral values, including subtractive pairs.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


class _ListNumbering:
    """Generates ordered list markers from the list's `start`, `reversed` and `type` and each item's `value`."""

    def __init__(self, ordered_list: Element):
        self._type = ordered_list.attributes.get("type", "1")
        self._step = -1 if "reversed" in ordered_list.attributes else 1
        item_count = sum(
            getattr(child, "tag", "") == "li" for child in ordered_list.children
        )
        self._next = _parse_int_attribute(
            ordered_list, "start", 1 if self._step > 0 else item_count
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next, numeral = number + self._step, ""
        if self._type in ("a", "A"):
            while number > 0:
                number, letter_index = divmod(number - 1, 26)
                numeral = ascii_lowercase[letter_index] + numeral
        elif self._type in ("i", "I") and 0 < number < 4000:
            for symbol, value in _ROMAN_NUMERALS.items():
                count, number = divmod(number, value)
                numeral += symbol * count
        return f"{(numeral.upper() if self._type.isupper() else numeral) or number}. "


class _Flow:
    """Collects the text blocks of a page or a single table cell."""

    def __init__(self, stylesheet: Stylesheet):
        self.blocks: list[tuple[int, str, list[list[str]]]] = []
        self._styles = stylesheet
        self._lines: list[list[str]] = [[]]
        self._gap = 0
        self._lead = ""
        self._keep_spaces = False
        self._lists: list[_ListNumbering | None] = []

    def contents(
        self, element: Element, visible: bool = True, keep_spaces: bool = False
    ) -> "_Flow":
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        for child in children:
            if not isinstance(child, str):
                self._element(child, visible, keep_spaces)
            elif visible:
                self._lines[-1].append(child)
                self._keep_spaces |= keep_spaces
        return self

    def end_block(self, gap: int = 1) -> "_Flow":
        if self._lines != [[]]:
            lines = ["".join(line) for line in self._lines]
            if text := "\n".join(
                lines if self._keep_spaces else map(_collapse_whitespace, lines)
            ).strip("\n"):
                self._emit([[line] for line in text.split("\n")])
            self._lines, self._keep_spaces = [[]], False
        if not self._lead.strip():
            self._gap = max(self._gap, gap)
        return self

    def _emit(self, lines: list[list[str]]) -> None:
        self.blocks.append((max(self._gap, 1) if self.blocks else 0, self._lead, lines))
        self._gap, self._lead = 0, " " * len(self._lead)

    def _style(self, element: Element) -> dict[str, str] | None:
        """Return the element's resolved style, or None if it is not displayed."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return None
        style = self._styles.of(element)
        return None if style.get("display") == "none" else style

    def _element(self, element: Element, visible: bool, keep_spaces: bool) -> None:
        if (style := self._style(element)) is None:
            return
        tag = element.tag
        gap = _LINE_BREAKS_BY_TAG.get(tag, 0)
        keep_spaces = keep_spaces or tag in _PREFORMATTED_TAGS
        if style:
            visible = _is_visible(style, visible)
            keep_spaces = keep_spaces or style.get("white-space", "").startswith("pre")
            if "display" in style:
                gap = (
                    0
                    if style["display"].startswith(("inline", "contents"))
                    else gap or 1
                )
        if tag == "br":
            self._lines.append([])
        elif gap:
            self._block(
                element,
                1 if tag in LIST_TAGS and self._lists else gap,
                visible,
                keep_spaces,
            )
        else:
            self.contents(element, visible, keep_spaces)

    def _block(
        self, element: Element, gap: int, visible: bool, keep_spaces: bool
    ) -> None:
        self.end_block(gap)
        tag, indent = element.tag, len(self._lead)
        if tag in LIST_TAGS:
            self._lists.append(_ListNumbering(element) if tag == "ol" else None)
        elif tag == "li" and self._lists and self._lists[-1]:
            self._lead += self._lists[-1].marker(element)
        elif tag in ("li", "dd", "blockquote"):
            self._lead += "* " if tag == "li" else "  "

        if tag == "table" and (grid := self._grid(element, visible)):
            self._emit(grid)
        else:
            self.contents(element, visible, keep_spaces).end_block(0)
        self._lead = self._lead[:indent]
        self.end_block(gap)
        if tag in LIST_TAGS:
            self._lists.pop()

    def _parts(
        self, parent: Element, tags, visible: bool
    ) -> list[tuple[Element, bool]]:
        """Return (element, visibility) pairs for displayed children matching `tags`, recursing into row groups."""
        matches = []
        for child in parent.children:
            if not isinstance(child, str) and (style := self._style(child)) is not None:
                if child.tag in tags:
                    matches.append((child, _is_visible(style, visible)))
                elif child.tag in ROW_GROUP_TAGS:
                    matches += self._parts(child, tags, _is_visible(style, visible))
        return matches

    def _grid(self, table: Element, visible: bool) -> list[list[str]]:
        """Emit a data table's caption and return its lines. Return an empty list for layout or oversized tables."""
        rows = [
            self._parts(row, CELL_TAGS, row_visible)
            for row, row_visible in self._parts(table, ("tr",), visible)
        ]
        if max(map(len, rows), default=0) < 2 or _contains_table(table):
            return []
        lines, rowspan_ends = [], {}
        for row_index, row in enumerate(rows):
            cells: list[list[str]] = []
            for cell, cell_visible in row:
                while rowspan_ends.get(len(cells), 0) > row_index:
                    cells.append([])
                blocks = (
                    _Flow(self._styles).contents(cell, cell_visible).end_block().blocks
                )
                cell_lines = [
                    (" " * len(prefix) if i else prefix) + line[0]
                    for _, prefix, grid in blocks
                    for i, line in enumerate(grid)
                ]
                for span_offset in range(
                    min(max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMNS)
                ):
                    rowspan_ends[len(cells)] = row_index + _parse_int_attribute(
                        cell, "rowspan", 1
                    )
                    cells.append([] if span_offset else cell_lines)
                if len(cells) > MAX_COLUMNS:
                    return []
            lines += map(list, zip_longest(*cells, fillvalue=""))
        for caption, caption_visible in (
            self._parts(table, ("caption",), visible) if lines else ()
        ):
            self.contents(caption, caption_visible).end_block()
        return lines


def extract_blocks(page: Page) -> list[tuple[int, str, list[list[str]]]]:
    """Return a page's visible text blocks as a `BLOCK_LIST_TYPE` value."""
    return _Flow(Stylesheet(page)).contents(page.root).end_block().blocks


def render_blocks(blocks: Column) -> Column:
    """Render a `BLOCK_LIST_TYPE` column as text, padding each block's cells to their column width."""

    def display_width(cell: Column) -> Column:
        return (
            F.length(cell)
            + F.regexp_count(cell, F.lit(_WIDE_CHAR_PATTERN))
            - F.regexp_count(cell, F.lit(r"\p{Mn}"))
        )

    def update_widths(widths: Column, cells: Column) -> Column:
        return F.zip_with(
            widths,
            cells,
            lambda width, cell: F.least(
                F.greatest(width, display_width(cell)), F.lit(MAX_COLUMN_WIDTH)
            ),
        )

    def render_line(cells: Column, widths: Column) -> Column:
        padded = F.transform(
            cells,
            lambda cell, i: F.concat(
                cell, F.repeat(F.lit(" "), widths[i] - display_width(cell))
            ),
        )
        return F.rtrim(F.array_join(padded, "  "))

    def render_block(block: Column) -> Column:
        lines = block["lines"]
        column_widths = F.aggregate(lines, F.array().cast("array<int>"), update_widths)
        aligned = let(
            column_widths,
            lambda widths: F.transform(lines, lambda cells: render_line(cells, widths)),
        )
        rendered_lines = F.when(
            F.exists(lines, lambda cells: F.size(cells) > 1), aligned
        ).otherwise(F.flatten(lines))
        line_break = F.rpad(F.lit("\n"), F.length(block["lead"]) + 1, " ")
        text = F.call_function("array_join", rendered_lines, line_break)
        return F.concat(F.repeat(F.lit("\n"), block["gap"]), block["lead"], text)

    return F.array_join(F.transform(blocks, render_block), "")


def visible_text(html: Column | str) -> Column:
    """Extract formatted text from an HTML column. Nulls are preserved, and pages with no visible text return ''."""

    def extract_page_blocks(pages: pa.Array) -> pa.Array:
        sources = (page.as_py() for page in pages.cast(pa.large_binary()))
        trees = (
            None if source is None else Page(source.decode(errors="replace"))
            for source in sources
        )
        return pa.array(
            [tree and extract_blocks(tree) for tree in trees], BLOCK_LIST_TYPE
        )

    return render_blocks(
        F.arrow_udf(extract_page_blocks, from_arrow_type(BLOCK_LIST_TYPE))(html)
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with the extracted `text`, overwriting any existing `text` column. Duplicate rows are kept."""
    return pages.withColumn("text", visible_text("html")).drop("html")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ID, URL and visible text of every page."""
    return extract_text(
        read(spark, source_dir, "pages").select("page_id", "url", "html")
    )


def _collapse_whitespace(line: str) -> str:
    return (
        line if line.isprintable() and "  " not in line else _SPACES.sub(" ", line)
    ).strip(" ")


def _is_visible(style: dict[str, str], inherited: bool) -> bool:
    return {"hidden": False, "collapse": False, "visible": True}.get(
        style.get("visibility"), inherited
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(match[0]) if match else default


def _contains_table(element: Element) -> bool:
    return any(
        child.tag == "table" or _contains_table(child)
        for child in element.children
        if not isinstance(child, str)
    )
