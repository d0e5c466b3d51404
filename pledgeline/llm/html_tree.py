"""A lenient HTML tree builder that infers the optional tags the HTML standard allows authors to omit."""

import re
from html import unescape

# Elements nested beyond this depth become siblings, as in browsers. This bounds recursion without losing text.
MAX_DEPTH = 200


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
# `colgroup` contains no text, so it is treated as a void element and closed immediately.
_VOID_TAGS = _tag_set(
    "area base br col colgroup embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | _tag_set("caption col colgroup tr")
_SCOPE_TAGS = CELL_TAGS | _tag_set("caption object table template")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), LIST_TAGS | _SCOPE_TAGS),
    "a": (_tag_set("a"), BLOCK_TAGS | _SCOPE_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), _tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _tag_set("dl") | _SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text strings)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


class Page:
    """A parsed HTML document, with the tree in `root` and all `elements` in source order. Accepts any string."""

    def __init__(self, html: str):
        self.root = Element("body", {})
        self.elements: list[Element] = []
        self._open = [self.root]
        html = (
            html.replace("\r\n", "\n")
            .replace("\0", "")
            .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add(_decode_entities(html[pos : match.start()]))
            (closing, tag, attributes), pos = match.groups(), match.end()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_TAGS and self._open[-1].tag == tag:
                raw_text = html[pos : _RAW_TEXT_END[tag].search(html, pos).start()]
                self._add(
                    _decode_entities(raw_text)
                    if tag in ("textarea", "title")
                    else raw_text
                )
                pos += len(raw_text)
        self._add(_decode_entities(html[pos:]))

    def _start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
            elif tag == "table":
                self._close(("table",), _SCOPE_TAGS)
        elif tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag):
            return
        if len(self._open) > MAX_DEPTH:
            self._open.pop()

        element = Element(tag, _parse_attributes(raw_attrs) if raw_attrs else {})
        self.elements.append(element)
        self._add(element)
        self_closing = raw_attrs.endswith("/") and any(
            node.tag in ("svg", "math") for node in (element, *self._open)
        )
        if tag not in _VOID_TAGS and not self_closing:
            self._open.append(element)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements up to the tag's parent and insert any implied `tr` or `tbody`. Return False outside a table."""
        parents = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else _TABLE_CONTAINER_TAGS - {"tr"} if tag == "tr" else ("table",)
        )
        if not (depth := self._depth_of(parents, ("template",))):
            return False
        del self._open[depth + 1 :]
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start("tr")
        elif tag == "tr" and self._open[-1].tag == "table":
            self._start("tbody")
        return True

    def _end(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._open.pop()
        elif tag == "br":
            self._start(tag)
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), ("table", "template"))
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS
            )
            and tag == "p"
        ):
            self._add(Element(tag, {}))

    def _depth_of(self, tags, boundaries) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if a boundary or the root is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundaries:
                break
        return 0

    def _close(self, tags, boundaries) -> bool:
        if depth := self._depth_of(tags, boundaries):
            # Closing a formatting element, as in <b><p>one</b>two</p>, leaves its nested block elements open.
            is_formatting = self._open[depth].tag in (
                "a",
                "b",
                "em",
                "font",
                "i",
                "small",
                "strong",
                "u",
            )
            self._open[depth:] = (
                [node for node in self._open[depth:] if node.tag in BLOCK_TAGS]
                if is_formatting
                else []
            )
        return depth > 0

    def _add(self, node: Element | str) -> None:
        parent = self._open[-1]
        misnested = parent.tag in _TABLE_CONTAINER_TAGS and (
            node.strip() if isinstance(node, str) else node.tag not in _TABLE_PART_TAGS
        )
        if misnested and (depth := self._depth_of(("table",), ())):
            # Move table content that is outside any cell before the table ("foster parenting" in the HTML standard).
            self._open[depth - 1].children.insert(-1, node)
        else:
            parent.children.append(node)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
