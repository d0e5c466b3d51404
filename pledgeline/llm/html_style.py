"""Resolve the CSS cascade for the properties that affect visible text: `display`, `visibility` and `white-space`."""

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pledgeline.llm.html_tree import Element, Page

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_CONDITION = re.compile(
    r"""([.#][\w-]+)|\[([\w-]+)(?:(=)(?:"([^"]*)"|'([^']*)'|([\w-]+)))?\]"""
)
_COMPOUND = re.compile(
    rf"(?P<tag>\*|[\w-]*)(?P<conditions>(?:{_CONDITION.pattern})*)(?P<combinator>\s*>\s*|\s+|\Z)"
)

# Specificity is ordered as (inline style, IDs, classes and attributes, tags).
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _CompoundSelector(NamedTuple):
    """The simple selectors an element must match (`marks`), and whether a child combinator follows (`is_parent`)."""

    marks: tuple[str, ...]
    is_parent: bool


class Stylesheet:
    """A page's CSS rules, supporting tag, class, ID and attribute selectors with descendant and child combinators.

    Unsupported selectors are ignored, as are rules conditional on anything beyond the screen media type.
    """

    def __init__(self, page: Page):
        self._page = page
        self._lineages = {page.root: (_get_simple_selectors(page.root), {"*", "html"})}
        # Index each declaration's priority and value by its rightmost simple selector.
        self._rules: dict[str, dict[tuple, tuple]] = {}
        for position, (selectors, declarations) in enumerate(_iter_screen_rules(page)):
            for selector in filter(None, map(_parse_selector, _listed(selectors))):
                bucket = self._rules.setdefault(selector[-1].marks[-1], {})
                for name, value, important in declarations:
                    bucket[selector, name, important] = (
                        important,
                        _specificity(selector),
                        position,
                    ), value

    def of(self, element: Element) -> dict[str, str]:
        """Return each property's cascaded value, preferring `!important`, then specificity, then the last declared."""
        attributes = element.attributes
        if not self._rules and "style" not in attributes:
            return {}
        keys = _get_simple_selectors(element)
        matched_declarations = [
            (priority, name, value)
            for key in keys & self._rules.keys()
            for (selector, name, _), (priority, value) in self._rules[key].items()
            if keys.issuperset(selector[-1].marks)
            and (len(selector) == 1 or self._is_within(element, selector[:-1]))
        ]
        for position, (name, value, important) in enumerate(
            _parse_declarations(attributes.get("style", ""))
        ):
            matched_declarations.append(
                ((important, _INLINE_SPECIFICITY, position), name, value)
            )
        return {name: value for _, name, value in sorted(matched_declarations)}

    @cached_property
    def _parents(self) -> dict[Element, Element]:
        elements = (self._page.root, *self._page.elements)
        return {
            child: parent
            for parent in elements
            for child in parent.children
            if not isinstance(child, str)
        }

    def _lineage(self, element: Element) -> tuple[set[str], ...]:
        """Return the simple selectors matching an element and each of its ancestors, nearest first."""
        uncached = []
        while element not in self._lineages:
            uncached.append(element)
            element = self._parents[element]
        lineage = self._lineages[element]
        for descendant in reversed(uncached):
            lineage = self._lineages[descendant] = (
                _get_simple_selectors(descendant),
                *lineage,
            )
        return lineage

    def _is_within(
        self, element: Element, ancestor_selectors: tuple[_CompoundSelector, ...]
    ) -> bool:
        """Check whether the ancestors match the selectors, tracking all candidates at once to avoid backtracking."""
        ancestors, matches = self._lineage(self._parents[element]), [-1]
        for required, is_parent in reversed(ancestor_selectors):
            candidates = (
                [i + 1 for i in matches]
                if is_parent
                else range(matches[0] + 1, len(ancestors))
            )
            if not (
                matches := [
                    i
                    for i in candidates
                    if i < len(ancestors) and ancestors[i].issuperset(required)
                ]
            ):
                return False
        return True


def _get_simple_selectors(element: Element) -> set[str]:
    """Return every simple selector that matches the element."""
    attributes = element.attributes
    class_selectors = (f".{name}" for name in attributes.get("class", "").split())
    attr_selectors = (
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *class_selectors,
        *attr_selectors,
    }


def _listed(selectors: str) -> Iterator[str]:
    """Split a selector list on commas, ignoring those inside brackets or parentheses, as in `:is(a, b)`."""
    start = depth = 0
    for delimiter in re.finditer(r"[\[\](),]|\Z", selectors):
        depth += (delimiter[0] in ("(", "[")) - (delimiter[0] in (")", "]"))
        if depth == 0 and delimiter[0] in (",", ""):
            yield selectors[start : delimiter.start()].strip()
            start = delimiter.end()


def _parse_selector(selector: str) -> tuple[_CompoundSelector, ...]:
    """Parse a selector into compound selectors, left to right. Return an empty tuple if any part is unsupported."""
    compounds, pos = [], 0
    while (match := _COMPOUND.match(selector, pos)) and (
        match["tag"] or match["conditions"]
    ):
        conditions = _CONDITION.findall(match["conditions"])
        simple_selectors = (
            class_or_id or f"[{name.lower()}{''.join(value)}]"
            for class_or_id, name, *value in conditions
        )
        compounds.append(
            _CompoundSelector(
                (match["tag"].lower() or "*", *simple_selectors),
                ">" in match["combinator"],
            )
        )
        if not match["combinator"]:
            return tuple(compounds)
        pos = match.end()
    return ()


def _specificity(selector: tuple[_CompoundSelector, ...]) -> tuple[int, int, int, int]:
    prefixes = [
        simple_selector[0]
        for compound in selector
        for simple_selector in compound.marks
    ]
    return (
        0,
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        len(selector) - prefixes.count("*"),
    )


def _parse_declarations(css: str) -> list[tuple[str, str, bool]]:
    return [
        (name, value, bool(important))
        for name, value, important in _DECLARATION.findall(css.lower())
    ]


def _iter_screen_rules(page: Page) -> Iterator[tuple[str, list[tuple[str, str, bool]]]]:
    """Yield the selectors and declarations of rules that set a supported property and apply to all screens."""
    for element in page.elements:
        if element.tag == "style" and _is_for_screen(
            element.attributes.get("media", "")
        ):
            css = re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", "".join(element.children))
            # `@media screen` blocks do not increase the depth, so their rules are treated as top-level.
            tokens = re.split("([{}])", css) if _DECLARATION.search(css.lower()) else []
            depth = 0
            for i in range(1, len(tokens), 2):
                prelude = tokens[i - 1].rpartition(";")[2].strip()
                if tokens[i] == "}":
                    depth = max(depth - 1, 0)
                elif depth or not _opens_screen_block(prelude):
                    if (
                        depth == 0
                        and tokens[i + 2 : i + 3] == ["}"]
                        and (declarations := _parse_declarations(tokens[i + 1]))
                    ):
                        yield prelude, declarations
                    depth += 1


def _opens_screen_block(prelude: str) -> bool:
    return prelude.lower().startswith("@media") and _is_for_screen(
        prelude[len("@media") :]
    )


def _is_for_screen(media: str) -> bool:
    media_queries = {query.strip() for query in media.lower().split(",")}
    return not media.strip() or not media_queries.isdisjoint(
        ("all", "screen", "only screen")
    )
