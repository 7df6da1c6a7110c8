"""Select elements from possibly malformed HTML. This is the library's only per-page Python code.

Spark's built-in XPath functions fail on anything that isn't well-formed XML. This module uses only
the standard library so it can be shipped to executors that don't have the package installed.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import entities, unescape
from itertools import accumulate, islice

# Matches all non-text markup. Group 1 is a script or style tag name; group 2 is any other tag body.
_MARKUP = re.compile(
    r"""<(?: (script|style)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>
           | !--.*?(?:-->|\Z)
           | [a-z!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")
# Numeric entities with thousands of digits exceed Python's integer string conversion limit.
_ENDLESS_ENTITY = re.compile(r"&#[0-9]{100,};?")
_CSS_TEST = re.compile(
    r"""([.#]?)([\w-]+)|\[([\w-]+)(?:(\^?=)["']?([^"'\]]*)["']?)?\]"""
)

# From the HTML standard: void elements, and the open elements each start tag implicitly closes.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCKS = """address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
    header hr main nav ol p pre section table ul""".split()
_ENDS = {
    **dict.fromkeys(_BLOCKS, ("p",)),
    "a": ("a",),
    "li": ("li", "p"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
# Scope boundaries (default: table). An element isn't implicitly closed while one is open inside it.
_SHIELDS = {"li": ("ul", "ol", "table")}


@dataclass(frozen=True)
class Selector:
    """Criteria for selecting HTML elements.

    `css` supports `*`, `tag`, `.class`, `#id`, `[a]`, `[a=v]`, `[a^=v]` and the descendant
    combinator. `lead` must occur in the element's first direct text node, and `containing` in
    its full text. `parent` selects the element's parent instead, provided it has that tag name.
    With `inner`, the first matching descendant supplies `inner_text` and the attributes.
    `max_digits` caps the digit count and also requires two consecutive digits and a nonzero digit.

    Unclosed elements nest, so their combined text grows quadratically with page size. Where
    possible, set `first_only`, use `in_each` to limit matches of the last `css` step per matching
    ancestor, or disable `text`.
    """

    css: str
    attributes: tuple[str, ...] = ()
    lead: str = ""
    containing: str = ""
    parent: str = ""
    inner: str = ""
    max_digits: int = 0
    first_only: bool = False
    in_each: int = 0
    text: bool = True

    def __post_init__(self):
        if not self.css.strip() or _CSS_TEST.sub("", self.css).strip(" *"):
            raise ValueError(f"Unsupported selector: {self.css!r}")


@dataclass(slots=True)
class _Tag:
    """A start or end tag and the selector `steps` it matches. Comments have an empty name."""

    name: str = ""
    opens: bool = False
    attributes: dict[str, str] = field(default_factory=dict)
    steps: Sequence[str] = ()


class _Page:
    """A parsed page whose elements are identified by the index of their start tag.

    Text node n follows tag n, so an element's text nodes are `texts[start:end]`.
    """

    def __init__(self, tags: list[_Tag], texts: list[str]):
        self.tags, self.texts = tags, texts
        self.by_step: dict[str, list[int]] = defaultdict(list)
        # Track each element's parent and end index, and each text node's parent element.
        self.parents = [0] * len(tags)
        self.ends = [len(tags)] * len(tags)
        self.owners = [0] * len(tags)
        self._matches: dict[str, tuple[list[int], list[int]]] = {}
        self._nest()

    def _nest(self) -> None:
        tags = self.tags
        parents = self.parents
        ends = self.ends
        open_elements: dict[str, list[int]] = defaultdict(list)
        current = 0
        for position, tag in enumerate(tags):
            for name in _ENDS.get(tag.name, ()) if tag.opens else (tag.name,):
                if (stack := open_elements[name]) and not (
                    tag.opens and _is_out_of_scope(name, open_elements)
                ):
                    outermost = stack[-1]
                    while current >= outermost:
                        open_elements[tags[current].name].pop()
                        ends[current], current = position, parents[current]
            if tag.opens:
                parents[position] = current
                for step in tag.steps:
                    self.by_step[step].append(position)
                if tag.name in _VOID:
                    ends[position] = position
                else:
                    open_elements[tag.name].append(position)
                    current = position
            self.owners[position] = current

    def text(self, element: int) -> str:
        """Return the element's full text with whitespace collapsed."""
        return " ".join("".join(self.texts[element : self.ends[element]]).split())

    @cached_property
    def _content(self) -> tuple[str, list[int]]:
        """The concatenated page text and the start offset of each text node."""
        return "".join(self.texts), [*accumulate(map(len, self.texts), initial=0)]

    def count(self, element: int, pattern: str) -> int:
        """Count pattern matches in the element without building its text."""
        content, offsets = self._content
        if pattern not in self._matches:
            spans = [
                match.span(1) for match in re.finditer(f"(?=({pattern}))", content)
            ]
            self._matches[pattern] = [start for start, _ in spans], [
                end for _, end in spans
            ]
        starts, ends = self._matches[pattern]
        first = bisect_left(starts, offsets[element])
        return bisect_right(ends, offsets[self.ends[element]], first) - first

    def shows_number(self, element: int, max_digits: int) -> bool:
        """Check whether the element's text satisfies the `Selector.max_digits` constraint."""
        is_number = self.count(element, "[0-9]{2}") and self.count(element, "[1-9]")
        return bool(is_number) and self.count(element, "[0-9]") <= max_digits

    def inside(
        self, ancestors: Iterable[int], step: str, in_each: int = 0
    ) -> list[int]:
        """Return descendants matching the step, limited to `in_each` per ancestor if set."""
        candidates = self.by_step[step]
        matches = []
        max_end = 0
        for ancestor in ancestors:
            start = bisect_right(candidates, ancestor)
            end = bisect_left(candidates, self.ends[ancestor], start)
            end = min(end, start + in_each) if in_each else end
            matches += candidates[max(start, max_end) : end]
            max_end = max(max_end, end)
        return matches

    def select(self, selector: Selector, steps: Sequence[str]) -> list[int]:
        """Return the elements matching the selector. `steps` is its `css` split on whitespace."""
        matches = self.by_step[steps[0]]
        for step in steps[1:-1]:
            matches = self.inside(matches, step)
        if len(steps) > 1:
            matches = self.inside(matches, steps[-1], selector.in_each)
        if selector.lead:
            first_texts = {
                element: text
                for element, text in zip(self.owners[::-1], self.texts[::-1])
                if text
            }
            matches = [
                match
                for match in matches
                if selector.lead in first_texts.get(match, "")
            ]
        if selector.containing:
            pattern = r"\s+".join(map(re.escape, selector.containing.split(" ")))
            matches = [match for match in matches if self.count(match, pattern)]
        if selector.max_digits:
            matches = (
                match
                for match in matches
                if self.shows_number(match, selector.max_digits)
            )
        if selector.parent:
            parents = sorted({self.parents[match] for match in matches})
            matches = [
                parent
                for parent in parents
                if self.tags[parent].name == selector.parent
            ]
        return [*islice(matches, 1 if selector.first_only else None)]

    def describe(self, element: int, selector: Selector) -> tuple:
        """Return the element's start, end, parent, text, inner text and selected attributes."""
        attributes = self.tags[element].attributes
        inner_text = None
        if selector.inner:
            attributes = {}
            inner = self.by_step[selector.inner]
            if (i := bisect_right(inner, element)) < len(inner) and inner[
                i
            ] < self.ends[element]:
                attributes = self.tags[inner[i]].attributes
                inner_text = self.text(inner[i])
        text = self.text(element) if selector.text else None
        row = element, self.ends[element], self.parents[element], text, inner_text
        return (
            (*row, *map(attributes.get, selector.attributes))
            if selector.attributes
            else row
        )


class ElementFinder:
    """Applies a fixed list of selectors to HTML pages."""

    def __init__(self, selectors: Sequence[Selector]):
        self._selectors = [(selector, selector.css.split()) for selector in selectors]
        steps = " ".join(
            f"{selector.css} {selector.inner}" for selector in selectors
        ).split()
        self._steps = {step: _CSS_TEST.findall(step) for step in steps}
        # Cache parsed tags, since most repeat across pages from the same shop.
        self._tag = lru_cache(maxsize=4096)(self._read_tag)

    def find(self, html: str | None) -> list[list[tuple]]:
        """Return each selector's matches in document order.

        Each match is a tuple of (start, end, parent start, text, inner text, *attributes).
        """
        tokens = _MARKUP.split(_ENDLESS_ENTITY.sub("\ufffd", html or ""))
        page = _Page(
            tags=[*map(self._tag, [None, *tokens[2::3]])],
            texts=[unescape(text) if "&" in text else text for text in tokens[::3]],
        )
        return [
            [page.describe(match, selector) for match in page.select(selector, steps)]
            for selector, steps in self._selectors
        ]

    def _read_tag(self, source: str | None) -> _Tag:
        if not source:
            return _Tag()
        name_match = _TAG_NAME.match(source)
        tag = _Tag(name_match[1].lower(), opens=source[0] != "/")
        for key, *value_groups in _ATTRIBUTE.findall(source, name_match.end()):
            tag.attributes.setdefault(
                key.lower(),
                _ENTITY.sub(_decode_attribute_entity, "".join(value_groups)),
            )
        tag.steps = [
            step
            for step, conditions in self._steps.items()
            if _matches_conditions(tag, conditions)
        ]
        return tag


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric and complete named entities, leaving `?a=1&region=2` unchanged."""
    is_entity = entity[1].startswith("#") or entity[1] in entities.html5
    return unescape(entity[0]) if is_entity else entity[0]


def _matches_conditions(tag: _Tag, conditions: list[tuple[str, ...]]) -> bool:
    for prefix, identifier, attribute, operator, operand in conditions:
        if attribute:
            value = tag.attributes.get(attribute)
            if value is None or not value.startswith(operand):
                return False
            is_match = operator != "=" or value == operand
        elif prefix:
            is_match = (
                identifier
                in tag.attributes.get("class" if prefix == "." else "id", "").split()
            )
        else:
            is_match = tag.name == identifier
        if not is_match:
            return False
    return True


def _is_out_of_scope(name: str, open_elements: dict[str, list[int]]) -> bool:
    boundary_stacks = (
        open_elements[boundary] for boundary in _SHIELDS.get(name, ("table",))
    )
    return any(
        stack and stack[-1] > open_elements[name][-1] for stack in boundary_stacks
    )
