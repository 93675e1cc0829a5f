"""Extract values from HTML with CSS selectors.

Tracking element nesting requires a stack, which no built-in function provides, and Spark's
`xpath` fails the whole job on a page that is not well-formed XML. Only this step therefore runs in
Python over Arrow batches; regex extraction, splitting and cleaning of the values are left to Spark.

A selector is a chain of descendant steps. Each step is a compound selector that can combine a tag,
`.class` names, an `#id`, `:first-child` and `:last-child`.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from html import unescape
from itertools import chain, compress, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

TEXT, LEAD, MARKUP = "text", "lead", "markup"

# HTML elements that contain neither child elements nor visible text.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta script source style track wbr".split()
)

# Elements with optional end tags, mapped to (open tags they implicitly close, tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "p": (["p"], ["button", "caption", "object", "td", "th", "template"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""(<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |script(?=[\s/>]){_ATTRIBUTES}>.*?(?:</script\s*>|\Z)
    |style(?=[\s/>]){_ATTRIBUTES}>.*?(?:</style\s*>|\Z)
    |/?[a-z]{_ATTRIBUTES}>?))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})", re.ASCII)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute, `&copy=1` is a query parameter and not an entity.
_ATTRIBUTE_ENTITY = re.compile(r"&#?\w+;", re.ASCII)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")
_COMPOUND_SELECTOR = re.compile(
    r"(?:[a-zA-Z][\w-]*)?(?:[.#][\w-]+|:first-child|:last-child)*"
)
_SIMPLE_SELECTOR = re.compile(r"[.#:]?[\w-]+")


class Selection(NamedTuple):
    """A selector and the value to extract from each matching element.

    `take` is `TEXT` (every direct text node), `LEAD` (the text up to the next tag), `MARKUP` (the
    raw outer HTML) or `@name` (the named attribute). `limit` keeps only the first N values.
    """

    selector: str
    take: str = TEXT
    limit: int | None = None


def select_html_values(
    html: str, layout: str, selections: Mapping[str, Sequence[Selection]]
) -> Column:
    """Extract one array of values, in document order, for each selection configured for a page's `layout`.

    The result is null if the layout is not in `selections` or the page fails to parse. Parse failures are logged.
    """
    for selector, take, _ in chain(*selections.values()):
        if not selector.split() or not all(
            map(_COMPOUND_SELECTOR.fullmatch, selector.split())
        ):
            raise ValueError(f"Unsupported selector: {selector!r}")
        if take not in (TEXT, LEAD, MARKUP) and not take.startswith("@"):
            raise ValueError(f"Cannot take {take!r} from an element")

    @arrow_udf("array<array<string>>")
    def extract_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matchers = {
            name: _SelectorMatcher(layout_selections)
            for name, layout_selections in selections.items()
        }
        for pages, layouts in batches:
            results = [None] * len(pages)
            for row_index, (page, name) in enumerate(
                zip(pages.to_pylist(), layouts.to_pylist())
            ):
                if name in matchers:
                    try:
                        results[row_index] = matchers[name].pick(
                            (page or b"").decode("utf-8", "replace")
                        )
                    except Exception:
                        logging.getLogger(__name__).exception(
                            "A page of the layout %r cannot be parsed", name
                        )
            yield pa.array(results, pa.list_(pa.list_(pa.string())))

    return extract_values(expr(f"CAST({html} AS BINARY)"), expr(layout))


def _decoded(text: str) -> str:
    """Decode HTML entities, truncating decimal ones to eight significant digits, enough to detect out-of-range values."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _Tag(NamedTuple):
    """A markup token between two text nodes. Only start tags have `attributes` and can match selector `steps`."""

    opens: str = ""
    closes: str = ""
    steps: int = 0
    attributes: dict[str, str] | None = None


class _Page:
    """A page parsed into alternating text nodes and tags. Elements are identified by their start tag's index.

    `owners[i]` is the parent element of text node `i` and `parents[i]` is the parent of tag `i`, or -1 if none.
    `ends` maps an element to the index of the first tag after its content. An unclosed element ends with its
    parent or the page, or, if its end tag is optional, at the next start tag that implicitly closes it.
    """

    def __init__(self, tokens: list[str], tags: list[_Tag]):
        self.tokens = tokens
        self.tags = tags
        self.texts = tokens[::2]
        owners, parents, ends, current = [-1], [], {}, -1
        # A stack of open elements per tag name, innermost last, with a -1 sentinel at the bottom.
        open_elements = defaultdict(lambda: [-1])
        for index, (opens, closes, _, _) in enumerate(tags):
            element_to_close = open_elements[closes][-1]
            if opens in _IMPLIED_END_TAGS:
                tags_to_close, boundary_tags = _IMPLIED_END_TAGS[opens]
                element_to_close = max(
                    open_elements[tags_to_close[0]][-1],
                    open_elements[tags_to_close[-1]][-1],
                )
                if element_to_close >= 0 and any(
                    open_elements[name][-1] > element_to_close for name in boundary_tags
                ):
                    element_to_close = -1
            while current >= element_to_close >= 0:
                ends[open_elements[tags[current].opens].pop()], current = (
                    index,
                    parents[current],
                )
            parents.append(current)
            if opens:
                open_elements[opens].append(current := index)
            owners.append(current)
        self.owners = owners
        self.parents = parents
        self.ends = ends

    def end(self, element: int) -> int:
        return self.ends.get(
            element, len(self.tags) if self.tags[element].opens else element + 1
        )

    def first_and_last_children(self) -> tuple[set[int], set[int]]:
        children = [
            (self.parents[index], index)
            for index, tag in enumerate(self.tags)
            if tag.attributes is not None
        ]
        return set(dict(reversed(children)).values()), set(dict(children).values())

    def values(self, elements: list[int], take: str) -> Iterator[str]:
        if take == TEXT:
            start = elements[0] + 1
            stop = max(map(self.end, elements)) + 1
            direct_text_mask = map(set(elements).__contains__, self.owners[start:stop])
            return map(
                _decoded,
                filter(None, compress(self.texts[start:stop], direct_text_mask)),
            )
        if take == LEAD:
            return (_decoded(self.texts[element + 1]) for element in elements)
        if take == MARKUP:
            return map(self._markup, elements)
        attribute_values = (
            self.tags[element].attributes.get(take[1:].lower()) for element in elements
        )
        return (value for value in attribute_values if value is not None)

    def _markup(self, element: int) -> str:
        end = self.end(element)
        name = self.tags[element].opens
        has_end_tag = (
            bool(name) and end < len(self.tags) and self.tags[end].closes == name
        )
        return "".join(self.tokens[2 * element + 1 : 2 * end + 1 + has_end_tag])


class _SelectorMatcher:
    """Matches multiple selectors in a single pass. Each selector step is one bit in a bitmask."""

    def __init__(self, selections: Sequence[Selection]):
        self.selections, self.opening, self.final_bits, steps = selections, 0, [], []
        for selector, _, _ in selections:
            self.opening |= 1 << len(steps)
            steps += [
                {
                    t if t[0] in ".#:" else t.lower()
                    for t in _SIMPLE_SELECTOR.findall(step)
                }
                for step in selector.split()
            ]
            self.final_bits.append(1 << len(steps) - 1)
        self.first_only = sum(
            1 << bit for bit, step in enumerate(steps) if ":first-child" in step
        )
        self.last_only = sum(
            1 << bit for bit, step in enumerate(steps) if ":last-child" in step
        )
        self.steps = [step - {":first-child", ":last-child"} for step in steps]
        # Cache tag parsing and matching, since pages from the same site repeat the same few tags.
        self.tag, self.steps_met = lru_cache(4096)(self._tag), lru_cache(4096)(
            self._steps_met
        )

    def pick(self, html: str) -> list[list[str]]:
        tokens = _TOKEN.split(html)
        page = _Page(tokens, list(map(self.tag, tokens[1::2])))
        matches, results = list(self._matches(page)), []
        for (_, take, limit), bit in zip(self.selections, self.final_bits):
            elements = [
                element for element, matched_steps in matches if matched_steps & bit
            ]
            results.append(
                list(islice(page.values(elements, take), limit)) if elements else []
            )
        return results

    def _matches(self, page: _Page) -> Iterator[tuple[int, int]]:
        """Yield each matching element with a bitmask of the steps it matches, given those its ancestors matched."""
        first_children, last_children = (
            page.first_and_last_children()
            if self.first_only or self.last_only
            else ((), ())
        )
        scope_stack = []
        end = len(page.tags)
        active_steps = self.opening
        for element, matched_steps in [
            (index, tag.steps) for index, tag in enumerate(page.tags) if tag.steps
        ]:
            while element >= end:
                end, active_steps = scope_stack.pop()
            matched_steps &= active_steps
            if matched_steps & self.first_only and element not in first_children:
                matched_steps &= ~self.first_only
            if matched_steps & self.last_only and element not in last_children:
                matched_steps &= ~self.last_only
            if matched_steps:
                yield element, matched_steps
                if matched_steps << 1 & ~active_steps:
                    scope_stack.append((end, active_steps))
                    end = page.end(element)
                    active_steps = active_steps | matched_steps << 1

    def _tag(self, token: str) -> _Tag:
        match = _TAG.match(token)
        if not match:
            return _Tag()
        name = match[2].lower()
        raw_attributes = match[3]
        attributes = {}
        if match[1]:
            return _Tag(closes=name)
        for key, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(raw_attributes)
        ):
            value = double_quoted or single_quoted or unquoted
            attributes[key.lower()] = (
                _ATTRIBUTE_ENTITY.sub(lambda e: _decoded(e[0]), value)
                if "&" in value
                else value
            )
        is_leaf = name in _LEAF_TAGS or raw_attributes[-2:] in ("/", " /", '"/', "'/")
        steps = self.steps_met(
            name, attributes.get("id", ""), attributes.get("class", "")
        )
        return _Tag("" if is_leaf else name, "", steps, attributes)

    def _steps_met(self, name: str, element_id: str, classes: str) -> int:
        simple_selectors = {
            name,
            f"#{element_id}",
            *(f".{class_name}" for class_name in _CLASS_NAME.findall(classes)),
        }
        return sum(
            1 << bit for bit, step in enumerate(self.steps) if step <= simple_selectors
        )
