"""Extract columns from HTML pages using declarative field specifications, so a new site needs no new code."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.functions.expressions import (
    case_expr,
    identifier,
    quoted,
    with_columns,
    with_expensive_column,
)
from reelmill.functions.markup import MARKUP, TEXT, Selection, select_html_values
from reelmill.functions.text import first_capture, stripped, stripped_items

_NON_CONTENT_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
)


@dataclass(frozen=True)
class Field:
    """Extraction rule for one column. Strings and array elements are stripped, and empty elements are dropped.

    Attributes:
        selector: the elements to match; see `functions.markup` for the supported syntax.
        take: what to extract: `text`, `lead`, `markup` or `@attribute`.
        many: whether to return an array of all values instead of only the first.
        limit: maximum number of values with `many`, applied before empty values are dropped.
        pattern: a Java regex; the value becomes its first capture group, or null if there is no match.
        split: a delimiter regex for splitting the scalar value into an array.
        suffix: text appended to the scalar value.
        default: fallback for a missing scalar value.
    """

    selector: str
    take: str = TEXT
    many: bool = False
    limit: int | None = None
    pattern: str | None = None
    split: str | None = None
    suffix: str = ""
    default: str | None = None

    def __post_init__(self):
        if self.many and (
            self.pattern or self.split or self.suffix or self.default is not None
        ):
            raise ValueError(
                f"pattern, split, suffix and default apply to single values only: {self}"
            )

    @property
    def selection(self) -> Selection:
        """The HTML selection that supplies this field's raw values."""
        return Selection(self.selector, self.take, self.limit if self.many else 1)

    @property
    def is_list(self) -> bool:
        """Whether the column is an array of strings."""
        return self.many or self.split is not None

    def value(self, matches_expr: str) -> str:
        """Return a SQL expression for the unstripped field value, given its array of selector matches."""
        if self.many:
            return matches_expr
        expr = f"get({matches_expr}, 0)"
        if self.pattern:
            expr = first_capture(expr, self.pattern)
        if self.suffix:
            expr = f"concat({expr}, {quoted(self.suffix)})"
        if self.default is not None:
            expr = f"coalesce({expr}, {quoted(self.default)})"
        return expr if self.split is None else f"split({expr}, {quoted(self.split)})"


Specification = Mapping[str, Field]


def first_text(selector: str) -> Field:
    """Define a field for the first direct text node of the matching elements, defaulting to ''."""
    return Field(selector, default="")


def all_texts(selector: str, limit: int | None = None) -> Field:
    """Define a field for the direct text nodes of the matching elements, in document order."""
    return Field(selector, many=True, limit=limit)


def outer_html(selector: str) -> Field:
    """Define a field for the raw HTML of the first matching element, defaulting to ''."""
    return Field(selector, MARKUP, default="")


def regex_capture(
    selector: str, pattern: str, split: str | None = None, suffix: str = ""
) -> Field:
    """Define a field for a regex capture from the first matching element's HTML, or null if there is no match."""
    return Field(selector, MARKUP, pattern=pattern, split=split, suffix=suffix)


def strip_non_content_markup(pages: DataFrame) -> DataFrame:
    """Remove comments, scripts and styles from `html`, so the surrounding text nodes merge."""
    return with_columns(
        pages, html=f"regexp_replace(html, {quoted(_NON_CONTENT_MARKUP)}, '')"
    )


def extract_fields(pages: DataFrame, spec: Specification) -> DataFrame:
    """Add one column per field, extracted from `html`. Null HTML is treated as an empty page."""
    return extract_by_layout(pages, {"": spec}, layout="''")


def extract_by_layout(
    pages: DataFrame,
    specs: Mapping[str, Specification],
    layout: str,
    parsed: str | None = None,
) -> DataFrame:
    """Extract fields in a single pass, using the SQL expression `layout` to select each page's specification.

    Fields missing from a page's specification are null. If set, `parsed` names a column that flags parsed pages.
    """
    selections = {
        name: list(dict.fromkeys(field.selection for field in fields.values()))
        for name, fields in specs.items()
    }
    raw_exprs, output_exprs = {}, {}
    for name, fields in specs.items():
        for column, field in fields.items():
            raw_exprs.setdefault(column, {})[name] = field.value(
                f"get(_picked, {selections[name].index(field.selection)})"
            )
            output_exprs[column] = (stripped_items if field.is_list else stripped)(
                identifier(column)
            )
    with_matches = with_expensive_column(
        pages, "_picked", select_html_values("html", layout, selections)
    )
    extracted = with_columns(
        with_matches,
        **{
            column: case_expr(layout, by_layout)
            for column, by_layout in raw_exprs.items()
        },
    )
    if parsed:
        output_exprs[parsed] = "_picked IS NOT NULL"
    return with_columns(extracted, **output_exprs).drop("_picked")
