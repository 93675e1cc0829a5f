"""Tests for spec-driven field extraction from HTML pages. The malformed markup is synthetic."""

import pytest

from reelmill.functions import markup
from reelmill.operators.detail_pages import (
    extract_page_records,
    with_rejection_reason,
    with_record_fields,
)
from reelmill.operators.extraction import (
    Field,
    all_texts,
    regex_capture,
    extract_by_layout,
    extract_fields,
    first_text,
    outer_html,
)
from reelmill.schema import TABLE_SCHEMAS
from reelmill.sites import Site

CASES = {
    "text nodes of nested matches stay in document order": (
        all_texts("i"),
        "<i>1<i>2</i>3<b>no</b></i>",
        ["1", "2", "3"],
    ),
    "a comment ends a text node": (
        all_texts("p"),
        "<p>a<!-- <p>no -->b</p>",
        ["a", "b"],
    ),
    "a script holds no elements": (
        first_text("h1"),
        "<script>'<h1>no</h1>'</SCRIPT ><h1>yes</h1>",
        "yes",
    ),
    "a script is a child": (
        all_texts("li:first-child"),
        "<ul><script></script><li>no</li></ul>",
        [],
    ),
    "a comment is no child": (
        all_texts("li:last-child"),
        "<ul><li>a</li><li>b</li><!-- c --> d</ul>",
        ["b"],
    ),
    "class names are whole words": (
        all_texts(".a"),
        "<p class='a-b'>no</p><p class='b\na'>yes</p><p data-class=a>no",
        ["yes"],
    ),
    "a step can combine traits": (
        all_texts("P.a.b#c"),
        "<p class='a b'>no</p><p id=c class='b a'>yes</p>",
        ["yes"],
    ),
    "an element is not its own ancestor": (
        all_texts("div div"),
        "<div>no<div>yes</div></div><div>no</div>",
        ["yes"],
    ),
    "a stray end tag is ignored": (
        all_texts("div a"),
        "<div></span></br><a>yes</a></div><a>no</a>",
        ["yes"],
    ),
    "an open element ends with its parent": (
        outer_html("b"),
        "<p><b>bold</p>after",
        "<b>bold",
    ),
    "an open element ends with the page": (
        outer_html("#x"),
        "<div id=x><div>a</div>b",
        "<div id=x><div>a</div>b",
    ),
    "a block keeps its own tags": (
        outer_html("p"),
        "<p>a &amp; <br>b</p><p>c</p>",
        "<p>a &amp; <br>b</p>",
    ),
    "a void element has no text": (all_texts("br"), "<br>no<br/>no", []),
    "a lone bracket is text": (first_text("p"), "<p>1 < 2 &lt;3</p>", "1 < 2 <3"),
    "blank texts count towards a limit": (
        all_texts("a", limit=2),
        "<a> </a><a>1</a><a>2</a>",
        ["1"],
    ),
    "a query is not an entity": (
        Field("a", "@href"),
        "<a title='>' HREF='?a&copy=1&amp;b' href=no>",
        "?a&copy=1&b",
    ),
    "an unquoted value may end in a slash": (
        all_texts("a b"),
        "<a href=/x/><b>yes</b></a>",
        ["yes"],
    ),
    "a miss is null": (
        regex_capture("p", r"(\d+)", suffix=" min"),
        "<p>none</p>",
        None,
    ),
    "an empty capture is not a miss": (
        regex_capture("p", "x(.*)y", split="/"),
        "<p>xy</p>",
        [],
    ),
    "an absurd entity is one bad character": (
        first_text("p"),
        f"<p>a&#{'9' * 5000};b&#{'0' * 5000}99;",
        "a\ufffdbc",
    ),
    "an item ends at the next": (
        all_texts("li:first-child a"),
        "<ul><li><a>1</a><b><li><a>no</a></ul>",
        ["1"],
    ),
    "an inner list ends no outer item": (
        all_texts("li li"),
        "<li>no<ul><li>a<li>b</ul><li>no",
        ["a", "b"],
    ),
    "a paragraph ends at the next": (
        outer_html("p"),
        "<div><p>one<p>two</p></div>",
        "<p>one",
    ),
    "stray end tags take linear time": (
        first_text("a"),
        "<b>" * 200_000 + "</i><li>" * 200_000 + "<a>deep",
        "deep",
    ),
    "depth is no limit": (
        first_text(".top a"),
        "<div class=top>" + "<div>" * 20_000 + "</i>" * 50 + "<a>deep",
        "deep",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, html) for name, (_, html, _) in CASES.items()],
        "name STRING, html STRING",
    )
    field_specs = {name: {name: field} for name, (field, _, _) in CASES.items()}
    return {
        row.name: row[row.name]
        for row in extract_by_layout(pages, field_specs, "name").collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_field(extracted, name):
    assert extracted[name] == CASES[name][2]


@pytest.mark.parametrize(
    "field", [Field("ul > li"), Field(""), Field("a[href]"), Field("a", take="html")]
)
def test_unsupported_field_raises_before_reading_pages(spark, field):
    with pytest.raises(ValueError):
        extract_by_layout(
            spark.sql("SELECT '' AS html"), {"any": {"column": field}}, "'any'"
        )


def test_replaces_invalid_utf8_bytes(spark):
    page = spark.sql("SELECT concat('<p>a', string(X'FF')) AS html")
    assert (
        extract_fields(page, {"text": first_text("p")}).select("text").first().text
        == "a\ufffd"
    )


def test_new_site_requires_only_a_spec(spark):
    page = dict(
        page_id=1,
        source="new",
        http_status=200,
        html="<h2> Name </h2><em>a</em><em>b</em>",
    )
    sites = {"new": Site([], {"title": first_text("h2"), "genres": all_texts("em")})}
    record = extract_page_records(
        spark.createDataFrame([page], TABLE_SCHEMAS["detail_pages"]), sites=sites
    ).first()
    assert (record.title, record.genres, record.actors, record.rating) == (
        "Name",
        ["a", "b"],
        None,
        None,
    )


def test_unparseable_page_is_rejected_with_parse_error(spark, monkeypatch):
    monkeypatch.setattr(markup, "_decoded", lambda text: str(int(text)))
    pages = [
        dict(source="site_b", http_status=200, html=f"<h1>{title}</h1>")
        for title in ("1984", "no number")
    ]
    validated_df = with_rejection_reason(
        with_record_fields(
            spark.createDataFrame(pages, TABLE_SCHEMAS["detail_pages"]), ["title"]
        )
    )
    assert [row.reason for row in validated_df.collect()] == [None, "parse_error"]
