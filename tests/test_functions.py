"""Tests for column-level SQL expressions. The malformed inputs are synthetic."""

import sys
from datetime import date, datetime
from itertools import product
from random import Random

import pytest

from reelmill.functions import fields
from reelmill.functions.expressions import quoted
from reelmill.functions.snapshot_json import field_value, parse_tagged_objects
from reelmill.functions.text import WHITE_SPACE, distinct_items, first_capture, stripped
from reelmill.functions.urls import resolve_url
from tests.support.plain_pages import resolve
from tests.support.plain_snapshots import parse_json_objects, coerce_field

# Examples from RFC 3986 section 5.4, resolved against the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
}


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, texts):
        return dict(
            spark.createDataFrame([(text,) for text in texts], "text STRING")
            .selectExpr("text", expression)
            .collect()
        )

    return evaluate_expression


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            fields.numeric_rating,
            {
                "8.5": 8.5,
                "0": 0.0,
                "8.5\n": None,
                "NaN": None,
                "3D": None,
                "７": None,
                "": None,
            },
        ),
        (
            fields.release_day,
            {
                "2020年2月29日": date(2020, 2, 29),
                "2019-02-29": None,
                "0000-01-01": None,
                "2019": None,
            },
        ),
        (
            fields.duration_minutes,
            {"１2０分钟": 120, "12345分钟": None, "90分钟 ": None},
        ),
        (
            fields.crawl_timestamp,
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-3-10 02:30:00": None,
            },
        ),
        (fields.crawl_month, {"2024-12x": "2024-12", "2024-13-01": None}),
        (
            fields.film_name,
            {"a《b《c》d》": "b《c", "《》": "", "》a《": "》a《", None: None},
        ),
        (stripped, {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", "​a ": "​a"}),
        (lambda text: first_capture(text, "<(.*)>"), {"<>": "", "x": None}),
        (
            lambda text: distinct_items(f"split({text}, ',')"),
            {"😀,ﬀ,,a,a": ["a", "ﬀ", "😀"], None: []},
        ),
    ],
)
def test_parses_field_values(evaluate, function, expected):
    assert evaluate(function("text"), expected) == expected


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_quoted_literal_round_trips_through_sql_parser(spark):
    text = "it's \\u0041 \\' ${spark.app.name} {x} 100% \n 😀"
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_resolve_url_matches_rfc_3986_examples(evaluate):
    assert (
        evaluate(resolve_url("'http://a/b/c/d;p?q'", "text"), RFC_EXAMPLES)
        == RFC_EXAMPLES
    )


@pytest.mark.parametrize(
    "base", ["http://a", "http://a?q/r#f/g", "http://a/b/../c//d#f"]
)
def test_resolve_url_matches_reference_for_all_short_links(evaluate, base):
    links = {
        "".join(parts)
        for parts in product(["", "/", ".", "..", "g", "?", "#", "x:", " "], repeat=4)
    }
    assert evaluate(resolve_url(quoted(base), "text"), links) == {
        link: resolve(base, link) for link in links
    }


def test_json_parsing_matches_strict_parser_on_fuzzed_input(evaluate):
    valid_json = r'[{"title": "a\"\\é", "rating": -8.50e1, "genres": ["x", null], '
    valid_json += '"other": {"k": [1, true]}}, {"rating": "7"}]'
    rng = Random(0)
    bodies = {
        valid_json,
        "[]",
        " [ ] ",
        '[{"title": "a", "title": "b"}]',
        '[{"rating": NaN}]',
        "[[]]",
        "[{1: 2}]",
    }
    for _ in range(4000):
        body = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(["", *'[]{},:"\\|01.e- \n'])
                + body[offset + rng.choice([0, 1, 1, 5, 200]) :]
            )
        bodies.add(body)
    field_names = ["title", "rating", "genres"]
    fields_sql = ", ".join(field_value("object", name) for name in field_names)
    parsed = evaluate(
        f"transform({parse_tagged_objects('text', field_names)}, object -> struct({fields_sql}))",
        bodies,
    )
    for body, records in parsed.items():
        objects = parse_json_objects(body)
        assert records == (
            objects
            and [
                tuple(coerce_field(obj, name) for name in field_names)
                for obj in objects
            ]
        ), body


def test_long_escaped_string_is_not_truncated(spark):
    body = r"""concat('[{"summary": "', repeat('\\u7535\\n', 300000), '"}]')"""
    summary = field_value(f"({parse_tagged_objects(body, ['summary'])})[0]", "summary")
    assert spark.range(1).selectExpr(f"length({summary})").first()[0] == 600_000
