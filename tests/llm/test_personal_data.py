"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from reelmill.llm.personal_data import find_personal_data, find_spans_in_line
from reelmill.llm.queries import personal_data_spans
from tests.llm.corpus import documents, write_table
from tests.support.tables import read_table_rows


def passes_luhn(digits):
    return (
        sum(
            int(c)
            for position, d in enumerate(digits[::-1])
            for c in str(int(d) * (1 + position % 2))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] org"),
    ("email", "jane(AT)mail.example.org"),
    ("email", "jane dot roe at example dot org"),
    ("email", "jane @ example{.}org"),
    ("email", "jаnе@еxample.org"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "oﬃce@exam​ple.org"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "one nine two dot zero dot two dot four"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "𝟒𝟏𝟏𝟏 1111–1111­1111"),
    ("phone", "plus one two zero two five five five zero one four two"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins"),
    ("phone", "＋1 (202) 555-0142"),
]
NON_PII_TEXT = "Look at example.org at one or two. Le point un est sur 3 dot 5, plus two cats [at] home, v1.2.3, 999.1.1.1"


def assert_spans_match_reference(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in personal_data_spans(spark, data_dir).collect()
    }
    for document in read_table_rows(data_dir, "documents"):
        expected = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, document["text"] or "")
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        row = rows_by_doc_id.pop(document["doc_id"])
        assert list(row[1:5]) == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in expected] == expected
    assert not rows_by_doc_id


def generate_random_texts(fragments, count):
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def test_plain_spans_match_reference_on_sample_data(spark, sample_dir):
    assert_spans_match_reference(spark, sample_dir)


def test_plain_spans_match_reference_on_random_near_matches(spark, tmp_path):
    fragments = [
        *"@..+-_ ()\n😀é0",
        "a@b.c",
        "a",
        "25",
        "256",
        "1.",
        "007",
        "4111111111111111",
        "4111 ",
        "+1 202 5550142",
    ]
    assert_spans_match_reference(
        spark,
        write_table(
            tmp_path,
            "documents",
            documents(spark, enumerate(generate_random_texts(fragments, 4000))),
        ),
    )


def test_obfuscated_spans_use_original_text_offsets(spark):
    prefix = "😀 ﬁrst​ line\nthen ｓｅｅ: "
    documents_df = documents(
        spark,
        [
            (doc_id, f"{prefix}{text} , thanks")
            for doc_id, (_, text) in enumerate(OBFUSCATED_PII)
        ],
    )
    for row, (pii_type, text) in zip(
        find_personal_data(documents_df).orderBy("doc_id").collect(),
        OBFUSCATED_PII,
        strict=True,
    ):
        assert [span for span in row.spans if span.disguised] == [
            (pii_type, len(prefix), len(prefix + text), True)
        ]
        assert row.redacted == f"{prefix}[{pii_type.upper()}] , thanks"


def test_prefilter_does_not_drop_matches(spark):
    fragments = [
        "a",
        "b.",
        " at ",
        " dot ",
        " DOT ",
        "[.]",
        "(at)",
        "one",
        "un",
        " ",
        ".",
        "-",
        "plus ",
        "Two ",
        "＠",
        "①",
    ]
    lines = generate_random_texts(fragments, 3000)
    actual = (
        find_personal_data(documents(spark, enumerate(lines)))
        .orderBy("doc_id")
        .collect()
    )
    assert [set(row.spans) for row in actual] == [
        set(find_spans_in_line(line)) for line in lines
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, ""), (2, NON_PII_TEXT), (2, NON_PII_TEXT)]]
)
def test_texts_without_pii_are_not_redacted(spark, rows):
    actual = find_personal_data(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((doc_id, [], text or "") for doc_id, text in rows), key=str
    )


def test_long_repetitive_text_is_scanned_in_linear_time(spark):
    repetitive_texts = [
        "a" * 300_000,
        "7" * 300_000,
        "1." * 3 + "0" * 9000 + "999",
        "+1" + " " * 300_000,
    ]
    text = " ; ".join([*repetitive_texts, "one " * 50_000, "a@" * 99_999])
    (row,) = find_personal_data(
        documents(spark, [(1, f"{text} x@y.example")])
    ).collect()
    assert row.redacted == f"{text} [EMAIL]"
