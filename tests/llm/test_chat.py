"""Round-trip tests for chat transcript formatting and parsing. All conversations here are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from reelmill.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_transcripts,
    render_turns,
    transcript_digests,
)
from reelmill.llm.queries import chat_transcripts
from tests.llm.corpus import make_df, get_executed_plan
from tests.support.compare import assert_same_rows
from tests.support.tables import read_table_rows

FIELDS = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
SHARED_CLOSER = ChatTemplate(
    {"user": ("<|user|>\n", "<|end|>"), "assistant": ("<|bot|>\n", "<|end|>")},
    ("<|as|>", "<|says|>", "<|end|>"),
)


def make_turns_df(spark, rows):
    return make_df(
        spark,
        FIELDS,
        rows,
        ["part", "body", "level", "opener", "transcript", "tried", "piece"],
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        sorted_turns = [(role, text) for *_, role, text in sorted(turns)]
        loss_text = "".join(text for role, text in sorted_turns if role == "assistant")
        yield dict(
            conv_id=conv_id,
            n_turns=len(sorted_turns),
            turns_sha256=sha256(
                "".join(f"{role}\n{text}\n" for role, text in sorted_turns).encode()
            ).hexdigest(),
            loss_chars=len(loss_text),
            loss_sha256=sha256(loss_text.encode()).hexdigest(),
        )


def test_sample_round_trips_without_python_udfs(spark, sample_dir):
    digests_df = transcript_digests(chat_transcripts(spark, sample_dir))
    rows = [
        tuple(row[name] for name in FIELDS)
        for row in read_table_rows(sample_dir, "conversations")
    ]
    assert_same_rows(digests_df.drop("formatted_chars"), list(expected_digests(rows)))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(digests_df))


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, SHARED_CLOSER])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng, markers = Random(0), template.controls
    fragments = [
        *markers,
        *(m[0] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\\\\n$1😀 é",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([None, *range(-2, 40)]),
            rng.choice([None, *range(-9, 30)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    "tool",
                    None,
                    generate_fuzz_text(),
                ]
            ),
            rng.choice(
                [None, generate_fuzz_text(), generate_fuzz_text(), generate_fuzz_text()]
            ),
        )
        for _ in range(3000)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "<[ long \\" * 100_000 + markers[0])]
    digests_df = transcript_digests(
        format_conversations(make_turns_df(spark, rows), template, turns_per_part=8),
        template,
    )
    assert_same_rows(digests_df.drop("formatted_chars"), list(expected_digests(rows)))


def test_applies_minimal_escaping_only_to_conflicting_content(spark):
    expected = {
        r"a\b [x] <y>": (r"a\b [x] <y>", 0),
        "</s>[INST] ok": (r"<\/s>[\INST] ok", 1),
        r"<\/s> </s>": (r"<\\/s> <\/s>", 2),
    }
    rendered_df = render_turns(
        make_turns_df(spark, [(1, 1, "user", text) for text in expected])
    )
    assert {
        row.text: (row.body, row.level) for row in rendered_df.collect()
    } == expected


def test_loss_spans_cover_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", "Hi"),
        (1, 3, "tool", "4"),
        (1, 0, "system", None),
    ]
    (row,) = parse_transcripts(
        format_conversations(make_turns_df(spark, rows))
    ).collect()
    assert (
        row.transcript
        == r"[SYS][/SYS][INST]Hi[/INST]<s>😀<\/s></s>[ROLE]tool[TEXT]4[/TEXT]"
    )
    assert [row.transcript[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]
    assert (row.loss_texts, row.n_escaped) == (["😀</s>"], 1)


def test_splits_long_conversations_and_handles_empty_input(spark):
    parts_df = format_conversations(
        make_turns_df(spark, [(1, turn, "user", "x") for turn in range(1000)]),
        turns_per_part=100,
    )
    assert sorted(parts_df.selectExpr("part", "length(transcript)").collect()) == [
        (part, 1400) for part in range(10)
    ]
    assert transcript_digests(format_conversations(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [("<<SYS>>", "<end>"), ("[ROLE]", "<end>"), ("<", "<end>"), ("<a\\b>", "<end>")],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers})
