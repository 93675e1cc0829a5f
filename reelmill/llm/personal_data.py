"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Each text is searched as is, and again after normalizing obfuscated forms (see `disguises`). Additional matches from
the second pass are mapped back to source offsets. Identifiers never span lines, so the detectors run only on lines
that pass the prefilter. This takes a single scan and no shuffle.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelmill.llm.arrays import lengths_to_offsets, owners
from reelmill.llm.disguises import PREFILTER_PATTERN, normalize
from reelmill.llm.words import text_batch_slices, select_texts
from reelmill.sources.tables import ensure_min_partitions

_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, disguised: BOOLEAN>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "int64", "end": "int64", "disguised": "bool"})
)


class Span(NamedTuple):
    """An identifier's code point offsets (end exclusive), and whether it matched only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


class _Detector(NamedTuple):
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# The lookbehinds do not affect the matches. They stop the engine from retrying inside a run that has just failed.
_DETECTORS = {
    "email": _Detector(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": _Detector(regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": _Detector(regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": _Detector(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the PII `spans` in the full text and the `redacted` text for each input row.

    Matches of each kind are leftmost and non-overlapping; one that fails validation is not retried as a shorter match.
    Spans are ordered by kind as in `KINDS`, then by start and end. An obfuscated span is added unless a plain span of
    the same kind covers it. Redaction replaces each run of overlapping spans with its kind, such as `[EMAIL]`.
    Null text is treated as empty.
    """

    @arrow_udf(_SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for rows in text_batch_slices(texts)
                for spans in _find_spans(texts[rows])
            ],
            _SPANS_ARROW_TYPE,
        )

    @arrow_udf("STRING")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    with_spans = ensure_min_partitions(select_texts(documents)).withColumn(
        "spans", find("text")
    )
    return with_spans.select(
        "doc_id", "spans", redact("text", "spans").alias("redacted")
    )


def find_spans_in_line(line: str) -> Iterator[Span]:
    """Yield the PII spans in a line, with plain matches before obfuscated ones for each kind."""
    normalized = normalize(line)
    for kind, detector in _DETECTORS.items():
        covered = bytearray(len(line))
        for start, end in _matches(detector, line):
            covered[start:end] = b"\1" * (end - start)
            yield Span(kind, start, end, False)
        if normalized.text != line:
            source_spans = {
                normalized.source_span(*span)
                for span in _matches(detector, normalized.text)
            }
            yield from (
                Span(kind, start, end, True)
                for start, end in source_spans
                if not all(covered[start:end])
            )


def _matches(detector: _Detector, line: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in detector.pattern.finditer(line)
        if detector.is_valid(match[0])
    )


def _find_spans(texts: pa.Array) -> list[list[Span]]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = line_lists.value_lengths().to_numpy()
    text_idx = owners(line_counts)
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = line_starts[:-1] - line_starts[lengths_to_offsets(line_counts)[text_idx]]
    candidate_idx = np.flatnonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    spans_by_text: list[list[Span]] = [[] for _ in line_counts]
    for row, offset, line in zip(
        text_idx[candidate_idx].tolist(),
        offsets[candidate_idx].tolist(),
        lines.take(candidate_idx).to_pylist(),
    ):
        spans_by_text[row] += (
            span._replace(start=span.start + offset, end=span.end + offset)
            for span in find_spans_in_line(line)
        )
    return [
        sorted(spans, key=lambda span: (KINDS.index(span.kind), span))
        for spans in spans_by_text
    ]


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
