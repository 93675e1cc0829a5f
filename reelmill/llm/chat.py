"""Format conversations as training text with round-trip validation, using only DataFrame functions.

The grammar is `transcript := turn*` and `turn := opener body closer`, where a body contains no control string.
Each turn is rendered, parsed and compared with its source. If the two differ, it is rendered again at the next
escape level, until they are identical:

    level 0    no escaping
    level 1    insert a backslash after the first character of each control string
    level 2    also add a backslash to anything that already looks like an escaped control string

The parser removes one such backslash, so ordinary text, including backslashes, is never changed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelmill.functions.expressions import case_expr, let, named, quoted, with_columns
from reelmill.llm.words import SANITIZED_TEXT

# For each level above 0, the pattern for backslashes that a control string may already contain and still be escaped.
_ESCAPED_FORMS = ("", r"\\*+")
_MATCH_AND_BACKSLASH = r"$0\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers per role. Any other role's name is written between the first two `named` markers."""

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"

    def __post_init__(self):
        reserved = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A marker needs two characters, no backslash, and no marker's first character inside it"
            )
        if len(
            {opener for opener, _ in self.markers.values()} | {self.named[0]}
        ) <= len(self.markers):
            raise ValueError("Every role needs an opener of its own")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                *self.named,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def opener(self, role: str, level: int) -> str:
        """Return SQL for the prefix before a turn's body."""
        known_opener = case_expr(
            role, {name: quoted(opener) for name, (opener, _) in self.markers.items()}
        )
        fallback_opener = f"concat({quoted(self.named[0])}, {self.escaped(role, level)}, {quoted(self.named[1])})"
        return f"coalesce({known_opener}, {fallback_opener})"

    def closer(self, role: str) -> str:
        """Return SQL for the suffix after a turn's body."""
        known_closer = case_expr(
            role, {name: quoted(closer) for name, (_, closer) in self.markers.items()}
        )
        return f"coalesce({known_closer}, {quoted(self.named[2])})"

    def escaped(self, text: str, level: int) -> str:
        """Return SQL that escapes the text at the given level."""
        if level == 0:
            return text
        pattern = "|".join(
            f"{first}(?={_ESCAPED_FORMS[level - 1]}{rest})"
            for first, rest in self._split_controls()
        )
        return (
            f"regexp_replace({text}, {quoted(pattern)}, {quoted(_MATCH_AND_BACKSLASH)})"
        )

    def unescaped(self, body: str) -> str:
        """Return SQL that unescapes a body to its original text."""
        lookarounds = "|".join(
            rf"(?<={first}\\)(?=\\*+{rest})" for first, rest in self._split_controls()
        )
        pattern = rf"\\(?:{lookarounds})"
        return f"regexp_replace({body}, {quoted(pattern)}, '')"

    def parsed(self, transcript: str) -> str:
        """Return SQL that parses each turn into (`role`, `text`), left to right, stopping at the first syntax error."""
        first_chars = "".join(first for first, _ in self._split_controls())
        body_pattern = f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.controls))})[{first_chars}])*+"
        turn_patterns = [
            body_pattern.join(map(re.escape, markers))
            for markers in (*self.markers.values(), self.named)
        ]
        next_turn_pattern = rf"\G(?:{'|'.join(turn_patterns)})"

        def parse_turn(role: str, offset: str, closer: str) -> str:
            text = self.unescaped(
                f"substring(piece, {offset} + 1, length(piece) - ({offset}) - {len(closer)})"
            )
            return f"named_struct('role', {role}, 'text', {text})"

        when_clauses = " ".join(
            f"WHEN startswith(piece, {quoted(opener)}) THEN {parse_turn(quoted(role), str(len(opener)), closer)}"
            for role, (opener, closer) in self.markers.items()
        )
        opener, separator, closer = self.named
        role_end = f"instr(piece, {quoted(separator)}) - 1"
        role_name = self.unescaped(
            f"substring(left(piece, {role_end}), {len(opener) + 1})"
        )
        fallback = parse_turn(role_name, f"{role_end} + {len(separator)}", closer)
        raw_turns = f"regexp_extract_all({transcript}, {quoted(next_turn_pattern)}, 0)"
        return (
            f"transform({raw_turns}, piece -> CASE {when_clauses} ELSE {fallback} END)"
        )

    def _split_controls(self) -> list[tuple[str, str]]:
        """Group control strings by first character and return (first character, suffixes) regex pairs."""
        return [
            (
                re.escape(first),
                f"(?:{'|'.join(re.escape(marker[1:]) for marker in self.controls if marker[0] == first)})",
            )
            for first in sorted({control[0] for control in self.controls})
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def render_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render each row as `opener`, `body` and `closer`, using the lowest escape `level` that round-trips.

    A null role or text is treated as an empty string.
    """

    def try_render(level: int) -> str:
        fields = f"{template.opener('role', level)} AS opener, {template.escaped('text', level)} AS body"
        parsed = template.parsed("concat(tried.opener, tried.body, tried.closer)")
        candidate = (
            f"struct({fields}, {template.closer('role')} AS closer, {level} AS level)"
        )
        return let(
            "tried", candidate, f"IF({parsed} = array(struct(role, text)), tried, NULL)"
        )

    attempts = ", ".join(try_render(level) for level in range(len(_ESCAPED_FORMS) + 1))
    source = turns.select(
        "conv_id",
        "turn",
        *named(role="coalesce(make_valid_utf8(role), '')", text=SANITIZED_TEXT),
    )
    return source.selectExpr(
        "*",
        f"inline(array(coalesce({attempts}, raise_error('A turn does not parse back'))))",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 128,
) -> DataFrame:
    """Build transcripts from (`conv_id`, `turn`, `role`, `text`) rows.

    Returns `conv_id`, `part`, `transcript`, `loss_spans` and `n_escaped`. The spans (`start`, `end`; code points,
    end exclusive) cover the bodies of the trained role. A conversation has one row per `turns_per_part` turn numbers,
    so that very long ones are spread across tasks. Concatenate the rows by ascending `part` for the full transcript.

    Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows are kept. Rows with a null
    `conv_id` form one conversation.
    """
    part_expr = f"coalesce(turn DIV {turns_per_part:d}, {2**63 - 1}L) AS part"
    rendered = render_turns(turns, template).selectExpr("* EXCEPT (text)", part_expr)
    window_spec = (
        f"ORDER BY turn, role, {template.unescaped('body')} ROWS UNBOUNDED PRECEDING"
    )
    turn_end = f"sum(length(opener) + length(body) + length(closer)) OVER (PARTITION BY conv_id, part {window_spec})"
    with_offsets = with_columns(rendered, body_end=f"{turn_end} - length(closer)")
    span = "named_struct('start', body_end - length(body), 'end', body_end)"
    return with_offsets.groupBy("conv_id", "part").agg(
        *named(
            transcript="array_join(sort_array(collect_list(struct(body_end, opener || body || closer AS t))).t, '')",
            loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE role = {quoted(template.trained_role)}))",
            n_escaped="count_if(level > 0)",
        )
    )


def parse_transcripts(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add each transcript's parsed `turns` and `loss_texts`, the unescaped text of each loss span."""
    span_text = template.unescaped(
        "substring(transcript, span.start + 1, span.end - span.start)"
    )
    return with_columns(
        formatted,
        turns=template.parsed("transcript"),
        loss_texts=f"transform(loss_spans, span -> {span_text})",
    )


def transcript_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed transcript, for auditing.

    `turns_sha256` covers the role and text of each turn, each followed by a newline; `loss_sha256` covers the text
    in the loss spans. Partial SHA-256 digests cannot be merged, so this final step concatenates a conversation's parts.
    """
    parts = parse_transcripts(formatted, template).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS listing",
        "array_join(loss_texts, '') AS loss",
        "length(transcript) AS chars",
    )

    def build_digest_expr(column: str) -> str:
        return f"sha2(array_join(sort_array(collect_list(struct(part, {column}))).{column}, ''), 256)"

    return parts.groupBy("conv_id").agg(
        *named(
            n_turns="sum(n_turns)",
            turns_sha256=build_digest_expr("listing"),
            loss_chars="sum(length(loss))",
            loss_sha256=build_digest_expr("loss"),
            formatted_chars="sum(chars)",
        )
    )
