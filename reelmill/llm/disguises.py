"""Transducers that deobfuscate addresses and numbers while tracking character offsets into the source text."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

import regex

# The words for 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‒–−。",
        "acdehijopqswxyABCEHIJKMOPSTXYaikvopuABEZHIKMNOPTYX----.",
    )
)

# Matches any character other than ASCII and accented Latin letters.
_NON_LATIN_CHAR = "[^\\x00-\\x7FÀ-ɏ]"
_DIGIT_WORD = f"(?:{'|'.join(_DIGITS)})"
_AT_WORD = "(?:at|arroba|arobase)"
_DOT_WORD = "(?:dot|punkt|punto)"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_OBFUSCATED_DOT = rf"(?: ?{_OPEN} ?(?:{_DOT_WORD}|point|\.) ?{_CLOSE} ?| {_DOT_WORD} )"

# Every identifier, obfuscated or not, contains a match. The pattern must stay RE2-compatible.
PREFILTER_PATTERN = f"(?i)[0-9@]|{_NON_LATIN_CHAR}|{_OPEN}| {_DOT_WORD} |{_DIGIT_WORD}[ ,.-]+{_DIGIT_WORD}"


class Edit(NamedTuple):
    """Maps the output span `[start, end)` to the input span `[source_start, source_end)` it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of a pattern and leaves the remaining text unchanged."""

    pattern: "regex.Pattern"
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        segments, edits = [], [Edit(0, 0, 0, 0)]
        for match in self.pattern.finditer(text):
            if (replacement := self.output(match[0])) != match[0]:
                unchanged = text[edits[-1].source_end : match.start()]
                start = edits[-1].end + len(unchanged)
                segments += unchanged, replacement
                edits.append(Edit(start, start + len(replacement), *match.span()))
        return "".join(segments) + text[edits[-1].source_end :], edits


class NormalizedText(NamedTuple):
    """Deobfuscated text and the edits applied by each transducer."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the source text."""
        for edits in reversed(self.steps):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def normalize(text: str) -> NormalizedText:
    """Apply all transducers to the text in order."""
    steps = []
    for transducer in _TRANSDUCERS:
        text, edits = transducer.apply(text)
        steps.append(edits)
    return NormalizedText(text, steps)


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    edit = edits[bisect_right(edits, position, key=attrgetter("start")) - 1]
    source_position = edit.source_end + position - edit.end
    return (
        (edit.source_start, edit.source_end)
        if position < edit.end
        else (source_position, source_position + 1)
    )


def _normalize_character(character: str) -> str:
    """Drop invisible format characters and convert Unicode digits, compatibility forms and homoglyphs to ASCII."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized if normalized.isascii() else _HOMOGLYPHS.get(normalized, character)
    )


def _words_to_digits(words: str) -> str:
    return "".join(
        _DIGITS.get(word, word) for word in regex.findall(r"\w+", words.lower())
    )


_TRANSDUCERS = (
    Transducer(regex.compile(_NON_LATIN_CHAR), _normalize_character),
    # A bare "at" is usually an ordinary word, so replace it only before a domain with an obfuscated dot.
    Transducer(
        regex.compile(
            rf"(?i) ?{_OPEN} ?(?:{_AT_WORD}|@) ?{_CLOSE} ?| @ "
            rf"| {_AT_WORD} (?=[a-z0-9][a-z0-9.-]*+{_OBFUSCATED_DOT}[a-z])"
        ),
        lambda _: "@",
    ),
    Transducer(regex.compile(rf"(?i){_OBFUSCATED_DOT}(?=\w)"), lambda _: "."),
    # A single spelled-out digit is usually an ordinary word, so replace it only when it is part of a number.
    Transducer(
        regex.compile(
            rf"(?i)\b(?:{_DIGIT_WORD}(?:(?:(?:, |[ -]){_DIGIT_WORD}\b)+|(?=\.\w))"
            rf"|(?<=\w\.|\+|\bplus ){_DIGIT_WORD}\b|(?<=[0-9][ -]){_DIGIT_WORD}(?=[ -][0-9]))"
        ),
        _words_to_digits,
    ),
    Transducer(regex.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
)
