"""Whitespace trimming, regex extraction and array helpers for scraped text."""

from reelmill.functions.expressions import array_literal, quoted

# Unicode whitespace plus the separators U+001C-U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

EMPTY_LIST = array_literal([])


def stripped(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. By default, Spark's `trim` removes only U+0020."""
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def stripped_items(items: str) -> str:
    """Trim each array element and drop null or empty ones. A null array stays null."""
    return f"array_remove(transform({items}, item -> coalesce({stripped('item')}, '')), '')"


def non_null_items(items: str) -> str:
    """Drop null elements, preserving order, duplicates and empty strings. A null array becomes empty."""
    return f"coalesce(array_compact({items}), {EMPTY_LIST})"


def distinct_items(items: str) -> str:
    """Deduplicate an array, drop nulls and empty strings, and sort by code point. A null array becomes empty."""
    return f"coalesce(sort_array(array_except({items}, array('', NULL))), {EMPTY_LIST})"


def first_capture(text: str, pattern: str) -> str:
    """Extract group 1 of the first match. Unlike `regexp_extract`, return null instead of '' if nothing matches."""
    return f"get(regexp_extract_all({text}, {quoted(pattern)}, 1), 0)"


def full_match(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quoted(anchored)})"
