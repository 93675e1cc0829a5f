"""Strict, typed parsing of snapshot JSON using only built-in functions.

`from_json` coerces any value into a string field, so it cannot distinguish `true` from `"true"`, and it
rewrites `8.50` as `8.5`. A regex therefore tags the values first: the string `"x"` becomes `"|x"`, and
the number `8.50` becomes `"8.50|"`. After parsing, the position of the pipe identifies the original type.
"""

from collections.abc import Sequence

from reelmill.functions.expressions import let, quoted
from reelmill.schema import LIST_FIELDS

# Tagging must not repair malformed JSON: an unterminated string consumes the remaining input,
# and a number followed by a colon is not treated as a value.
_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def parse_tagged_objects(body: str, fields: Sequence[str]) -> str:
    """Parse `body` into structs of type-tagged `fields`, or null if it is not a JSON array of objects.

    `from_json` ignores anything after the first value, so the body is wrapped together with a
    sentinel that is only reached if there is no trailing content.
    """
    value_pattern = quoted(f"(?s){_STRING}|{_NUMBER}")
    replacement = quoted('"$2|$1"')
    wrapped = f"""concat('{{"parts":[', regexp_replace({body}, {value_pattern}, {replacement}), ',[{{"last":""}}]]}}')"""
    fields_ddl = "".join(f"`|{field}`: STRING, " for field in fields)
    schema = f"parts ARRAY<ARRAY<STRUCT<{fields_ddl}last: STRING>>>, error STRING"
    is_valid = """parsed.error IS NULL AND size(parsed.parts) = 2 AND get(get(parsed.parts, 1), 0).last IS NOT NULL
        AND forall(parsed.parts[0], object -> object IS NOT NULL)"""
    parsed = f"from_json({wrapped}, {quoted(schema)}, {_STRICT_JSON_OPTIONS})"
    return let("parsed", parsed, f"IF({is_valid}, parsed.parts[0], NULL)")


def string_value(record: str, field: str) -> str:
    """Return a tagged object's field if it is a JSON string, otherwise null."""
    value = _field_ref(record, field)
    return f"IF(startswith({value}, '|'), substring({value}, 2), NULL)"


def field_value(record: str, field: str) -> str:
    """Convert a tagged object's field to its declared type.

    String fields accept a string or a number, preserving its original formatting. List fields accept
    an array of strings and nulls. Any other value becomes null.
    """
    value = _field_ref(record, field)
    if field not in LIST_FIELDS:
        return f"coalesce({string_value(record, field)}, IF(endswith({value}, '|'), replace({value}, '|'), NULL))"
    items = f"from_json(IF(startswith({value}, '['), {value}, NULL), 'ARRAY<STRING>')"
    only_strings = "forall(items, item -> item IS NULL OR startswith(item, '|'))"
    return let(
        "items",
        items,
        f"IF({only_strings}, transform(items, item -> substring(item, 2)), NULL)",
    )


def has_type_mismatch(record: str, field: str) -> str:
    """Check whether a tagged object's field is present and non-null but not of its declared JSON type."""
    typed_value = (
        field_value(record, field)
        if field in LIST_FIELDS
        else string_value(record, field)
    )
    return f"({_field_ref(record, field)} IS NOT NULL AND {typed_value} IS NULL)"


def _field_ref(record: str, field: str) -> str:
    return f"{record}.`|{field}`"
