"""Helpers for comparing DataFrame results, ignoring row order."""

import math
from itertools import zip_longest


def collect_rows(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows in any order, comparing floats with a tolerance."""
    actual = collect_rows(df)
    for actual_row, expected_row in zip_longest(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
        fillvalue={},
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[column], expected_row[column])
            for column in expected_row
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)} expected\ngot    {actual_row}\nwanted {expected_row}"
            )


def _non_float_sort_key(row: dict) -> str:
    return repr(
        [value for _, value in sorted(row.items()) if not isinstance(value, float)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
