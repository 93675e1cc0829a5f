"""Conversions between Python values, SQL expression strings and columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, expr


def quoted(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_literal(values: Iterable[str]) -> str:
    """Return `values` as a SQL `ARRAY<STRING>` literal."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS ARRAY<STRING>)"


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def struct_expr(expressions: Iterable[str]) -> str:
    """Build a struct from the expressions. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(expressions)})"


def case_expr(operand: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that maps the string `operand` to its expression in `cases`, or null if unmatched."""
    branches = " ".join(
        f"WHEN {quoted(value)} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {operand} {branches} END"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the expression `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def collect_sorted_list(value: str, where: str | None = None) -> str:
    """Aggregate a group's non-null values into an ascending array. Use only on groups of bounded size."""
    return f"sort_array(collect_list({value}){f' FILTER (WHERE {where})' if where else ''})"


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which would parse a page or file several times. A generator acts as an optimization barrier.
    """
    return df.withColumn(name, explode_outer(array(value)))
