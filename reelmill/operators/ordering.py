"""Ranks and running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. When there are hot keys, the rows are instead
range-partitioned into evenly sized slices. The window then runs within each slice, and a small broadcast
table supplies the aggregate carried over from the other slices.

A sort order is a list of column names, each optionally followed by ` DESC`. It must order the rows of
a group without ties.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, desc, expr

from reelmill.functions.expressions import named, struct_expr, with_columns
from reelmill.operators.skew import SPLITS_PER_TASK, HotKeys
from reelmill.session import get_shuffle_partitions
from reelmill.sources.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_ID_BITS = 33

_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """A `sum`, `min` or `max` of an expression over the preceding or following rows, excluding the current row."""

    function: str
    value: str
    backwards: bool


def agg_preceding(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over a group's preceding rows. If there are none, sum is 0 and min and max are null."""
    return RunningAggregate(function, value, backwards=False)


def agg_following(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over a group's following rows. If there are none, sum is 0 and min and max are null."""
    return RunningAggregate(function, value, backwards=True)


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    For `n` up to 1000, Spark plans this as a limit that each map task applies before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}) AS place"
    return rows.selectExpr("*", rank_expr).filter(f"place <= {n:d}")


def top_n_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` rows, with their 1-based rank in `place`. Each task emits at most `n` rows."""
    # Row `a` sorts before row `b` if the left key is less than the right key; descending columns swap sides.
    left_key = struct_expr(
        f"{'b' if descending else 'a'}.{column}"
        for column, descending in _parse_sort_order(order)
    )
    right_key = struct_expr(
        f"{'a' if descending else 'b'}.{column}"
        for column, descending in _parse_sort_order(order)
    )
    sorted_expr = f"array_sort(listed, (a, b) -> int({left_key} > {right_key}) - int({left_key} < {right_key}))"
    return (
        rows.orderBy(*_sort_columns(order))
        .limit(n)
        .selectExpr("collect_list(struct(*)) AS listed")
        .selectExpr(f"posexplode({sorted_expr}) AS (position, row)")
        .selectExpr("row.*", "position + 1 AS place")
    )


def with_running(
    rows: DataFrame,
    group: Sequence[str] | HotKeys,
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column per keyword. Pass `group` as `HotKeys` if the hot keys are already known."""
    hot_keys = group if isinstance(group, HotKeys) else HotKeys.of(rows, group)
    group = hot_keys.keys
    if hot_keys:
        return _with_sliced_running_aggregates(rows, group, order, aggregates)
    columns = {
        name: _MERGE_TEMPLATES[agg.function].format(
            _window_expr(agg, group, order), "NULL"
        )
        for name, agg in aggregates.items()
    }
    return with_columns(rows, **columns)


def with_group_row_number(
    rows: DataFrame, group: Sequence[str] | HotKeys, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    counted = with_running(rows, group, order, **{name: agg_preceding("sum", "1")})
    return with_columns(counted, **{name: f"{name} + 1"})


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Add a global 1-based bigint row number, using a distributed sort and per-partition offsets."""
    columns = _sort_columns(order)
    ordered = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    ordered = materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    partition_id = f"CAST(shiftright(_row, {_ROW_ID_BITS}) AS INT)"
    num_partitions = ordered.rdd.getNumPartitions()
    row_counts = (
        dict(ordered.groupBy(expr(partition_id)).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)), initial=1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return with_columns(
        ordered,
        **{name: f"array({offsets_sql})[{partition_id}] + _row % {2**_ROW_ID_BITS}"},
    ).drop("_row")


def _with_sliced_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    num_slices = SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    sliced = rows.repartitionByRange(num_slices, *group, *_sort_columns(order))
    # Range bounds come from a random sample; checkpoint so that both downstream branches see the same slices.
    sliced = materialize(sliced.selectExpr("*", "spark_partition_id() AS _slice"))
    slice_key = [*group, "_slice"]
    totals = sliced.groupBy(*slice_key).agg(
        *named(**{f"_{n}": f"{a.function}({a.value})" for n, a in aggregates.items()})
    )
    carry_exprs = {
        f"_carried_{name}": _window_expr(
            agg._replace(value=f"_{name}"), group, ["_slice"]
        )
        for name, agg in aggregates.items()
    }
    # Only the first and last group of a slice can span other slices, so at most two rows per slice remain.
    carryover = totals.select(
        *named(**{f"_of_{column}": column for column in slice_key}, **carry_exprs)
    )
    carryover = carryover.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in carry_exprs)
    )
    join_condition = expr(
        " AND ".join(f"{column} <=> _of_{column}" for column in slice_key)
    )
    partials = with_columns(
        sliced,
        **{
            name: _window_expr(agg, slice_key, order)
            for name, agg in aggregates.items()
        },
    )
    columns = {
        name: _MERGE_TEMPLATES[agg.function].format(name, f"_carried_{name}")
        for name, agg in aggregates.items()
    }
    joined = partials.join(broadcast(carryover), join_condition, "left")
    return with_columns(joined, **columns).drop("_slice", *carryover.columns)


def _window_expr(
    agg: RunningAggregate, group: Sequence[str], order: Sequence[str]
) -> str:
    order_by = ", ".join(
        f"{column} {'DESC' if descending != agg.backwards else 'ASC'}"
        for column, descending in _parse_sort_order(order)
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"{agg.function}({agg.value}) OVER (PARTITION BY {', '.join(group)} ORDER BY {order_by} {frame})"


def _parse_sort_order(order: Sequence[str]) -> list[tuple[str, bool]]:
    return [(term.removesuffix(" DESC"), term.endswith(" DESC")) for term in order]


def _sort_columns(order: Sequence[str]) -> list[Column]:
    return [
        desc(column) if descending else asc(column)
        for column, descending in _parse_sort_order(order)
    ]
