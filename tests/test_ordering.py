"""Tests that ranks, running aggregates and joins return the same rows with and without hot keys."""

from collections import Counter
from random import Random

import pytest

from reelmill.operators.grouping import explode_range, get_max_row_per_key
from reelmill.operators.ordering import (
    agg_following,
    agg_preceding,
    top_n_per_group,
    with_global_row_number,
    with_running,
)
from reelmill.operators.skew import HotKeys, join_skewed, with_group_aggregates
from tests.support.compare import assert_same_rows

RANDOM = Random(0)
ROWS = [
    dict(
        id=row_id,
        key=RANDOM.choice(["hot"] * 5 + [None, None, f"k{row_id % 40}"]),
        value=RANDOM.choice([None, 1, 2, 7]),
    )
    for row_id in range(300)
]


@pytest.fixture(params=["plain", "hot"])
def rows(request, spark):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")
    return spark.createDataFrame(ROWS, "id BIGINT, key STRING, value BIGINT")


def sort_rows(rows):
    return sorted(rows, key=lambda row: (-(row["value"] or 0), row["id"]))


def test_running_aggregates_over_preceding_and_following_rows(rows):
    expected = []
    for row in ROWS:
        group = sort_rows(other for other in ROWS if other["key"] == row["key"])
        preceding, following = group[: group.index(row)], group[group.index(row) + 1 :]
        expected.append(
            dict(
                row,
                total=sum(other["value"] or 0 for other in preceding),
                highest=max((other["id"] for other in preceding), default=None),
                lowest=min(
                    (other["value"] for other in following if other["value"]),
                    default=None,
                ),
            )
        )
    aggregates = dict(
        total=agg_preceding("sum", "value"),
        highest=agg_preceding("max", "id"),
        lowest=agg_following("min", "value"),
    )
    assert_same_rows(
        with_running(rows, ["key"], ["value DESC", "id"], **aggregates), expected
    )


def test_global_row_number_spans_all_partitions(rows):
    expected = [
        dict(row, place=row_number) for row_number, row in enumerate(sort_rows(ROWS), 1)
    ]
    assert_same_rows(
        with_global_row_number(rows, ["value DESC", "id"], "place"), expected
    )


def test_skewed_left_join_returns_each_row_once(spark, rows):
    lookup = spark.createDataFrame(
        [("hot", "found"), ("absent", "lost")], "key STRING, note STRING"
    )
    expected = [
        dict(row, note="found" if row["key"] == "hot" else None) for row in ROWS
    ]
    assert_same_rows(join_skewed(rows, lookup, ["key"], ["id"], "left"), expected)


def test_group_aggregates_are_added_to_every_row(rows):
    sizes = Counter(row["key"] for row in ROWS)
    expected = [dict(row, size=sizes[row["key"]]) for row in ROWS if row["key"]]
    assert_same_rows(
        with_group_aggregates(
            rows.filter("key IS NOT NULL"), ["key"], ["id"], size="count(*)"
        ),
        expected,
    )


def test_max_row_per_key_matches_top_1_per_group(rows):
    top_df = top_n_per_group(rows, ["key"], ["value DESC", "id DESC"], 1).drop("place")
    assert sorted(
        get_max_row_per_key(rows, ["key"], ["value", "id"]).collect()
    ) == sorted(top_df.collect())


def test_hot_key_is_detected_and_salted_evenly(spark):
    df = spark.range(600_000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 10) AS key")
    hot_keys = HotKeys.of(df, ["key"])
    (num_salts,) = hot_keys.salts.values()
    assert num_salts >= 8
    max_group_size = (
        hot_keys.scatter(df, ["id"])
        .groupBy(*hot_keys.join_keys)
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_group_size < 1.1 * 200_000 / num_salts
    assert not HotKeys.of(df.filter("key >= 0"), ["key"])


def test_explode_range_handles_multi_block_and_empty_ranges(spark):
    bounds = spark.sql(
        "VALUES (-5, 200000), (3, 2), (2147483647, 2147483647) AS bounds(first, last)"
    )
    summary = explode_range(bounds, "n", "first", "last").selectExpr(
        "count(*)", "count(DISTINCT n)", "min(n)", "max(n)"
    )
    assert tuple(summary.first()) == (200_007, 200_007, -5, 2**31 - 1)
