"""Frequency, combination and co-occurrence counts for the labels in an array column.

Rows are not deduplicated, and labels are compared exactly as stored. Null arrays and null elements
yield no labels. The `labels` parameter names the column and defaults to `genres`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions.expressions import (
    identifier,
    named,
    collect_sorted_list,
    with_columns,
)
from reelmill.functions.fields import source_or_unknown
from reelmill.functions.text import non_null_items
from reelmill.operators.ordering import (
    top_n_per_group,
    top_n_rows,
    with_global_row_number,
)
from reelmill.sources.workspace import materialize

FREQUENCY_ORDER = ("occurrences DESC", "first_record", "first_position")


def combination_expr(labels: str) -> str:
    """Return SQL that sorts a null-free array and joins it with `+`, or yields null for fewer than two labels."""
    return f"IF(size({labels}) >= 2, array_join(sort_array({labels}), '+'), NULL)"


def count_labels(
    records: DataFrame,
    by: Sequence[str] = (),
    order: str = "record_id",
    counted: str = "true",
    labels: str = "genres",
) -> DataFrame:
    """Count `occurrences` and containing `records` per `genre` within `by`, and locate its first occurrence.

    Rows that fail the `counted` predicate still contribute their labels but add nothing to the counts.
    """
    mentions = records.selectExpr(
        *by,
        f"{order} AS record",
        f"{counted} AS counted",
        labels,
        f"posexplode({labels}) AS (position, genre)",
    ).filter("genre IS NOT NULL")
    mentions = with_columns(mentions, leftmost=f"array_position({labels}, genre) - 1")
    return mentions.groupBy(*by, "genre").agg(
        *named(
            occurrences="count_if(counted)",
            records="count_if(counted AND position = leftmost)",
            first_record="min(record)",
            first_position="min_by(leftmost, record)",
        )
    )


def with_percentage(counts: DataFrame, records: DataFrame) -> DataFrame:
    """Add occurrences as a `percentage` of all records, including those without labels."""
    total = records.selectExpr("count(*)").scalar()
    return with_columns(
        counts.withColumn("percentage", total),
        percentage="100 * occurrences / percentage",
    )


def compute_label_distribution(records: DataFrame, labels: str = "genres") -> DataFrame:
    """Return each label's counts, `percentage` and frequency rank (`place`). Ties are broken by first occurrence."""
    ranked = with_global_row_number(
        with_percentage(count_labels(records, labels=labels), records),
        FREQUENCY_ORDER,
        "place",
    )
    return ranked.select("genre", "occurrences", "records", "percentage", "place")


def count_records_by_source(records: DataFrame) -> DataFrame:
    """Count the `records` per source."""
    return records.groupBy(*named(source=source_or_unknown())).agg(
        *named(records="count(*)")
    )


def get_top_labels_by_source(
    records: DataFrame, top_n: int, labels: str = "genres"
) -> DataFrame:
    """Return each source's `top_n` most frequent labels. A source with no labels gets one row with `place` 0."""
    counts = count_labels(
        with_columns(records, source=source_or_unknown()), by=["source"], labels=labels
    )
    top_labels = top_n_per_group(
        counts.drop("records"), ["source"], FREQUENCY_ORDER, top_n
    )
    all_sources = (
        count_records_by_source(records)
        .join(top_labels, "source", "left")
        .fillna(0, ["place", "occurrences"])
    )
    return all_sources.selectExpr(
        "source",
        "place",
        "genre",
        "occurrences",
        "records AS source_records",
        "100 * occurrences / records AS percentage",
    )


def count_label_combinations(records: DataFrame, labels: str = "genres") -> DataFrame:
    """Return `records` and `first_record_id` per `combination` of two or more labels, keeping repeated labels."""
    combinations = records.selectExpr("record_id", f"array_compact({labels}) AS labels")
    counts = combinations.groupBy(*named(combination=combination_expr("labels"))).agg(
        *named(records="count_if(size(labels) >= 2)", first_record_id="min(record_id)")
    )
    return counts.filter("records > 0")


def get_top_combinations(
    records: DataFrame, top_n: int, labels: str = "genres"
) -> DataFrame:
    """Return the `top_n` most frequent combinations with their rank (`place`). Ties are broken by first occurrence."""
    top = top_n_rows(
        count_label_combinations(records, labels),
        ["records DESC", "first_record_id"],
        top_n,
    )
    return top.select("place", "combination", "records")


def count_label_pairs(records: DataFrame, labels: str = "genres") -> DataFrame:
    """Count co-occurrences `n` of `genre_a` and `genre_b` at distinct positions in a record, in both directions.

    Every label has a self-pair, where `n` is 0 unless a record repeats the label. Identical arrays are
    pre-aggregated, and a repeated label is paired once and weighted by its multiplicity.
    """
    array_counts = records.groupBy(*named(labels=f"sort_array({labels})")).agg(
        *named(copies="count(*)")
    )
    count_fn = "label -> struct(label, size(labels) - size(array_remove(labels, label)) AS times)"
    return (
        array_counts.selectExpr(
            "copies",
            f"transform(array_distinct({non_null_items('labels')}), {count_fn}) AS tallies",
        )
        .selectExpr("*", "inline_outer(tallies) AS (genre_a, times_a)")
        .selectExpr("*", "inline_outer(tallies) AS (genre_b, times_b)")
        .filter("genre_b IS NOT NULL")
        .groupBy("genre_a", "genre_b")
        .agg(*named(n="sum(copies * times_a * (times_b - int(genre_a = genre_b)))"))
    )


def build_cooccurrence_matrix(records: DataFrame, labels: str = "genres") -> DataFrame:
    """Build a square matrix with a row per `genre`: its index (`place`) in code-point order and dense `counts`."""
    pairs = materialize(count_label_pairs(records, labels))
    index = with_global_row_number(
        pairs.filter("genre_a = genre_b").selectExpr("genre_a AS genre"),
        ["genre"],
        "place",
    )
    index = with_columns(index, place="int(place)")
    sparse_rows = (
        pairs.join(index.withColumnRenamed("genre", "genre_b"), "genre_b")
        .groupBy(*named(genre="genre_a"))
        .agg(
            *named(
                own="max(IF(genre_a = genre_b, place, NULL))",
                cells=collect_sorted_list("struct(place, n)"),
            )
        )
        .withColumn("width", index.selectExpr("max(place)").scalar())
    )
    # Densify each row by zero-filling the gap between each cell and the previous one.
    gap = "cell.place - 1 - coalesce(get(cells, i - 1).place, 0)"
    pad_fn = f"(cell, i) -> array_append(array_repeat(0L, {gap}), cell.n)"
    counts_expr = f"concat(flatten(transform(cells, {pad_fn})), array_repeat(0L, width - element_at(cells, -1).place))"
    return sparse_rows.selectExpr("genre", "own AS place", f"{counts_expr} AS counts")


def build_wide_cooccurrence_matrix(
    records: DataFrame, labels: str = "genres"
) -> DataFrame:
    """Pivot the matrix to one column per label, named `{place}_{label}` with non-word characters replaced by `_`."""
    matrix = materialize(build_cooccurrence_matrix(records, labels))
    header = matrix.select("place", "genre").orderBy("place").collect()
    column_exprs = {
        re.sub(r"\W", "_", f"{index}_{genre}"): f"counts[{index - 1}]"
        for index, genre in header
    }
    return matrix.selectExpr(
        "genre",
        *(f"{expr} AS {identifier(name)}" for name, expr in column_exprs.items()),
    )
