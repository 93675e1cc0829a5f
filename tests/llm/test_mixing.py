"""Tests comparing mix targets with exact arithmetic, and sampling rates with their expected probabilities."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from reelmill.llm.mixing import (
    document_sizes,
    mix_documents,
    plan_mix,
    with_copy_counts,
)
from reelmill.llm.queries import source_mix
from reelmill.operators.skew import BROADCAST_BYTES_SETTING
from reelmill.session import temporary_settings
from tests.llm.corpus import documents, write_table
from tests.support.tables import read_table_rows


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def assert_mix(spark, data_dir, tolerance):
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in read_table_rows(data_dir, "documents")
    }
    rows = sorted(source_mix(spark, data_dir).collect())
    sizes = Counter()
    sampled_sizes = Counter()
    assert [(row.doc_id, row.size) for row in rows] == sorted(word_counts.items())
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = exact_targets(sizes)
    for row in rows:
        rate = Fraction(targets[row.source]) / (sizes[row.source] or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source], rel=1e-12),
        )
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
    assert all(
        abs(sampled_sizes[source] - target) <= tolerance * target
        for source, target in targets.items()
    )
    return rows


def test_sample_mix_is_within_tolerance_of_targets(spark, sample_dir):
    assert_mix(spark, sample_dir, tolerance=0.1)


def test_upsampling_caps_cascade_and_shuffle_join_matches_broadcast(
    spark, tmp_path, request
):
    counts = {"B": 3000, "a": 20, "": 200, None: 500, "😀": 1, "￿": 90, "é": 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        dict(doc_id=i, source=s, text="a b\x0b" * (i % 7 + 1))
        for i, s in enumerate(sources)
    ]
    rows += [dict(doc_id=-1, source="wordless"), dict(doc_id=-2, source="B", text=" ")]
    data_dir = write_table(tmp_path, "documents", documents(spark, rows))
    broadcast_rows = assert_mix(spark, data_dir, tolerance=0.03)
    request.getfixturevalue("hot_keys")
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert sorted(source_mix(spark, data_dir).collect()) == broadcast_rows


def test_extra_copy_probability_matches_fractional_rate_with_single_seed(spark):
    docs_df = documents(
        spark, [dict(doc_id=i, text="w", source="ab"[i % 2]) for i in range(8000)]
    )
    sizes_df = document_sizes(docs_df)
    plan = plan_mix(sizes_df, {"a": 13, "b": 7}, seeds=1)
    histogram = Counter(
        with_copy_counts(sizes_df, plan).select("source", "copies").collect()
    )
    assert histogram.keys() == {("a", 1), ("a", 2), ("b", 0), ("b", 1)}
    assert [histogram["a", 2] / 4000, histogram["b", 1] / 4000] == pytest.approx(
        [0.3, 0.7], abs=0.025
    )
    assert mix_documents(docs_df, plan).count() == sum(
        copies * count for (_, copies), count in histogram.items()
    )


def test_upsampling_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (None, "x"),
        (1, None),
        (1, None),
        (2, "long " * 200_000),
        (3, "unweighted " * 900_000, "en", "other"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_documents(docs_df, plan_mix(document_sizes(docs_df), {None: 1}))
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        3 * docs_df.filter("source IS NULL").collect()
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs_df = documents(spark, [])
    sizes_df = document_sizes(docs_df)
    assert mix_documents(docs_df, plan_mix(sizes_df, [5, 2, 1])).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(sizes_df, [1, -1])
