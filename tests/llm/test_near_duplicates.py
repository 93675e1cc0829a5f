"""Tests comparing the chosen-path similarity join with exactly computed near-duplicate groups."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmill.jobs import load_reference_sql
from reelmill.llm import near_duplicates
from reelmill.llm.chosen_paths import (
    SUBTREES,
    PathSearch,
    signature_matrix,
    signature_of,
)
from reelmill.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from reelmill.llm.queries import near_duplicate_documents
from reelmill.operators.skew import BROADCAST_BYTES_SETTING
from reelmill.session import temporary_settings
from tests.llm.corpus import documents, numbered, write_table
from tests.support.compare import assert_same_rows
from tests.support.tables import run_duckdb_query


def exact_groups(data_dir):
    return run_duckdb_query(data_dir, load_reference_sql(near_duplicate_documents))[1]


def apply_random_edits(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_documents(spark, sample_dir), exact_groups(sample_dir)
    )


def test_large_clusters_chains_and_threshold_pairs_match_reference_sql(
    spark, tmp_path, hot_keys
):
    rng = Random(0)
    texts = [
        apply_random_edits(rng, numbered("crowd", 100), rng.choice([0, 1, 1, 2, 3, 3]))
        for _ in range(300)
    ]
    texts += [
        numbered("passage", 40) + numbered(f"own{i}-", rng.randint(3, 40))
        for i in range(300)
    ]
    texts += [numbered("chain", 103, start=10 * step) for step in range(20)]
    # Each pair shares 80 or 79 of 100 shingles: at or just below the similarity threshold.
    texts += [
        numbered(f"pair{i}-", size) for i in range(40) for size in (103, 83 - i % 2)
    ]
    rng.shuffle(texts)
    docs_df = documents(
        spark, [(i - 50, " ".join(words)) for i, words in enumerate(texts)]
    )
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        groups_df = find_near_duplicate_groups(
            docs_df, PathSearch(shingle_words=4), leaf_size=20
        )
    assert_same_rows(
        groups_df, exact_groups(write_table(tmp_path, "documents", docs_df))
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Spy on `_confirmed` and return a list that records the number of texts in each verified tile."""
    original_confirmed = near_duplicates._confirmed
    sizes = []

    def record_tile_sizes(candidates_df, *args):
        sizes.extend(
            size for _, size in candidates_df.groupBy("tile").count().collect()
        )
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_tile_sizes)
    return sizes


def test_avoids_all_pairs_comparison_for_templated_pages(spark, tmp_path, tile_sizes):
    # With 100 shared shingles, a pair can have at most 25 unshared shingles and still match.
    unique_word_counts = [2] + [23] * 10 + [24] * 1000
    texts = [
        numbered("template", 103) + numbered(f"own{i}-", count)
        for i, count in enumerate(unique_word_counts)
    ]
    texts += [words + ["more"] for words in texts[-10:]]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    groups_df = find_near_duplicate_groups(
        docs_df, PathSearch(shingle_words=4), leaf_size=10
    )
    assert_same_rows(
        groups_df, exact_groups(write_table(tmp_path, "documents", docs_df))
    )
    assert groups_df.filter("NOT kept").count() == 20
    assert sum(tile_sizes) < 5 * len(texts)


def test_verifies_large_cluster_of_long_texts_in_small_tiles(spark, tile_sizes):
    rng = Random(0)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, numbered("w", 30_000), 20)))
        for doc_id in range(64)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows), leaf_size=64)
    assert [row.component_id for row in groups_df.collect()] == [0] * len(rows)
    assert max(tile_sizes) <= len(rows) / 3


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two WORDS"),
    (5, " two\x0bwords\n"),
    (6, "two words"),
    (7, "É"),
    (8, "é"),
    (9, "twice the same row"),
    (9, "twice the same row"),
    (None, "two words"),
    (11, " ".join(numbered("w", 200_000))),
    (10, " ".join(numbered("w", 190_000))),
]


def test_handles_edge_case_rows(spark):
    groups = (
        find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS))
        .orderBy("doc_id")
        .collect()
    )
    assert groups == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8, 9, 9)),
        (10, 189_996, 10, True),
        (11, 199_996, 10, False),
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:-2])
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        deduped_df.orderBy("doc_id").collect()
        == docs_df.filter("NOT doc_id <=> 5").distinct().orderBy("doc_id").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9), (0.8, 0.999), (0.5, 0.95)]
)
def test_trees_meet_recall_at_threshold_and_separate_disjoint_sets(threshold, recall):
    search = PathSearch(1, threshold, recall)
    rng = np.random.default_rng(0)
    collisions = []
    for root in range(400):
        elements = rng.integers(0, 2**63, 400, np.uint64)
        sets = [elements[:200], elements[: int(200 * threshold)], elements[200:]]
        signatures = signature_matrix(pa.array(map(signature_of, sets)))
        nodes, rows = search.descend(
            np.full(3, root, np.uint64), signatures, search.trees
        )
        nodes, parents = search.descend(nodes, signatures[rows], SUBTREES)
        base_nodes, similar_nodes, dissimilar_nodes = (
            set(nodes[rows[parents] == row]) for row in range(3)
        )
        assert not base_nodes & dissimilar_nodes
        collisions.append(bool(base_nodes & similar_nodes))
    assert np.mean(collisions) >= recall - 2 * np.sqrt(
        recall * (1 - recall) / len(collisions)
    )
