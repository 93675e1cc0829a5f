"""Tests for the document quality rule ensemble, including evaluation on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.quality import (
    STATISTICS,
    fit_quality_rules,
    score_quality,
    text_statistics,
)
from reelmill.llm.queries import document_quality
from reelmill.llm.rules import fit_rules, fit_lasso_logistic
from tests.llm.corpus import documents, make_df, get_executed_plan, write_table
from tests.support.tables import read_table_rows


def make_labels_df(spark, rows):
    return make_df(
        spark, {"doc_id": "int64", "quality": "int32"}, rows, ["text", "score"]
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result_df = document_quality(spark, sample_dir)
    rows = sorted(result_df.collect())
    assert [row.doc_id for row in rows] == sorted(
        row["doc_id"] for row in read_table_rows(sample_dir, "documents")
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
    assert "Python" not in get_executed_plan(result_df)

    write_table(
        tmp_path,
        "labels",
        make_labels_df(
            spark, [(i, label ^ is_held_out(i)) for i, label in true_labels.items()]
        ),
    )
    text_only_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert (
        sorted(
            document_quality(
                spark, write_table(tmp_path, "documents", text_only_df)
            ).collect()
        )
        == rows
    )


def test_recovers_known_conjunction_and_compiles_to_spark_expression(spark):
    rng = np.random.default_rng(0)
    train, test = (
        {name: rng.random(1500) for name in ("a", "b", "no ise")} for _ in range(2)
    )
    model = fit_rules(
        train,
        ((train["a"] > 0.6) & (train["b"] <= 0.3)).astype(int),
        trees=30,
        depth=3,
        penalty=2e-3,
    )
    assert len(model.weights) <= 10
    top_rule = max(model.weights, key=model.weights.get)
    assert {
        (name, above, round(threshold, 1)) for name, above, threshold in top_rule
    } >= {("a", True, 0.6), ("b", False, 0.3)}
    scores = (
        spark.createDataFrame(pa.table(test))
        .select("a", "b", model.probability())
        .collect()
    )
    assert (
        np.mean([(score >= 0.5) == (a > 0.6 and b <= 0.3) for a, b, score in scores])
        > 0.98
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, labels, 0.02)
    errors = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = errors @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [errors.mean(), *gradient[:2]] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_text_statistics_match_hand_computed_values(spark):
    row = text_statistics(documents(spark, [(1, "Ab, é 12!\nAb, é 12!\n\n#")])).first()
    expected = dict(
        n_words=7,
        word_length=22 / 7,
        line_words=7 / 3,
        repeated_word_share=3 / 7,
        capital_share=2 / 22,
    )
    expected |= dict(
        repeated_line_share=1 / 3,
        digit_share=4 / 22,
        symbols_per_word=3 / 7,
        commas_per_word=2 / 7,
    )
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_case_rows(spark):
    texts = [None, "", " \n", "😀", "Plain words here.", "$$$ " * 300_000]
    rows = [*enumerate(texts), (4, texts[4]), (None, "x")]
    labels_df = make_labels_df(
        spark, [(0, 0), (1, None), (4, 1), (4, 1), (5, 0), (None, 1), (99, 1), (2, 7)]
    )
    documents_df = documents(spark, rows)
    assert text_statistics(documents_df).dropna(subset=list(STATISTICS)).count() == len(
        rows
    )
    scores = score_quality(
        documents_df, fit_quality_rules(documents_df, labels_df)
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_smoothed_prior(spark, known, score):
    documents_df = documents(spark, [(1, "a")])
    model = fit_quality_rules(documents_df, make_labels_df(spark, known))
    assert score_quality(documents_df, model).first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), model).isEmpty()
