"""Tests for language identification on held-out texts. The small corpora use synthetic languages."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.language import (
    NgramCounter,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from reelmill.llm.queries import document_languages
from tests.llm.corpus import documents, generate_text, write_table
from tests.support.tables import read_table_rows

LATIN_TO_CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз"
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (i, generate_text(rng, language, 150), language)
        for i in range(90)
        for language in ("aa", "bb")
    ]
    rows += [
        (i, generate_text(rng, "aa", 150).translate(LATIN_TO_CYRILLIC), "aa")
        for i in range(12)
    ]
    rows += [
        (None, None, "cc"),
        (1, "123", "cc"),
        (2, generate_text(rng, "cc", 50), None),
        *[rows[0]] * 200,
    ]
    return fit_language_model(documents(spark, rows))


def test_predicts_held_out_texts_without_label_leakage(spark, sample_dir, tmp_path):
    input_rows = read_table_rows(sample_dir, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in input_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    predictions = sorted(document_languages(spark, sample_dir).collect())
    assert [row[:2] for row in predictions] == sorted(
        (row["doc_id"], row["doc_id"] in held_out) for row in input_rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.03 and all(
        0 <= row.score <= 1 for row in predictions
    )

    relabelled_rows = [
        dict(row, lang="other") if row["doc_id"] in held_out else row
        for row in input_rows
    ]
    data_dir = write_table(
        tmp_path, "documents", documents(spark, relabelled_rows[::-1])
    )
    assert sorted(document_languages(spark, data_dir).collect()) == predictions


def test_identifies_secondary_script_and_short_texts(spark, model):
    rng = Random(1)
    rows = [(0, generate_text(rng, "aa", 200).translate(LATIN_TO_CYRILLIC))]
    rows += [
        (doc_id, generate_text(rng, "bb", 1 + doc_id % 4)) for doc_id in range(1, 100)
    ]
    cyrillic_row, *short_rows = sorted(
        identify_languages(documents(spark, rows), model).collect()
    )
    assert (cyrillic_row.lang_pred, cyrillic_row.rejected) == (
        "aa",
        False,
    ) and cyrillic_row.score > 0.8
    assert {(row.lang_pred, row.rejected) for row in short_rows} == {("bb", False)}


def test_rejects_unknown_languages_but_predicts_nearest_language(spark, model):
    rows = [
        (1, generate_text(Random(0), "cc", 200)),
        (2, "完全不同的文字" * 9),
        (3, "ελληνικά γράμματα"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert set(model.centroids["lang"].to_pylist()) == {"aa", "bb"}
    assert all(row.rejected and row.lang_pred in ("aa", "bb") for row in predictions)


def test_handles_edge_case_rows(spark, model):
    known_rows = [
        (None, "kari"),
        (7, "SCHUNG verein"),
        (7, "SCHUNG verein"),
        (8, generate_text(Random(0), "bb", 200_000)),
    ]
    docs_df = documents(spark, [(1, None), (2, ""), (3, "12 + 3 = 😀 ́"), *known_rows])
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "bb",
    ]
    assert [row[2:] for row in predictions[1:4]] == [(0.0, True)] * 3
    assert (
        filter_known_languages(docs_df, model).orderBy("doc_id").collect()
        == documents(spark, known_rows).collect()
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_model_rejects_only_texts_without_letters(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "word"), (2, "1")]),
        fit_language_model(documents(spark, [])),
    )
    assert sorted(predictions_df.collect()) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]


def test_ngrams_ignore_case_punctuation_and_neighbouring_texts():
    counter = NgramCounter()
    single = counter.counts(pa.array(["ab ab"]))
    batched = counter.counts(pa.array(["xyz", "", "(AB), 1 ab!"]))
    assert batched.lengths.tolist() == [3 + 4 + 3 + 2, 0, len(single.features)]
    assert batched.features[12:].tolist() == single.features.tolist()
    assert batched.values[12:].tolist() == single.values.tolist()
