"""Tests for label aggregations, using six records so the results can be verified by hand."""

import json

import pytest
from pyspark.errors import PySparkException

from reelmill.operators import catalogue, labels
from reelmill.plans.genres import genre_matrix_wide
from reelmill.plans.report import genre_analysis_report
from reelmill.plans.search import find_movies_by_genre
from reelmill.sources.catalogues import read_catalogue

RECORDS = [
    dict(title="T1", genres=["剧情", "喜剧"], rating="8.5"),
    dict(title="T2", genres=["喜剧", "剧情"], rating="9.0"),
    dict(title="T3", genres=["剧情", "剧情", "科幻"], rating=""),
    dict(title="T4", genres=[], rating="7.0"),
    dict(title="T5"),
    dict(title="T6", genres=["科幻"], rating=8.5),
]


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    path = tmp_path_factory.mktemp("snapshot") / "movies_6_items.json"
    path.write_text(json.dumps(RECORDS, indent=2), "utf-8")
    return str(path)


@pytest.fixture(scope="module")
def movies(spark, snapshot):
    return read_catalogue(spark, snapshot)


def test_duplicate_labels_count_as_occurrences_but_not_records(movies):
    distribution = labels.compute_label_distribution(
        movies.withColumnRenamed("genres", "tags"), labels="tags"
    )
    assert sorted(distribution.collect()) == [
        ("剧情", 4, 3, 400 / 6, 1),
        ("喜剧", 2, 2, 200 / 6, 2),
        ("科幻", 2, 2, 200 / 6, 3),
    ]


def test_combinations_ignore_order_and_keep_duplicates(movies):
    assert sorted(labels.count_label_combinations(movies).collect()) == [
        ("剧情+剧情+科幻", 1, 3),
        ("剧情+喜剧", 2, 1),
    ]


def test_duplicate_label_adds_two_to_matrix_diagonal(spark, snapshot):
    matrix = genre_matrix_wide(spark, snapshot)
    assert matrix.columns == ["genre", "1_剧情", "2_喜剧", "3_科幻"]
    assert sorted(matrix.collect()) == [
        ("剧情", 2, 2, 2),
        ("喜剧", 2, 0, 0),
        ("科幻", 2, 0, 0),
    ]


def test_wide_matrix_has_one_column_per_label_at_high_cardinality(spark):
    matrix = labels.build_wide_cooccurrence_matrix(
        spark.range(2100).selectExpr("array(string(id)) AS genres")
    )
    assert len(matrix.columns) == 1 + 2100


def test_rating_summary_skips_empty_and_missing_ratings(movies):
    assert catalogue.rating_summary(movies).collect() == [(6, 4, 0, 8.25, 9.0, 7.0)]


def test_missing_rating_ranks_last_or_raises_in_strict_mode(spark, snapshot):
    assert dict(
        find_movies_by_genre(spark, snapshot).select("place", "title").collect()
    ) == {1: "T6", 2: "T3"}
    assert find_movies_by_genre(spark, snapshot, "喜剧", strict=True).count() == 2
    with pytest.raises(PySparkException, match="Not a numeric rating"):
        find_movies_by_genre(spark, snapshot, strict=True)


def test_read_catalogue_supports_json_lines(spark, movies, tmp_path):
    path = str(tmp_path / "movies.jsonl")
    movies.write.json(path)
    assert sorted(read_catalogue(spark, path).collect()) == sorted(movies.collect())


def test_report_is_written_as_single_utf8_json_document(spark, snapshot, tmp_path):
    path = tmp_path / "new" / "report.json"
    report_df = genre_analysis_report(
        spark, snapshot, genre="喜剧", report_path=str(path)
    )
    assert [
        row.name
        for row in report_df.filter("section = 'top_movies'").orderBy("place").collect()
    ] == ["T2", "T1"]
    assert path.read_text("utf-8") == (
        '{"movies_count":6,"genres_found":["剧情","喜剧","科幻"],"genre_stats":{"剧情":4,"喜剧":2,"科幻":2},'
        '"genre_combinations":{"剧情+喜剧":2,"剧情+剧情+科幻":1}}'
    )


def test_missing_catalogue_raises_without_writing_report(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        genre_analysis_report(
            spark, str(tmp_path / "absent"), report_path=str(tmp_path / "report.json")
        )
    assert not list(tmp_path.iterdir())


def test_read_catalogue_rejects_statistics_file(spark, tmp_path):
    (tmp_path / "genre_statistics.json").write_text("{}")
    with pytest.raises(ValueError, match="Not a JSON array"):
        read_catalogue(spark, str(tmp_path / "genre_statistics.json"))
