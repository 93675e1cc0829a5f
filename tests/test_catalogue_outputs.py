"""Tests for the tables and files used to store and publish the catalogue."""

import json
from collections import defaultdict

import pytest

from reelmill.plans import catalogue, search
from reelmill.schema import RECORD_FIELDS
from reelmill.sources.catalogues import read_catalogue
from tests.support.compare import assert_same_rows
from tests.support.expected import assert_matches_reference
from tests.support.plain_catalogue import source_of
from tests.support.tables import read_files_recursively, read_table_rows, write_tables


def drop_null_fields(row):
    return {name: value for name, value in row.items() if value is not None}


def test_catalogue_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    catalogue.catalogue_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_reference(
        catalogue.catalogue_upsert(spark, awkward_dir, str(tmp_path)),
        "catalogue_upsert",
        awkward_dir,
    )
    assert spark.read.parquet(f"{tmp_path}/catalogue/version=2").isEmpty()
    rejected_df = spark.read.parquet(f"{tmp_path}/set_aside_records")
    assert {row.reason for row in rejected_df.collect()} == {"untitled", "no_url"}


def test_exported_snapshots_are_plain_json_arrays(spark, awkward_dir, tmp_path):
    catalogue.snapshot_round_trip(spark, awkward_dir, str(tmp_path))
    expected = defaultdict(list)
    for movie in sorted(
        read_table_rows(awkward_dir, "movies"), key=lambda movie: movie["record_id"]
    ):
        expected[
            f"snapshots/export_000001/movies_snapshot_{movie['snapshot_id']}.json"
        ].append(drop_null_fields({f: movie[f] for f in RECORD_FIELDS}))
    assert {
        path: json.loads(content)
        for path, content in read_files_recursively(tmp_path).items()
    } == expected
    assert all(
        "😀".encode() in content
        for content in read_files_recursively(tmp_path).values()
    )


def test_export_excludes_stale_data_from_previous_exports(spark, tmp_path):
    movies = [dict(record_id=i, snapshot_id=i % 2, title=str(i)) for i in range(3)]
    for export_id, count in enumerate([2, 2, 3, 1, 0], 1):
        data_dir = write_tables(tmp_path / str(export_id), movies=movies[:count])
        assert_matches_reference(
            catalogue.snapshot_round_trip(spark, data_dir, str(tmp_path)),
            "snapshot_round_trip",
            data_dir,
        )
        assert len(
            read_files_recursively(tmp_path / "snapshots" / f"export_{export_id:06d}")
        ) == min(count, 2)


def test_publish_catalogue_is_lossless_and_idempotent(spark, data_dir, tmp_path):
    catalogue.publish_catalogue(spark, data_dir, str(tmp_path))
    metrics_df = catalogue.publish_catalogue(spark, data_dir, str(tmp_path))
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_bytes().splitlines(keepends=True)
    ]
    movies = read_table_rows(data_dir, "movies")
    assert len(lines) == len(movies)
    assert {r["record_id"]: r for r in map(json.loads, lines)} == {
        m["record_id"]: drop_null_fields(m) for m in movies
    }

    expected = []
    for source in set(map(source_of, movies)):
        source_movies = [movie for movie in movies if source_of(movie) == source]
        expected.append(
            dict(
                source=source,
                records=len(source_movies),
                urls=len({movie["url"] for movie in source_movies} - {None}),
                genre_items=sum(len(movie["genres"] or []) for movie in source_movies),
                null_ratings=sum(movie["rating"] is None for movie in source_movies),
                empty_ratings=sum(movie["rating"] == "" for movie in source_movies),
                summary_chars=sum(
                    len(movie["summary"] or "") for movie in source_movies
                ),
                size_bytes=sum(
                    len(line)
                    for line in lines
                    if json.loads(line).get("source", "unknown") == source
                ),
            )
        )
    assert_same_rows(metrics_df, expected)


def test_verify_publication_raises_on_count_mismatch(spark, awkward_dir, tmp_path):
    catalogue.publish_catalogue(spark, awkward_dir, str(tmp_path))
    with pytest.raises(catalogue.PublicationError):
        catalogue.verify_publication(
            read_catalogue(spark, awkward_dir).offset(1), f"{tmp_path}/published_movies"
        )


@pytest.mark.parametrize("genre", ["", "Drama"])
def test_read_genre_page_scans_only_one_partition(spark, awkward_dir, tmp_path, genre):
    index_df = search.genre_search_index(spark, awkward_dir, str(tmp_path))
    expected = sorted(row for row in index_df.collect() if row.genre == genre)[5:10]
    (genre_file,) = (
        index_df.filter(index_df.genre == genre)
        .selectExpr("input_file_name()")
        .distinct()
        .first()
    )
    for path in tmp_path.rglob("*.parquet"):
        if not genre_file.endswith(str(path)):
            path.write_text("spoilt for the test, so that reading it would fail")
    assert (
        search.read_genre_page(
            spark, str(tmp_path), genre, page=2, page_size=5
        ).collect()
        == expected
    )
