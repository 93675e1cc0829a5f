"""Tests for crawl job outputs and rerun behaviour."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from reelmill.operators.cleaning import clean_records
from reelmill.plans import crawl, frontier, pages, report, store
from reelmill.plans.catalogue import PublicationError
from reelmill.schema import RECORD_FIELDS
from reelmill.sources.catalogues import read_catalogue
from tests.support import plain_pages
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_files_recursively, write_tables

CLOSED_AT = datetime(2024, 3, 10, 2, 30, 5)


def make_item(item_id, run_id, title="T", genres=("剧情",), source="site_a"):
    return dict(
        item_id=item_id, run_id=run_id, title=title, genres=list(genres), source=source
    )


def test_crawl_rerun_does_not_duplicate_records(spark, awkward_dir, tmp_path):
    crawl.crawl_to_snapshot(spark, awkward_dir, str(tmp_path), default_target=1)
    saved = collect_rows(
        crawl.crawl_to_snapshot(spark, awkward_dir, str(tmp_path)).orderBy("seq")
    )
    snapshots = read_files_recursively(tmp_path / "snapshots")
    statistics = read_files_recursively(tmp_path / "statistics")
    run_ids = {row["run_id"] for row in saved}
    assert len(snapshots) == len(statistics) == len(run_ids) > 1
    for run_id in run_ids:
        records = [
            {f: row[f] for f in RECORD_FIELDS if row[f] is not None}
            for row in saved
            if row["run_id"] == run_id
        ]
        assert (
            json.loads(snapshots[f"run_{run_id}/movies_run_{run_id}.json"]) == records
        )
        counts = json.loads(statistics[f"run_{run_id}/genre_statistics.json"])
        assert Counter(counts) == Counter(
            genre for record in records for genre in set(record.get("genres", []))
        )
        assert list(counts.values()) == sorted(counts.values(), reverse=True)
    assert "甲".encode() in b"".join(snapshots.values())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/set_aside_pages"),
        plain_pages.quarantine_detail_pages(awkward_dir),
    )


def test_reclosing_run_with_late_records_overwrites_only_that_run(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    runs = [dict(run_id=run_id, closed_at=CLOSED_AT) for run_id in (1, 2, 3)]
    initial_dir = write_tables(
        tmp_path / "first",
        crawl_runs=runs,
        raw_movies=[make_item(1, 1), make_item(2, 2), make_item(3, 3, title=" ")],
    )
    rerun_dir = write_tables(
        tmp_path / "again",
        crawl_runs=runs[:1],
        raw_movies=[make_item(1, 1), make_item(4, 1, genres=[], source="")],
    )
    crawl.close_crawl_runs(spark, initial_dir, output_dir)
    crawl.close_crawl_runs(spark, rerun_dir, output_dir)

    counts_df = (
        spark.read.json(f"{output_dir}/closed_runs")
        .groupBy("run_id", "snapshot_name")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, "movies_2_items_20240310_023005.json", 2),
        (2, "movies_1_items_20240310_023005.json", 1),
    ]
    assert (
        crawl.read_closed_run(
            spark, output_dir, 1, "movies_2_items_20240310_023005.json"
        ).count()
        == 2
    )
    reports = read_files_recursively(f"{output_dir}/reports")
    assert sorted(reports) == ["run_1/closing_report.json", "run_2/closing_report.json"]
    closing_report = json.loads(reports["run_1/closing_report.json"])
    assert closing_report["source_records"] == {"site_a": 1, "unknown": 1}
    assert closing_report["top_genre_shares"] == [
        {"genre": "剧情", "occurrences": 1, "percentage": 50.0}
    ]


def test_statistics_include_genres_of_rejected_records_and_may_be_empty(
    spark, tmp_path
):
    raw_movies = [
        make_item(1, 1, "", ["传记"]),
        make_item(2, 1, genres=["剧情", "剧情"]),
        make_item(3, 1, genres=["晚"]),
        make_item(4, 2, genres=[]),
        make_item(5, 3, ""),
    ]
    data_dir = write_tables(tmp_path / "tables", crawl_runs=[], raw_movies=raw_movies)
    crawl.crawl_genre_statistics(spark, data_dir, str(tmp_path), default_target=1)
    assert read_files_recursively(tmp_path / "statistics") == {
        "run_1/genre_statistics.json": '{"剧情":1,"传记":0}'.encode(),
        "run_2/genre_statistics.json": b"{}",
    }


def test_exported_runs_are_valid_snapshots_with_expected_names(
    spark, awkward_dir, tmp_path
):
    exported = crawl.export_closed_runs(spark, awkward_dir, str(tmp_path)).collect()
    closed = crawl.close_crawl_runs(spark, awkward_dir).filter("saved > 0").collect()
    assert {(e.path, e.records) for e in exported} == {
        (f"run_{c.run_id}/{c.snapshot_name}", c.saved) for c in closed
    }
    assert {e.path: e.size_bytes for e in exported} == {
        p: len(body)
        for p, body in read_files_recursively(tmp_path / "snapshots").items()
        if p.endswith(".json")
    }
    validation_df = store.validate_snapshot_files(
        spark, f"{tmp_path}/snapshots", from_folder=True
    )
    assert [row.verdict for row in validation_df.collect()] == ["ok"] * len(closed)


def test_cleaning_partitions_by_accepted_flag_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    cleaned_df = crawl.clean_movie_records(spark, awkward_dir, str(tmp_path))
    assert_same_rows(clean_records(cleaned_df), collect_rows(cleaned_df))
    for accepted in ("true", "false"):
        titles = pq.read_table(tmp_path / "cleaned_movies" / f"accepted={accepted}")[
            "title"
        ].to_pylist()
        assert {title != "未知电影" for title in titles} == {accepted == "true"}


def test_quarantined_pages_keep_their_html(spark, awkward_dir, tmp_path):
    pages.quarantine_detail_pages(spark, awkward_dir, str(tmp_path))
    reasons = {
        row["page_id"]: row["reason"]
        for row in plain_pages.quarantine_detail_pages(awkward_dir)
    }
    detail_pages = plain_pages.read_distinct_pages(awkward_dir, "detail_pages")
    expected = [
        dict(page, reason=reasons[page["page_id"]])
        for page in detail_pages
        if page["page_id"] in reasons
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantined_pages"), expected)


def test_resume_clears_pending_requests_once_fetched(spark, tmp_path):
    feed = dict(
        feed="f",
        source="site_d",
        url_template="http://s.example/{page}",
        first_page=1,
        last_page=1,
        stride=1,
    )
    data_dir = write_tables(
        tmp_path / "tables",
        feeds=[feed],
        crawl_runs=[dict(run_id=1)],
        list_pages=[],
        detail_pages=[],
    )
    assert frontier.resume_stopped_crawl(spark, data_dir, str(tmp_path)).collect() == [
        (1, "list", "http://s.example/1")
    ]
    write_tables(
        data_dir,
        list_pages=[
            dict(
                page_id=1, run_id=1, url="http://s.example/1", http_status=200, html=""
            )
        ],
    )
    frontier.resume_stopped_crawl(spark, data_dir, str(tmp_path))
    assert pq.read_table(tmp_path / "pending_requests").num_rows == 0


def test_resume_overwrites_pending_requests_only_for_input_runs(spark, tmp_path):
    def resume_and_read_pending(name, last_page, *crawl_runs):
        feed = dict(
            feed="f",
            source="site_d",
            url_template="{page}",
            first_page=1,
            last_page=last_page,
            stride=1,
        )
        data_dir = write_tables(
            tmp_path / name,
            feeds=[feed],
            crawl_runs=crawl_runs,
            list_pages=[],
            detail_pages=[],
        )
        frontier.resume_stopped_crawl(spark, data_dir, str(tmp_path))
        return sorted(
            (row["run_id"], row["url"])
            for row in pq.read_table(tmp_path / "pending_requests").to_pylist()
        )

    for name in ("first", "same"):
        assert resume_and_read_pending(name, 1, dict(run_id=1), dict(run_id=2)) == [
            (1, "1"),
            (2, "1"),
        ]
    assert resume_and_read_pending("smaller", 2, dict(run_id=2)) == [
        (1, "1"),
        (2, "1"),
        (2, "2"),
    ]
    assert resume_and_read_pending(
        "closed", 2, dict(run_id=2, closed_at=CLOSED_AT)
    ) == [(1, "1")]


def test_reexported_run_loads_without_duplicates(spark, tmp_path):
    runs = [dict(run_id=run_id, closed_at=CLOSED_AT) for run_id in (1, 2)]
    other = make_item(1, 2, "other")
    first = make_item(2, 1, "first")
    late = make_item(3, 1, "late")
    for i, raw_movies in enumerate(
        [[other, first], [other, first], [first, late], [first]]
    ):
        data_dir = write_tables(
            tmp_path / str(i), crawl_runs=runs, raw_movies=raw_movies
        )
        crawl.export_closed_runs(spark, data_dir, str(tmp_path))
        titles = [
            row.title
            for row in read_catalogue(spark, f"{tmp_path}/snapshots").collect()
        ]
        assert sorted(titles) == sorted(
            {"other", *(record["title"] for record in raw_movies)}
        )


def test_crawl_to_genre_report_end_to_end(spark, awkward_dir, tmp_path):
    output_dir, store_root, target_dir = (
        str(tmp_path / name) for name in ("output", "store", "target")
    )
    crawl.crawl_to_report(spark, awkward_dir, output_dir, store_root, default_target=1)
    closing_report_df = crawl.crawl_to_report(
        spark, awkward_dir, output_dir, store_root
    )
    assert_same_rows(closing_report_df, plain_pages.crawl_to_report(awkward_dir))
    saved_runs = {
        f"run_{row.run_id}": row for row in closing_report_df.collect() if row.saved
    }
    listing_df = store.list_snapshot_store(
        spark, f"{store_root}/movie_data", from_folder=True
    ).select("folder", "file_name")
    assert sorted(listing_df.collect()) == sorted(
        (run, row.snapshot_name) for run, row in saved_runs.items()
    )
    assert read_files_recursively(f"{output_dir}/reports").keys() == {
        f"{run}/closing_report.json" for run in saved_runs
    }

    store.fetch_all_snapshots(
        spark, f"{store_root}/movie_data", target_dir, from_folder=True
    )
    saved_count = sum(row.saved for row in saved_runs.values())
    id_counts_df = read_catalogue(spark, target_dir).selectExpr(
        "count(DISTINCT record_id)", "count(DISTINCT snapshot_id)"
    )
    assert (
        id_counts_df.first() == (saved_count, len(saved_runs)) and len(saved_runs) > 1
    )
    assert (
        report.genre_analysis_report(spark, target_dir)
        .filter("section = 'movies_count'")
        .first()
        .n
        == saved_count
    )


def test_pipeline_raises_when_snapshot_publication_fails(spark, awkward_dir, tmp_path):
    run = next(row for row in plain_pages.crawl_to_report(awkward_dir) if row["saved"])
    (
        tmp_path
        / "movie_data"
        / f"run_{run['run_id']}"
        / run["snapshot_name"]
        / "in the way"
    ).mkdir(parents=True)
    with pytest.raises(PublicationError, match=run["snapshot_name"]):
        crawl.crawl_to_report(spark, awkward_dir, store=str(tmp_path))


def test_recrawl_plan_overwrites_previous_plan(spark, tmp_path):
    crawl_times = {
        "old": "2024-01-01 00:00:00",
        "recent": "2024-03-01 00:00:00",
        "never": None,
    }
    data_dir = write_tables(
        tmp_path,
        movies=[dict(url=url, crawl_time=time) for url, time in crawl_times.items()],
    )
    for as_of, expected in [
        ("2024-03-31", {"never": 1, "old": 1, "recent": 2}),
        ("2024-03-30", {"never": 1, "old": 1}),
    ]:
        frontier.plan_recrawl(spark, data_dir, data_dir, as_of, run_size=2)
        assert {
            row["url"]: row["run_no"]
            for row in pq.read_table(tmp_path / "recrawl_requests").to_pylist()
        } == expected
