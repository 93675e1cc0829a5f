"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from reelmill.jobs import JOBS
from reelmill.session import temporary_settings
from reelmill.sources.tables import BATCH_BYTES_SETTING
from reelmill.streaming.catalogue import (
    read_arrived_records,
    stream_genre_cooccurrence,
    stream_snapshot_arrivals,
)
from reelmill.streaming.crawl import stream_link_fetch_match
from tests.support import plain_snapshots
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.expected import assert_matches_reference
from tests.support.tables import write_tables


def inject_failure_before_commit(monkeypatch):
    """Make the next micro-batch fail after writing its output but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(tmp_path / "tables", crawl_runs=tables.pop("crawl_runs"))

    def append_chunk_and_run(chunk_index):
        write_tables(
            data_dir, **{table: rows[chunk_index::3] for table, rows in tables.items()}
        )
        return JOBS[name](spark, data_dir, output_dir)

    append_chunk_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_before_commit(patch)
        append_chunk_and_run(1)
    assert_matches_reference(append_chunk_and_run(2), name, data_dir)


def test_recrawl_retracts_old_genres_and_late_record_is_ignored(spark, tmp_path):
    for record_id, crawl_time, genres in [
        (1, "2", ["a", "b"]),
        (2, "3", ["b"]),
        (3, "1", ["c"]),
    ]:
        write_tables(
            tmp_path,
            movies=[
                dict(record_id=record_id, url="u", crawl_time=crawl_time, genres=genres)
            ],
        )
    with temporary_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert stream_genre_cooccurrence(
            spark, str(tmp_path), str(tmp_path)
        ).collect() == [("b", "b", 1)]
    assert len(list((tmp_path / "genre_pairs").iterdir())) == 3


def test_arrived_records_come_from_latest_valid_snapshot_version(
    spark, awkward_dir, tmp_path
):
    latest_ids = {
        row.file_id
        for row in stream_snapshot_arrivals(spark, awkward_dir, str(tmp_path)).collect()
    }
    expected = [
        record
        for record in plain_snapshots.load_snapshot_records(awkward_dir)
        if record["file_id"] in latest_ids
    ]
    assert_same_rows(
        read_arrived_records(spark, str(tmp_path)).drop("folder", "file_name"), expected
    )
    invalid_ids = {
        file["file_id"]
        for file in plain_snapshots.snapshots(awkward_dir)
        if file["objects"] is None
    }
    assert {
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/invalid_arrivals").collect()
    } == invalid_ids


def test_link_matching_reads_only_week_partitions_near_batch(spark, tmp_path):
    def append_pages_and_match(list_times=(), detail_times=()):
        page = dict(
            run_id=1,
            source="site_b",
            url="x:",
            http_status=200,
            html="<p class=pic><a href=x:film>",
        )
        list_pages = [
            dict(page, page_id=timestamp.month, fetched_at=timestamp)
            for timestamp in list_times
        ]
        detail_pages = [
            dict(page, request_url="x:film", fetched_at=timestamp)
            for timestamp in detail_times
        ]
        data_dir = write_tables(
            tmp_path, list_pages=list_pages, detail_pages=detail_pages
        )
        return dict(
            stream_link_fetch_match(spark, data_dir, data_dir)
            .select("page_id", "fetched_at")
            .collect()
        )

    # The log's weekly partitions start on Thursdays, so 2024-06-06 is a partition boundary.
    january = datetime(2024, 1, 1)
    before_midnight = datetime(2024, 6, 5, 23, 50)
    after_midnight = datetime(2024, 6, 6)
    assert append_pages_and_match(list_times=[january], detail_times=[january]) == {
        1: january
    }
    for parquet_file in (tmp_path / "sightings").rglob("*.parquet"):
        parquet_file.write_text("spoilt for the test, so that reading it would fail")
    assert append_pages_and_match(list_times=[before_midnight]) == {1: january, 6: None}
    assert append_pages_and_match(detail_times=[after_midnight]) == {
        1: january,
        6: after_midnight,
    }
    assert append_pages_and_match(detail_times=[datetime(2024, 6, 3)]) == {
        1: january,
        6: after_midnight,
    }


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_catalogue_upsert", "current_movies"),
        ("stream_genre_cooccurrence", "genre_pairs"),
        ("stream_snapshot_arrivals", "arrived_snapshots"),
    ],
)
def test_upsert_batch_does_not_read_target_table(spark, tmp_path, name, table):
    tables = generate_edge_case_tables(seed=3)
    for _ in range(2):
        for parquet_file in (tmp_path / table).rglob("*.parquet"):
            parquet_file.write_text(
                "spoilt for the test, so that reading it would fail"
            )
        JOBS[name](spark, write_tables(tmp_path / "tables", **tables), str(tmp_path))
    assert len(list((tmp_path / table).iterdir())) == 2


@pytest.mark.parametrize(
    "name", ["stream_source_counts", "stream_fetch_health", "stream_crawl_progress"]
)
def test_streaming_counts_use_native_operators(
    spark, empty_dir, monkeypatch, capsys, name
):
    def explain_and_stop(writer, _):
        writer._df.explain()
        raise InterruptedError

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", explain_and_stop)
    with pytest.raises(InterruptedError):
        JOBS[name](spark, empty_dir)
    plan = capsys.readouterr().out
    assert "StreamingDeduplicate" in plan and "Arrow" not in plan


@pytest.mark.parametrize("name", ["stream_source_counts", "actor_communities"])
def test_job_leaves_session_config_unchanged(spark, empty_dir, name):
    original_conf = spark.conf.getAll
    JOBS[name](spark, empty_dir)
    assert spark.conf.getAll == original_conf
