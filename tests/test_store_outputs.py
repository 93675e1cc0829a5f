"""Tests for the snapshot jobs against files on disk. The malformed files are synthetic."""

import json
import os
from hashlib import sha256

import pytest

from reelmill.plans import store
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.paths import StoreUnreachableError
from reelmill.sources.snapshots import SnapshotFolder
from tests.support.tables import read_files_recursively

# Ordered by modification time, oldest first.
FILES = {
    "east/movies_2_items_a.json": (
        '[\r\n {"title": "甲", "genres": ["b", "a"], "rating": 8},\r\n {"genres": ["a"]}]'.encode()
    ),
    "east/movies_1_items_b 副本.json": b'[{"title": "B", "rating": "7.5"}]',
    "east/genre_statistics.json": b"{}",
    "west/movies_0_items_a.json": b"[]",
    "west/movies_1_items_c.json": b"\xff\xfe",
    "west/movies_1_items_d.json": b"",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("crawled")
    for mtime, (name, content) in enumerate(FILES.items()):
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (mtime, mtime))
    return str(root)


def select_files(*names):
    return {name: FILES[name] for name in names}


def test_listing_includes_empty_files(spark, folder):
    listing_df = store.list_snapshot_store(spark, folder, from_folder=True)
    assert sorted(
        listing_df.selectExpr(
            "folder", "entry", "size_bytes", "second(modified_at)", "newest"
        ).collect()
    ) == [
        ("east", 1, 33, 1, True),
        ("east", 2, len(FILES["east/movies_2_items_a.json"]), 0, False),
        ("west", 1, 2, 3, False),
        ("west", 2, 2, 4, False),
        ("west", 3, 0, 5, True),
    ]


def test_top_level_files_use_root_folder_name(spark, folder):
    listing_df = store.list_snapshot_store(spark, f"{folder}/east/", from_folder=True)
    assert {row.folder for row in listing_df.collect()} == {"east"}


def test_publish_overwrites_existing_copy_and_never_falls_back_to_older_snapshot(
    spark, folder, tmp_path
):
    published_path = tmp_path / "movie_data" / "east" / "movies_1_items_b 副本.json"
    published_path.parent.mkdir(parents=True)
    published_path.write_text("an earlier and much longer copy of the same snapshot")
    result_df = store.publish_latest_snapshot(
        spark, folder, str(tmp_path), from_folder=True
    )
    assert sorted(
        result_df.select("folder", "published", "records", "size_bytes").collect()
    ) == [
        ("east", True, 1, 33),
        ("west", False, None, None),
    ]
    assert read_files_recursively(tmp_path / "movie_data") == select_files(
        "east/movies_1_items_b 副本.json"
    )


@pytest.mark.parametrize(
    "root", ["nowhere://host/store", "{folder}/east/genre_statistics.json/store"]
)
def test_publish_raises_when_store_is_unreachable(spark, folder, root):
    with pytest.raises(StoreUnreachableError):
        store.publish_latest_snapshot(
            spark, folder, root.format(folder=folder), from_folder=True
        )


def test_fetch_completes_partially_written_target(spark, folder, tmp_path):
    (tmp_path / "west").mkdir()
    (tmp_path / "west" / "movies_0_items_a.json").write_text("[")
    totals_df = store.fetch_all_snapshots(
        spark, folder, str(tmp_path), from_folder=True
    )
    east_bytes = sum(
        len(content) for name, content in FILES.items() if name.startswith("east/")
    )
    assert sorted(totals_df.collect()) == [
        ("east", 3, 3, 0, east_bytes, []),
        ("west", 3, 3, 0, 4, []),
    ]
    assert read_files_recursively(tmp_path) == FILES


def test_mirror_copies_only_changes_and_preserves_copies_of_unreadable_files(
    spark, tmp_path
):
    source_dir = tmp_path / "origin" / "north"
    mirror_dir = tmp_path / "mirror" / "north"
    source_files = {
        "same.log": "日志".encode("gbk"),
        "movies_1.json": b'[{"title": "new", "rating": 8}]',
        "added": b"\0\xff",
    }
    mirrored_files = {
        "same.log": source_files["same.log"],
        "movies_1.json": b'[{"title": "old", "rating": 8}]',
        "lost": b"kept",
    }
    for root, files in ((source_dir, source_files), (mirror_dir, mirrored_files)):
        root.mkdir(parents=True)
        for name, content in files.items():
            (root / name).write_bytes(content)
            os.utime(root / name, (1, 1))
    (source_dir / "lost").write_bytes(b"listed, but gone before it is read")
    source = SnapshotFolder(spark, str(source_dir.parent))
    (source_dir / "lost").unlink()

    rows = {
        row.file_name: row
        for row in store.refresh_mirror(source, str(mirror_dir.parent)).collect()
    }
    assert (
        read_files_recursively(mirror_dir) == mirrored_files | source_files
        and (mirror_dir / "same.log").stat().st_mtime == 1
    )
    assert [rows[name].action for name in [*source_files, "lost"]] == [
        "kept",
        "replaced",
        "added",
        "failed",
    ]
    assert all(
        rows[name].sha256 == sha256(content).hexdigest()
        for name, content in (mirrored_files | source_files).items()
    )
    assert [(row.titles, row.avg_rating) for row in rows.values() if row.newest] == [
        (["new"], 8.0)
    ]
    rerun_df = store.mirror_snapshot_store(
        spark, str(source_dir.parent), str(mirror_dir.parent)
    )
    assert [row.action for row in rerun_df.collect()] == ["kept"] * 3


def test_preview_of_latest_snapshot_does_not_require_entry_number(spark, folder):
    preview_df = store.fetch_snapshot_preview(
        spark, folder, from_folder=True, newest=True
    )
    assert sorted(preview_df.select("folder", "title").collect()) == [
        ("east", "B"),
        ("west", None),
    ]


def test_preview_copies_file_unchanged(spark, folder, tmp_path):
    preview_df = store.fetch_snapshot_preview(
        spark, folder, entry=2, target=str(tmp_path), from_folder=True
    )
    assert sorted(
        preview_df.select("folder", "place", "title", "rating", "records").collect()
    ) == [
        ("east", 1, "甲", "8", 2),
        ("east", 2, "N/A", "N/A", 2),
        ("west", 0, None, None, None),
    ]
    assert (tmp_path / "east" / "movies_2_items_a.json").read_bytes() == FILES[
        "east/movies_2_items_a.json"
    ]


def test_out_of_range_entry_is_reported_as_invalid_choice(
    spark, folder, tmp_path, caplog
):
    store.fetch_snapshot_preview(
        spark, folder, entry=3, target=str(tmp_path), from_folder=True
    )
    assert "Invalid choice: 1 of 2 folders" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/_invalid_choices").collect() == [
        ("east", 3, 2)
    ]
    with pytest.raises(ValueError, match="Invalid choice"):
        store.fetch_snapshot_preview(spark, folder, entry=0, from_folder=True)


def test_load_is_idempotent(spark, folder, tmp_path):
    for _ in range(2):
        assert (
            store.load_snapshot_records(
                spark, folder, str(tmp_path), from_folder=True
            ).count()
            == 3
        )
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_snapshots").select(
        "file_name", "reason"
    )
    assert dict(invalid_df.collect()) == {
        "movies_1_items_c.json": "unreadable",
        "movies_1_items_d.json": "not_json",
    }


def test_load_replaces_changed_files_and_preserves_other_folders(
    spark, folder, tmp_path
):
    output_dir = str(tmp_path / "output")
    updates_dir = tmp_path / "later"
    updates_dir.mkdir()
    store.load_snapshot_records(spark, folder, output_dir, from_folder=True)
    for content, expected_count in [
        ("[{}, {}]", 5),
        ("[{}, {}]", 5),
        ("[{}]", 4),
        ("[{", 3),
    ]:
        (updates_dir / "movies_2_items_a.json").write_text(content)
        assert (
            store.load_snapshot_records(
                spark, str(updates_dir), output_dir, from_folder=True
            ).count()
            == expected_count
        )
    assert read_catalogue(spark, f"{output_dir}/snapshot_records").count() == 3


def test_glob_read_assigns_unique_ids_and_logs_invalid_files(spark, folder, caplog):
    records = sorted(read_catalogue(spark, f"{folder}/*/movies_*.json").collect())
    assert [(row.snapshot_id, row.title) for row in records] == [
        (0, "B"),
        (1, "甲"),
        (1, None),
    ]
    assert len({row.record_id for row in records}) == 3
    assert "west/movies_1_items_c.json (not_json)" in caplog.text


def test_analysis_matches_for_raw_files_and_loaded_records(spark, folder, tmp_path):
    loaded_dir = str(tmp_path / "loaded")
    output_dir = tmp_path / "output"
    rows = sorted(
        store.analyse_snapshot_store(
            spark, folder, str(output_dir), from_folder=True
        ).collect()
    )
    store.load_snapshot_records(spark, folder, loaded_dir, from_folder=True)
    assert (
        sorted(
            store.analyse_snapshot_store(spark, loaded_dir, str(output_dir)).collect()
        )
        == rows
    )
    assert [row.n for row in rows if row.section == "files"] == [1, 2, 0, None, None]
    assert json.loads((output_dir / "genre_analysis_report.json").read_bytes())[
        "genre_stats"
    ] == {"a": 2, "b": 1}
    assert read_catalogue(spark, str(output_dir)).count() == 3
    assert spark.read.parquet(f"{output_dir}/invalid_snapshots").count() == 2


def test_writes_one_report_per_valid_snapshot(spark, folder, tmp_path):
    store.snapshot_genre_reports(spark, folder, str(tmp_path), from_folder=True)
    reports = {
        report.pop("snapshot"): report
        for report in map(
            json.loads, read_files_recursively(tmp_path / "reports").values()
        )
    }
    assert len(reports) == 3
    assert reports["movies_2_items_a.json"] == dict(
        movies_count=2,
        genres_found=["a", "b"],
        genre_stats={"a": 2, "b": 1},
        genre_combinations={"a+b": 1},
    )
    assert spark.read.parquet(f"{tmp_path}/invalid_snapshots").count() == 2
