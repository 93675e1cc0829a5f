"""Tests for file I/O, keyed tables and shared folder resolution."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from reelmill.functions.expressions import named
from reelmill.session import (
    PARTITIONS_SETTING,
    get_shuffle_partitions,
    temporary_settings,
)
from reelmill.sources.files import (
    get_json_file_sizes,
    list_files,
    mirror_files,
    read_json_arrays,
    safe_path_expr,
    write_files,
    write_json_arrays,
)
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.workspace import resolve_output_folder, get_shared_folder
from tests.support.tables import read_files_recursively


def test_sanitized_paths_are_unique_and_stay_under_root(spark, tmp_path):
    names = [
        "plain 名.json",
        "..",
        ".",
        "",
        "../up",
        "/etc",
        "a\\b",
        "a\x00",
        "%2Fetc",
        "长" * 100,
        "长" * 101,
        "x.gz",
    ]
    files_df = spark.createDataFrame([(name,) for name in names], "content STRING")
    root = tmp_path / "a root%20 根"
    write_files(
        files_df.select("content", *named(path=safe_path_expr("content", "content"))),
        str(root),
    )
    assert sorted(read_files_recursively(root).values()) == sorted(
        name.encode() for name in names
    )
    assert (
        read_files_recursively(root)["plain 名.json/plain 名.json"]
        == "plain 名.json".encode()
    )
    assert list(tmp_path.iterdir()) == [root]


def test_unwritable_path_raises_on_write_but_not_on_mirror(spark, tmp_path):
    (tmp_path / "taken").write_text("a file, not a folder")
    files_df = spark.sql(
        "VALUES ('taken/a', 'x'), ('free/a', 'é') AS files(path, content)"
    )
    with pytest.raises(PySparkException):
        write_files(files_df, str(tmp_path))
    result_df = mirror_files(files_df, str(tmp_path)).selectExpr(
        "path", "action = 'failed'", "size_bytes"
    )
    assert sorted(result_df.collect()) == [
        ("free/a", False, 2),
        ("taken/a", True, None),
    ]


def test_list_files_recurses_and_skips_staging_files(spark, tmp_path):
    paths = ["top", "a/b/c/deep", "a/near", "z/near"]
    for path in [*paths, "a/_staging-1/half"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    assert dict(list_files(spark, str(tmp_path)).drop("modified_at").collect()) == {
        path: len(path) for path in paths
    }


def test_json_array_spanning_slices_is_complete_and_ordered(spark, hot_keys, tmp_path):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 'f25', 'f' || id % 50) AS path"
    )
    slices = write_json_arrays(df, str(tmp_path), ["id"], "string(id)")
    sizes = dict(get_json_file_sizes(slices).collect())
    expected = {}
    for row_id in range(3000):
        expected.setdefault(f"f{row_id % 50 if row_id % 3 else 25}", []).append(row_id)
    assert {
        path: json.loads(content)
        for path, content in read_files_recursively(tmp_path).items()
    } == expected
    assert sizes == {
        path: len(content) for path, content in read_files_recursively(tmp_path).items()
    }
    items = [
        (path, seq, str(row_id))
        for path, row_ids in expected.items()
        for seq, row_id in enumerate(row_ids, 1)
    ]
    assert sorted(read_json_arrays(slices, str(tmp_path)).collect()) == sorted(items)


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, value INT", ["id"], compact_after=2
    )
    expected = {}
    for version in range(5):
        assert table.next_version() == version
        table.commit(
            spark.range(version, version + 3).selectExpr("id", f"{version} AS value"),
            version,
        )
        assert dict(table.read(before=version).collect()) == expected
        expected.update(dict.fromkeys(range(version, version + 3), version))
    assert dict(table.read().collect()) == expected
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_small_commits_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value BIGINT", ["id"])
    table.commit(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    for version in range(1, 41):
        table.commit(
            spark.sql(f"SELECT {version % 30}L AS id, {version}L AS value"), version
        )
    assert [path.parent.name for path in tmp_path.glob("*/since=0")] == ["version=0"]
    assert (
        len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        <= table.compact_after
    )
    assert dict(table.read().filter("id < 30").collect()) == {
        version % 30: version for version in range(1, 41)
    }
    assert table.read().count() == 50_000


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])
    table.commit(spark.range(2).selectExpr("id", "0 AS value"), 0)
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(8).selectExpr(
                "id", "IF(id < 7, 1, raise_error('stopped')) AS value"
            ),
            1,
        )
    assert (dict(table.read().collect()), table.next_version()) == ({0: 0, 1: 0}, 1)


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_local_shuffle_partitions_fall_back_to_default_parallelism(spark):
    with temporary_settings(spark, {PARTITIONS_SETTING: "200"}):
        assert get_shuffle_partitions(spark) == 200
        spark.conf.unset(PARTITIONS_SETTING)
        assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
