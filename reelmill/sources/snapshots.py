"""Reading snapshot files from a table or folder, and writing records back as snapshot files."""

import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, quoted, struct_expr, with_columns
from reelmill.operators.skew import broadcast_if_small
from reelmill.operators.snapshots import FILE_KEY, IS_SNAPSHOT, latest_versions
from reelmill.schema import RECORD_FIELDS, record_schema
from reelmill.sources import files
from reelmill.sources.paths import qualify_path
from reelmill.sources.tables import read_table
from reelmill.sources.workspace import materialize

# Path of a copied file, relative to the target folder.
RELATIVE_PATH_EXPR = files.safe_path_expr(*FILE_KEY)
# Marker file containing the name of the only valid snapshot in its folder.
CURRENT_MARKER = "_current"

_ENTRY_COLUMNS = ("file_id", "folder", "file_name", "modified_at")


class SnapshotTable:
    """Snapshot source backed by a table that stores files as rows, such as `snapshot_files`."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def entries(self, sizes: bool = False) -> DataFrame:
        """Return metadata for every version of every file, optionally including `size_bytes`."""
        entries_df = self._files.selectExpr(
            *_ENTRY_COLUMNS, "CAST(octet_length(body) AS BIGINT) AS size_bytes"
        )
        return entries_df if sizes else entries_df.drop("size_bytes")

    def bodies(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return the entries with their `body`, optionally filtered to the `file_id` values in `selected_df`."""
        if selected_df is None:
            return self._files
        return self._files.join(
            broadcast_if_small(materialize(selected_df.select("file_id"))),
            "file_id",
            "left_semi",
        )

    def copy_to(self, target: str) -> DataFrame:
        """Mirror the latest version of every file. Returns the entries with the results of `mirror_files`."""
        latest_df = self.bodies(latest_versions(self.entries()))
        return files.mirror_files(
            latest_df.select(
                *_ENTRY_COLUMNS, *named(path=RELATIVE_PATH_EXPR, content="body")
            ),
            target,
        )


class SnapshotFolder:
    """Snapshot source backed by a folder. `file_id` is a hash of the folder and file name; `modified_at` is in UTC.

    Snapshots superseded through `mark_current` are excluded.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._root = location
        root_name = quoted(unquote(posixpath.basename(qualify_path(spark, location))))
        files_df = with_columns(
            files.list_files(spark, location),
            folder=f"coalesce(nullif(regexp_extract(path, '(?s)(.*)/', 1), ''), {root_name})",
            file_name="substring_index(path, '/', -1)",
        )
        self._files = with_columns(
            self._without_superseded(files_df),
            file_id=f"xxhash64({', '.join(FILE_KEY)})",
        )

    def entries(self, sizes: bool = False) -> DataFrame:
        """Return metadata for every file, optionally including `size_bytes`."""
        entries_df = self._files.select(*_ENTRY_COLUMNS, "size_bytes")
        return entries_df if sizes else entries_df.drop("size_bytes")

    def bodies(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return the entries with their `body`, optionally filtered to the `file_id` values in `selected_df`."""
        files_df = (
            self._files
            if selected_df is None
            else self._files.join(selected_df.select("file_id"), "file_id", "left_semi")
        )
        return files.read_files(files_df, self._root).selectExpr(
            *_ENTRY_COLUMNS, "content AS body"
        )

    def copy_to(self, target: str) -> DataFrame:
        """Mirror every file byte for byte. Returns the entries with the results of `mirror_files`."""
        manifest_df = self._files.select(
            *_ENTRY_COLUMNS, *named(origin="path", path=RELATIVE_PATH_EXPR)
        )
        return files.mirror_files(manifest_df, target, self._root)

    def _without_superseded(self, files_df: DataFrame) -> DataFrame:
        markers_df = files_df.filter(f"file_name = {quoted(CURRENT_MARKER)}").select(
            "folder", "path"
        )
        if markers_df.isEmpty():
            return files_df
        joined_df = files_df.join(
            files.read_files(markers_df, self._root).drop("path"), "folder", "left"
        )
        valid_df = joined_df.filter(
            f"content IS NULL OR content = file_name OR NOT {IS_SNAPSHOT}"
        )
        return materialize(valid_df.drop("content"))


def open_snapshots(
    spark: SparkSession, location: str, from_folder: bool
) -> SnapshotTable | SnapshotFolder:
    """Open the folder at `location`, or its `snapshot_files` table, as a snapshot source."""
    if from_folder:
        return SnapshotFolder(spark, location)
    return SnapshotTable(read_table(spark, location, "snapshot_files"))


def write_snapshots(
    records_df: DataFrame, folder: str, path_expr: str, order: Sequence[str]
) -> DataFrame:
    """Write one UTF-8 JSON array per value of `path_expr`, omitting null fields.

    Returns the slice metadata that `read_written_snapshots` needs to read the files back.
    """
    json_expr = (
        f"to_json({struct_expr(RECORD_FIELDS)}, map('ignoreNullFields', 'true'))"
    )
    return files.write_json_arrays(
        records_df.selectExpr(f"{path_expr} AS path", *order, *RECORD_FIELDS),
        folder,
        order,
        json_expr,
    )


def read_written_snapshots(slices_df: DataFrame, folder: str) -> DataFrame:
    """Read back the records written by `write_snapshots`, with their `path` and 1-based position `seq`."""
    record_expr = f"from_json(text, {quoted(record_schema())}, map('mode', 'FAILFAST'))"
    return files.read_json_arrays(slices_df, folder).selectExpr(
        "path", "seq", f"inline(array({record_expr}))"
    )


def mark_current(snapshots_df: DataFrame, root: str) -> None:
    """Mark the snapshot at each `path` as current, superseding the others in its folder for all readers of `root`.

    The switch takes one rename per folder. Superseded files are left in place for in-flight readers.
    """
    marker_path_expr = f"regexp_replace(path, '[^/]+$', {quoted(CURRENT_MARKER)})"
    files.write_files(
        snapshots_df.select(
            *named(content="substring_index(path, '/', -1)", path=marker_path_expr)
        ),
        root,
    )
