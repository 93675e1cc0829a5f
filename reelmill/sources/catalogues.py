"""Read a catalogue from a table, snapshot files or previously loaded snapshots."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, with_columns
from reelmill.operators.ordering import with_global_row_number
from reelmill.operators.skew import broadcast_if_small, join_with_auto_broadcast
from reelmill.operators.snapshots import (
    FILE_KEY,
    latest_versions,
    filter_snapshots,
    parse_bodies,
    explode_snapshot_records,
)
from reelmill.schema import RECORD_FIELDS, TABLE_SCHEMAS, record_schema
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.paths import glob_paths, require_input
from reelmill.sources.snapshots import SnapshotFolder, SnapshotTable
from reelmill.sources.tables import ensure_min_partitions, read_table, table_path
from reelmill.sources.workspace import materialize_to_parquet

LOADED_RECORDS_TABLE = "snapshot_records"

_log = logging.getLogger(__name__)

_LOADED_FILES_TABLE = "loaded_snapshots"
_FILE_SCHEMA = "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, records BIGINT, problem STRING"
_FILE_COLUMNS = (
    "file_id",
    *FILE_KEY,
    "modified_at",
    "bigint(array_size(objects)) AS records",
    "problem",
)
# A file body is a single value of at most 2 GB, so a record's position within it fits in this many bits.
_SEQ_BITS = 30
_MAX_FILES_IN_WARNING = 5


@dataclass(frozen=True)
class ParsedSnapshots:
    """Parsed snapshots: `files` has each file's record count or error; `records` is keyed by `file_id` and `seq`."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, bodies: DataFrame) -> "ParsedSnapshots":
        parsed = materialize_to_parquet(parse_bodies(bodies).drop("body"))
        return cls(parsed.selectExpr(*_FILE_COLUMNS), explode_snapshot_records(parsed))

    @classmethod
    def latest_of(cls, source: SnapshotTable | SnapshotFolder) -> "ParsedSnapshots":
        """Parse the latest version of each snapshot."""
        return cls.of(
            source.bodies(latest_versions(filter_snapshots(source.entries())))
        )

    def numbered(self) -> "ParsedSnapshots":
        """Assign each file a 1-based `place` by folder and name, and assign catalogue record IDs in that order.

        `snapshot_id` is the file's 0-based index; `record_id` combines it with the record's position in the file.
        """
        files = with_global_row_number(self.files, FILE_KEY, "place")
        snapshot_ids = files.selectExpr("file_id", "place - 1 AS snapshot_id")
        joined = join_with_auto_broadcast(
            self.records, snapshot_ids, ["file_id"], ["seq"]
        )
        record_id_expr = f"shiftleft(snapshot_id, {_SEQ_BITS}) + seq AS record_id"
        return ParsedSnapshots(
            files, joined.selectExpr(record_id_expr, "snapshot_id", *RECORD_FIELDS)
        )


class LoadedSnapshots:
    """A folder's `snapshot_records` table and the ledger that tracks which batch holds each file's records."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._records = f"{folder}/{LOADED_RECORDS_TABLE}"
        schema = f"{_FILE_SCHEMA}, digest BIGINT, batch BIGINT"
        self._ledger = KeyedTable(
            spark, f"{folder}/{_LOADED_FILES_TABLE}", schema, ["file_id"]
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "LoadedSnapshots | None":
        """Open the loaded snapshots at `location` (the table or its parent folder), or return None if absent."""
        parent, name = posixpath.split(location.rstrip("/"))
        folder = (parent or ".") if name == LOADED_RECORDS_TABLE else location
        return (
            cls(spark, folder)
            if glob_paths(spark, f"{folder}/{_LOADED_FILES_TABLE}")
            else None
        )

    def load(self, bodies: DataFrame) -> None:
        """Upsert by file: add new files, replace the records of changed files and skip unchanged files."""
        batch = self._ledger.next_version()
        files = with_columns(bodies, digest="xxhash64(body)")
        if batch:
            loaded_digests = materialize_to_parquet(
                self._ledger.read().select("file_id", "digest")
            )
            files = files.join(
                broadcast_if_small(loaded_digests), loaded_digests.columns, "left_anti"
            )
        parsed = materialize_to_parquet(parse_bodies(files).drop("body"))
        explode_snapshot_records(parsed).write.parquet(
            f"{self._records}/batch={batch}", mode="overwrite"
        )
        self._ledger.commit(
            parsed.selectExpr(*_FILE_COLUMNS, "digest", f"{batch}L AS batch"), batch
        )

    def read(self) -> ParsedSnapshots:
        """Read every loaded file as of its most recent load."""
        schema = f"file_id BIGINT, seq BIGINT, {record_schema()}, batch BIGINT"
        records = self._spark.read.schema(schema).parquet(self._records)
        ledger = self._ledger.read()
        current = join_with_auto_broadcast(
            records,
            ledger.select("file_id", "batch"),
            ["file_id", "batch"],
            ["seq"],
            "left_semi",
        )
        return ParsedSnapshots(ledger.drop("digest", "batch"), current.drop("batch"))

    def latest(self) -> ParsedSnapshots:
        """Like `read`, but deduplicate `files` to the latest version per folder and file name."""
        loaded = self.read()
        return ParsedSnapshots(latest_versions(loaded.files), loaded.records)


def read_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalogue records at `location`.

    Supports the `movies` table, JSON Lines (`*.jsonl`), snapshots matching a path or glob ending in `.json`, the
    output of `load_snapshot_records`, or a folder searched recursively for snapshots. Snapshots are numbered by
    folder and name. Invalid ones are skipped with a warning; if none is valid, raises `ValueError`.
    """
    if location.endswith(".jsonl"):
        require_input(spark, location)
        return spark.read.json(
            location, schema=TABLE_SCHEMAS["movies"], mode="FAILFAST"
        )
    if location.endswith(".json"):
        return _build_catalogue(
            ParsedSnapshots.of(_read_matching_files(spark, location)), location
        )
    if not glob_paths(spark, table_path(location, "movies")) and glob_paths(
        spark, location
    ):
        if loaded := LoadedSnapshots.at(spark, location):
            return _build_catalogue(loaded.latest(), location)
        folder = SnapshotFolder(spark, location)
        if not filter_snapshots(folder.entries()).isEmpty():
            return _build_catalogue(ParsedSnapshots.latest_of(folder), location)
    return read_table(spark, location, "movies")


def _read_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    require_input(spark, pattern)
    columns = named(
        file_id="xxhash64(_metadata.file_path)",
        folder="regexp_replace(_metadata.file_path, '/[^/]*$', '')",
        file_name="_metadata.file_name",
        modified_at="CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
        body="value",
    )
    return spark.read.text(pattern, wholetext=True).select(*columns)


def _build_catalogue(parsed: ParsedSnapshots, location: str) -> DataFrame:
    num_files, num_skipped = parsed.files.selectExpr(
        "count(*)", "count(problem)"
    ).first()
    if num_skipped == num_files:
        raise ValueError(f"Not a JSON array of records: {location}")
    if num_skipped:
        invalid_files = (
            parsed.files.filter("problem IS NOT NULL")
            .orderBy(*FILE_KEY)
            .take(_MAX_FILES_IN_WARNING)
        )
        examples = ", ".join(
            f"{file.folder}/{file.file_name} ({file.problem})" for file in invalid_files
        )
        _log.warning("Skipped %d of %d snapshots: %s", num_skipped, num_files, examples)
    return ensure_min_partitions(parsed.numbered().records)
