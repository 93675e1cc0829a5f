"""I/O for files that need an explicit name, such as snapshots and reports.

Spark's writers choose their own file names and its readers skip empty files, so these are written,
listed and read directly in the tasks. Each file is staged and then renamed, so readers never see
a partial file and task retries are idempotent.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, quoted
from reelmill.functions.text import full_match
from reelmill.session import get_shuffle_partitions
from reelmill.sources.paths import qualify_path, require_input, require_store
from reelmill.sources.workspace import materialize

# Patterns for names that need no escaping: Spark partition values, and file or folder names.
PARTITION_NAME_PATTERN = r"[\w.-]{1,100}"
FILE_NAME_PATTERN = r"(?!\.\.?\z|%)[^/\\\x00-\x1F]+"

_MAX_NAME_LENGTH = 255
_STAGING_PREFIX = "_staging-"
_COPY_CHUNK_BYTES = 8 * 1024**2
_OPENING = b"[\n"
_SEPARATOR = b",\n"
_CLOSING = b"\n]\n"
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_file": "bool",
        "size_bytes": "int64",
        "modified_at": "timestamp[us]",
    }
)
_COPY_RESULT_SCHEMA = pa.schema(
    {"action": "string", "size_bytes": "int64", "sha256": "string"}
)
_SLICE_SCHEMA = pa.schema(
    {
        "path": "string",
        "items": "int64",
        "bytes": "int64",
        "number": "int32",
        "staged": "string",
    }
)


def safe_name(name: str, ordinary: str = FILE_NAME_PATTERN) -> str:
    """Build a SQL expression that sanitizes a value for use as a file or folder name.

    Names that match `ordinary` and fit the length limit are unchanged. Others, which could allow path
    traversal or be rejected by a file system, are escaped and given a hash suffix to avoid collisions.
    """
    is_safe = (
        f"{full_match(name, ordinary)} AND octet_length({name}) <= {_MAX_NAME_LENGTH}"
    )
    return f"IF({is_safe}, {name}, concat('%', left(url_encode({name}), 100), '-', left(sha2({name}, 256), 32)))"


def safe_path_expr(*names: str) -> str:
    """Build a SQL expression that joins sanitized names into a relative path."""
    return f"concat_ws('/', {', '.join(map(safe_name, names))})"


def write_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` to its relative `path`, overwriting any existing file.

    Returns all columns except `content`, plus `size_bytes` as reported by the store after the write.
    The size is null when the content is null.
    """
    passthrough_df = files_df.drop("content")
    passthrough_cols = passthrough_df.columns
    with staged_store(files_df.sparkSession, root) as store:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = [
                    (
                        store.publish(store.stage([content.as_buffer()]), path)
                        if content.is_valid
                        else None
                    )
                    for path, content in zip(
                        batch["path"].to_pylist(), batch["content"]
                    )
                ]
                yield batch.select(passthrough_cols).append_column(
                    "size_bytes", pa.array(sizes, pa.int64())
                )

        return materialize(
            files_df.mapInArrow(
                write_partition, f"{passthrough_df.schema.toDDL()}, size_bytes BIGINT"
            )
        )


def mirror_files(
    files_df: DataFrame, root: str, source_root: str | None = None
) -> DataFrame:
    """Copy each row's `content`, or its `origin` file under `source_root`, byte for byte to its relative `path`.

    Files are streamed without decoding, and identical targets are not rewritten. Returns the remaining
    columns, the `action` (`added`, `replaced`, `kept`, or `failed` if the file cannot be read or written), and
    the target's resulting `size_bytes` and `sha256`. A failed copy does not affect other files.
    """
    spark = files_df.sparkSession
    passthrough_df = files_df.drop("content", "origin")
    passthrough_cols = passthrough_df.columns
    source_store = source_root and FileStore(qualify_path(spark, source_root))
    with staged_store(spark, root) as store:

        def mirror_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if source_store:
                    readers = (
                        partial(source_store.chunks, source_path)
                        for source_path in batch["origin"].to_pylist()
                    )
                else:
                    readers = (
                        partial(_to_chunks, content) for content in batch["content"]
                    )
                results = list(map(store.mirror, batch["path"].to_pylist(), readers))
                columns = (
                    batch.select(passthrough_cols).columns
                    + pa.RecordBatch.from_pylist(results, _COPY_RESULT_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, passthrough_cols + _COPY_RESULT_SCHEMA.names
                )

        partitioned_df = (
            files_df.repartition(get_shuffle_partitions(spark), "path")
            if source_store
            else files_df
        )
        schema = f"{passthrough_df.schema.toDDL()}, action STRING, size_bytes BIGINT, sha256 STRING"
        return materialize(partitioned_df.mapInArrow(mirror_partition, schema))


def write_json_arrays(
    df: DataFrame, root: str, order: Sequence[str], item_expr: str
) -> DataFrame:
    """Write one JSON array per `path`, one item per line. `item_expr` gives the JSON text of each row.

    Rows are sorted by `order` and encoded in balanced range partitions, regardless of skew across files.
    A file that spans partitions is assembled by streaming its slices, so it is never held in memory.
    Returns one row per slice: its `path`, its `number` (the sort key within the file), `items` and `bytes`.
    """
    items_df = df.repartitionByRange("path", *order).sortWithinPartitions(
        "path", *order
    )
    items_df = items_df.selectExpr("path", f"CAST({item_expr} AS BINARY) AS text")
    with staged_store(df.sparkSession, root) as store:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            slices = []
            for path, chunks in groupby(
                _join_items_by_path(batches), attrgetter("path")
            ):
                slice_info = {
                    "path": path,
                    "items": 0,
                    "bytes": -len(_SEPARATOR),
                    "number": partition_id,
                }
                slice_info["staged"] = store.stage(
                    _encode_json_array(_track_part_stats(chunks, slice_info))
                )
                slices.append(slice_info)
            # Only a partition's first and last files can span other partitions.
            for complete_file in slices[1:-1]:
                store.publish(complete_file.pop("staged"), complete_file["path"])
            yield pa.RecordBatch.from_pylist(slices, _SLICE_SCHEMA)

        def commit_file(slices: pa.Table) -> pa.Table:
            path = slices["path"][0].as_py()
            staged_paths = slices.sort_by("number")["staged"].drop_null().to_pylist()
            if len(staged_paths) > 1:
                store.publish(
                    store.stage(
                        _encode_json_array(map(store.array_items, staged_paths))
                    ),
                    path,
                )
            # An earlier attempt of this task may already have published a single-slice file.
            elif staged_paths and store.size(staged_paths[0]) is not None:
                store.publish(staged_paths[0], path)
            return slices.drop_columns("staged")

        schema = "path STRING, items BIGINT, bytes BIGINT, number INT"
        slices_df = items_df.mapInArrow(write_partition, f"{schema}, staged STRING")
        # These few rows drive heavy I/O; an explicit partition count stops AQE from coalescing them into one task.
        slices_df = slices_df.repartition(
            get_shuffle_partitions(df.sparkSession), "path"
        )
        return materialize(slices_df.groupBy("path").applyInArrow(commit_file, schema))


def get_json_file_sizes(slices_df: DataFrame) -> DataFrame:
    """Compute `size_bytes` for each `path` written by `write_json_arrays`."""
    overhead_bytes = len(_OPENING) + len(_CLOSING) - len(_SEPARATOR)
    return slices_df.groupBy("path").agg(
        *named(size_bytes=f"sum(bytes + {len(_SEPARATOR)}) + {overhead_bytes}")
    )


def read_json_arrays(slices_df: DataFrame, root: str) -> DataFrame:
    """Read files written by `write_json_arrays`, or exact copies, as rows of `path`, 1-based `seq` and `text`.

    Slices are read independently, so many tasks can read a large file in parallel.
    """
    spark = slices_df.sparkSession
    store = FileStore(qualify_path(spark, root))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            seq = slice_info["first_seq"]
            for items in _split_items(
                store.chunks(
                    slice_info["path"],
                    slice_info["start"],
                    slice_info["start"] + slice_info["bytes"],
                )
            ):
                seq_numbers = range(seq, seq + len(items))
                seq = seq + len(items)
                yield pa.record_batch(
                    {
                        "path": [slice_info["path"]] * len(items),
                        "seq": seq_numbers,
                        "text": items,
                    }
                )

    preceding_window = "OVER (PARTITION BY path ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = slices_df.selectExpr(
        "*",
        f"1 + coalesce(sum(items) {preceding_window}, 0) AS first_seq",
        f"{len(_OPENING)} + coalesce(sum(bytes + {len(_SEPARATOR)}) {preceding_window}, 0) AS start",
    )
    partitioned_df = offsets_df.repartition(
        get_shuffle_partitions(spark), "path", "number"
    )
    return partitioned_df.mapInArrow(
        read_partition, "path STRING, seq BIGINT, text STRING"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root` with their relative `path`, `size_bytes` and `modified_at` in UTC.

    The traversal is breadth-first, and the folders at each level are listed in parallel.
    """
    require_input(spark, root)
    store = FileStore(qualify_path(spark, root))

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from chain.from_iterable(
                map(store.entries, batch["path"].to_pylist())
            )

    schema = (
        "path STRING, is_file BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
    )
    is_staging = (
        f"startswith(substring_index(path, '/', -1), {quoted(_STAGING_PREFIX)})"
    )
    folders_df = spark.sql("SELECT '' AS path")
    files_by_level = []
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(list_entries, schema).filter(
                f"is_file OR NOT {is_staging}"
            )
        )
        files_by_level.append(entries_df.filter("is_file").drop("is_file"))
        if entries_df.filter("NOT is_file").isEmpty():
            return reduce(DataFrame.union, files_by_level)
        folders_df = (
            entries_df.filter("NOT is_file")
            .select("path")
            .repartition(get_shuffle_partitions(spark), "path")
        )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each row's relative `path` into a `content` column, which is null if the file is not readable as UTF-8."""
    spark = files_df.sparkSession
    store = FileStore(qualify_path(spark, root))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                yield batch.take([index]).append_column(
                    "content", pa.array([store.text(path)], pa.string())
                )

    partitioned_df = files_df.repartition(get_shuffle_partitions(spark), "path")
    return partitioned_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, content STRING"
    )


@dataclass
class FileStore:
    """PyArrow-backed access to the files under a root URI, usable inside Spark tasks."""

    uri: str
    staging: str = ""

    @cached_property
    def _located(self) -> tuple[FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

    @property
    def files(self) -> FileSystem:
        return self._located[0]

    def absolute(self, path: str) -> str:
        return posixpath.join(self._located[1], path)

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self.files.get_file_info(self.absolute(path)).size

    def stage(self, chunks: Iterable[bytes]) -> str:
        """Write a new file into the staging folder and return its path."""
        staged_path = f"{self.staging}/{uuid.uuid4().hex}"
        with self.files.open_output_stream(
            self.absolute(staged_path), compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return staged_path

    def publish(self, staged_path: str, path: str) -> int | None:
        """Move a staged file to its final path and return the size reported by the store."""
        target = self.absolute(path)
        self.files.create_dir(posixpath.dirname(target))
        self.files.move(self.absolute(staged_path), target)
        return self.size(path)

    def mirror(self, path: str, read_source: Callable[[], Iterable[bytes]]) -> dict:
        """Sync the file with the bytes from `read_source` and return the action taken, size and checksum."""
        checksum = None
        with suppress(OSError):
            checksum = _sha256(self.chunks(path))
        try:
            action = (
                "added"
                if checksum is None
                else "kept" if checksum == _sha256(read_source()) else "replaced"
            )
            if action != "kept":
                self.publish(self.stage(read_source()), path)
                checksum = _sha256(self.chunks(path))
        except OSError:
            action = "failed"
        return {
            "action": action,
            "size_bytes": checksum and self.size(path),
            "sha256": checksum,
        }

    def chunks(
        self, path: str, start: int = 0, stop: int | None = None
    ) -> Iterator[bytes]:
        """Read a file, or a byte range of it, in chunks of bounded size."""
        with self.files.open_input_file(self.absolute(path)) as source:
            start, stop, _ = slice(start, stop).indices(source.size())
            for offset in range(start, stop, _COPY_CHUNK_BYTES):
                yield source.read_at(min(_COPY_CHUNK_BYTES, stop - offset), offset)

    def array_items(self, staged_path: str) -> Iterator[bytes]:
        """Stream the bytes of a staged JSON array without its enclosing brackets."""
        return self.chunks(staged_path, len(_OPENING), -len(_CLOSING))

    def text(self, path: str) -> str | None:
        try:
            return b"".join(self.chunks(path)).decode("utf-8")
        except (OSError, UnicodeDecodeError):
            return None

    def entries(self, folder: str) -> Iterator[pa.RecordBatch]:
        """List a folder's direct children. Any entry that is not a folder is treated as a file."""
        file_infos = self.files.get_file_info(FileSelector(self.absolute(folder)))
        for start in range(0, len(file_infos), _ENTRIES_PER_BATCH):
            rows = [
                {
                    "path": posixpath.join(folder, entry.base_name),
                    "is_file": entry.type != FileType.Directory,
                    "size_bytes": entry.size,
                    "modified_at": (entry.mtime_ns or 0) // 1000,
                }
                for entry in file_infos[start : start + _ENTRIES_PER_BATCH]
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


@contextmanager
def staged_store(spark: SparkSession, root: str) -> Iterator[FileStore]:
    """Yield a `FileStore` for `root` with a temporary staging folder that is deleted on exit."""
    require_store(spark, root)
    store = FileStore(qualify_path(spark, root), f"{_STAGING_PREFIX}{uuid.uuid4().hex}")
    staging_folder = store.absolute(store.staging)
    store.files.create_dir(staging_folder)
    try:
        yield store
    finally:
        store.files.delete_dir(staging_folder)


def _to_chunks(content: pa.Scalar) -> list[pa.Buffer]:
    if not content.is_valid:
        raise OSError("The file could not be read")
    return [content.as_buffer()]


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


class _JoinedChunk(NamedTuple):
    """Consecutive JSON items of one file, joined into a single buffer."""

    path: str
    items: int
    joined: pa.Buffer


def _join_items_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[_JoinedChunk]:
    for batch in batches:
        path_runs, items = pc.run_end_encode(batch["path"]), batch["text"]
        items_by_path = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], items
        )
        buffers = (
            scalar.as_buffer()
            for scalar in pc.binary_join(
                items_by_path, pa.scalar(_SEPARATOR, items.type)
            )
        )
        yield from map(
            _JoinedChunk,
            path_runs.values.to_pylist(),
            items_by_path.value_lengths().to_pylist(),
            buffers,
        )


def _track_part_stats(
    chunks: Iterable[_JoinedChunk], slice_info: dict
) -> Iterator[list[pa.Buffer]]:
    for chunk in chunks:
        slice_info["items"] += chunk.items
        slice_info["bytes"] += len(_SEPARATOR) + chunk.joined.size
        yield [chunk.joined]


def _split_items(chunks: Iterable[bytes]) -> Iterator[pa.Array]:
    remainder = b""
    for chunk in chunks:
        *items, remainder = (remainder + chunk).split(_SEPARATOR)
        if items:
            yield pa.array(items, pa.string())
    yield pa.array([remainder], pa.string())


def _encode_json_array(segments: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
    for index, segment in enumerate(segments):
        yield _SEPARATOR if index else _OPENING
        yield from segment
    yield _CLOSING
