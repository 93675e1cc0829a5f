"""Store a corpus as a single stream of token ids, in files of patched frame-of-reference (PFOR) blocks.

File layout (all numbers are little-endian):

    blocks         see `frames`
    block index    int64: the word offset of each block, followed by the end offset of the last
    documents      per document: int64 id, int64 token count, and a flag byte that is 1 if the id is null
    trailer        int64 block count, int64 document count, the 8 magic bytes `PFORIDS1`

The Parquet table `manifest` lists each file and its `start` offset in the stream. It is written last,
and every export writes its files to a separate directory, so readers never see a mix of two exports.
"""

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.arrays import lengths_to_offsets, batch_slices
from reelmill.llm.frames import BLOCK_VALUES, WORD_DTYPE, decode_blocks, encode_blocks
from reelmill.llm.tokenizing import TextEncoder, read_tokenizer
from reelmill.llm.words import split_batches, select_texts
from reelmill.session import get_shuffle_partitions
from reelmill.sources.files import FileStore, staged_store
from reelmill.sources.paths import qualify_path
from reelmill.sources.tables import write_table

_MAGIC = b"PFORIDS1"
_TRAILER_FORMAT = "<qq8s"
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("unnamed", "?")])
_FILES_SCHEMA = "path STRING, n_documents BIGINT, n_tokens BIGINT, size_bytes BIGINT"
_TEXT_BYTES_PER_BATCH = 4 * 1024**2
_IDS_PER_BATCH = 2048 * BLOCK_VALUES


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = 90.0,
) -> DataFrame:
    """Write each document's untruncated token ids, followed by `eos_id`, in ascending `doc_id` order.

    A null or empty text produces only `eos_id`. Rows with a duplicate `doc_id` are all written, ordered by text,
    and null ids sort first. An empty table produces no token files. Returns the manifest.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_file)
    export_dir = f"ids-{uuid.uuid4().hex}"
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})
    ordered = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    with staged_store(spark, output_dir) as store:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            chunks = split_batches(batches, _TEXT_BYTES_PER_BATCH)
            state = worker_state.value
            if (first := next(chunks, None)) is None:
                return
            if "encoder" not in state:
                state["encoder"] = TextEncoder(state["definition"])
            encoded = (
                (chunk["doc_id"], *state["encoder"].encode(chunk["text"]))
                for chunk in chain([first], chunks)
            )
            path = f"{export_dir}/{TaskContext.get().partitionId():08d}.pfor"
            size = store.publish(
                store.stage(serialize_token_file(encoded, eos_id, percentile)), path
            )
            with store.files.open_input_file(store.absolute(path)) as source:
                lengths = TokenFile(source).documents["n_tokens"]
            manifest_row = {
                "path": path,
                "n_documents": len(lengths),
                "n_tokens": int(lengths.sum()),
                "size_bytes": size,
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

        # The unpartitioned window only receives one row per task.
        start_expr = "sum(n_tokens) OVER (ORDER BY path) - n_tokens AS start"
        return write_table(
            ordered.mapInArrow(write_partition, _FILES_SCHEMA).selectExpr(
                "*", start_expr
            ),
            output_dir,
            "manifest",
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens` and little-endian 32-bit `ids`."""
    store = FileStore(qualify_path(spark, input_dir))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with store.files.open_input_file(
                store.absolute(manifest_row["path"])
            ) as source:
                yield from TokenFile(source).batches(manifest_row["start"])

    manifest = spark.read.schema(f"{_FILES_SCHEMA}, start BIGINT").parquet(
        f"{input_dir}/manifest"
    )
    repartitioned = manifest.repartitionByRange(get_shuffle_partitions(spark), "path")
    return repartitioned.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def serialize_token_file(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    eos_id: int,
    percentile: float,
) -> Iterator[bytes]:
    """Yield one token file as byte chunks, from batches of (document ids, token ids, token counts)."""
    pending = np.empty(0, WORD_DTYPE)
    block_sizes = []
    documents = []

    def serialize_blocks(ids: np.ndarray) -> Iterator[bytes]:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            words, sizes = encode_blocks(
                ids[start : start + _IDS_PER_BATCH], percentile
            )
            block_sizes.append(sizes)
            yield words.tobytes()

    for doc_ids, ids, lengths in encoded:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            lengths + 1,
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        pending = np.concatenate([pending, np.insert(ids, np.cumsum(lengths), eos_id)])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_VALUES]
        )
        yield from serialize_blocks(full_blocks)
    yield from serialize_blocks(pending)
    block_index = lengths_to_offsets(np.concatenate(block_sizes)).astype(_OFFSET_DTYPE)
    yield block_index.tobytes()
    yield from (chunk.tobytes() for chunk in documents)
    yield struct.pack(
        _TRAILER_FORMAT, len(block_index) - 1, sum(map(len, documents)), _MAGIC
    )


class TokenFile:
    """Random-access token file reader. Any token range takes a single read of the blocks that contain it."""

    def __init__(self, source: pa.NativeFile):
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = source.size() - trailer_bytes
        if trailer_offset < 0 or not (
            trailer := source.read_at(trailer_bytes, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        num_blocks, num_documents, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        document_bytes = num_documents * _DOCUMENT_DTYPE.itemsize
        index_bytes = (num_blocks + 1) * _OFFSET_DTYPE.itemsize
        self.documents = np.frombuffer(
            source.read_at(document_bytes, trailer_offset - document_bytes),
            _DOCUMENT_DTYPE,
        )
        self._block_index = np.frombuffer(
            source.read_at(index_bytes, trailer_offset - document_bytes - index_bytes),
            _OFFSET_DTYPE,
        )
        self._source = source

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `stop`) of this file."""
        first_block, offset = divmod(start, BLOCK_VALUES)
        bounds = self._block_index[
            first_block : (stop + BLOCK_VALUES - 1) // BLOCK_VALUES + 1
        ]
        encoded = self._source.read_at(
            (bounds[-1] - bounds[0]) * WORD_DTYPE.itemsize,
            bounds[0] * WORD_DTYPE.itemsize,
        )
        return decode_blocks(
            np.frombuffer(encoded, WORD_DTYPE), bounds[:-1] - bounds[0]
        )[offset : offset + stop - start]

    def batches(self, file_start: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order as record batches. `file_start` is the file's token offset in the stream."""
        offsets = lengths_to_offsets(self.documents["n_tokens"])
        for rows in batch_slices(self.documents["n_tokens"], _IDS_PER_BATCH):
            documents = self.documents[rows]
            bounds = offsets[rows.start : rows.stop + 1]
            ids = np.split(self.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                    ),
                    "start": file_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [doc_tokens.tobytes() for doc_tokens in ids], pa.binary()
                    ),
                }
            )
