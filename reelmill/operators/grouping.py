"""Deduplication and per-key row selection, using map-side aggregation to avoid skew from large groups."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmill.functions.expressions import struct_expr

_RANGE_BLOCK_SIZE = 65_536


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates, assuming rows with equal keys are identical. Streaming state is never evicted."""
    return df.dropDuplicates(list(keys)) if df.isStreaming else df.distinct()


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, as streaming deduplication sends all rows of a hot key to one task."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(list(keys))).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order, "max_by")


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, keys, order, "min_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    values = struct_expr(column for column in columns if column not in keys)
    selected = df.groupBy(*keys).agg(
        expr(f"{agg_func}({values}, {struct_expr(order)}) AS chosen")
    )
    return selected.selectExpr(
        *(
            column if column in keys else f"chosen.{column} AS {column}"
            for column in columns
        )
    )


def explode_range(df: DataFrame, output_col: str, first: str, last: str) -> DataFrame:
    """Emit one row per integer from `first` to `last` inclusive, generated in blocks to bound array size."""
    first = f"CAST({first} AS BIGINT)"
    last = f"CAST({last} AS BIGINT)"
    return (
        df.filter(f"{first} <= {last}")
        .selectExpr(
            "*", f"explode(sequence({first}, {last}, {_RANGE_BLOCK_SIZE})) AS _block"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_block, least(_block + {_RANGE_BLOCK_SIZE - 1}, {last}))) AS {output_col}",
        )
        .drop("_block")
    )
