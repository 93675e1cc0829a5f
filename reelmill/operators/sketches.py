"""Approximate aggregates using fixed-size sketches that are built per task and then merged."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, with_columns
from reelmill.functions.fields import crawl_month, numeric_rating, source_or_unknown
from reelmill.functions.text import distinct_items
from reelmill.operators.skew import join_with_auto_broadcast
from reelmill.schema import LIST_FIELDS
from reelmill.sources.workspace import materialize

SKETCH_KEY = ("source", "month", "snapshot_id")
SKETCH_SCHEMA = """source STRING, month STRING, snapshot_id BIGINT, records BIGINT, first_record BIGINT,
    last_record BIGINT, sketch BINARY"""

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _hll_sketch_expr(value: str) -> str:
    return f"hll_sketch_agg({value}, {_HLL_PRECISION})"


def estimate_vocabulary_sizes(movies: DataFrame) -> DataFrame:
    """Count non-empty values per source and field: exact total (`mentions`) and approximate distinct (`estimate`)."""
    stack_args = ", ".join(
        [*(f"'{field}', {field}" for field in LIST_FIELDS), "'url', array(url)"]
    )
    return (
        movies.selectExpr(
            f"{source_or_unknown()} AS source",
            f"stack({len(LIST_FIELDS) + 1}, {stack_args}) AS (field, items)",
        )
        .selectExpr(
            "source", "field", "explode_outer(array_remove(items, '')) AS value"
        )
        .groupBy("source", "field")
        .agg(
            *named(
                mentions="count(value)",
                estimate=f"hll_sketch_estimate({_hll_sketch_expr('value')})",
            )
        )
    )


def estimate_rating_quantiles(movies: DataFrame) -> DataFrame:
    """Return the rated row count and approximate 10th, 50th and 90th rating percentiles per genre."""
    rated = movies.selectExpr("genres", f"{numeric_rating()} AS rating").filter(
        "rating IS NOT NULL"
    )
    return (
        rated.selectExpr(f"explode({distinct_items('genres')}) AS genre", "rating")
        .groupBy("genre")
        .agg(
            *named(
                n="count(*)",
                at=f"approx_percentile(rating, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr("genre", "n", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )


def update_url_sketches(movies: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge `movies` into the `existing` summaries, returning one row per affected source, crawl month and snapshot.

    A summary holds the number of `records`, their id range, and a HyperLogLog `sketch` of their URLs. Ids
    increase in load order, so records within an existing range have already been counted.
    """
    key_columns = named(
        source=source_or_unknown(),
        month=crawl_month(),
        snapshot_id="coalesce(snapshot_id, 0)",
    )
    keyed = movies.select("url", "record_id", *key_columns).filter(
        "url IS NOT NULL AND month IS NOT NULL"
    )
    id_ranges = existing.select(*SKETCH_KEY, "first_record", "last_record")
    updates = join_with_auto_broadcast(
        keyed, id_ranges, SKETCH_KEY, ["record_id"], "left"
    ).groupBy(*SKETCH_KEY)
    updates = updates.agg(
        *named(
            total="count(*)",
            known="count_if(record_id BETWEEN first_record AND last_record)",
            lowest="min(record_id)",
            highest="max(record_id)",
            # Hash the URL first, because the sketch ignores empty strings.
            urls=_hll_sketch_expr("xxhash64(url)"),
        )
    )
    return updates.join(existing, list(SKETCH_KEY), "left").selectExpr(
        *SKETCH_KEY,
        "total - known + greatest(known, records) AS records",
        "least(lowest, first_record) AS first_record",
        "greatest(highest, last_record) AS last_record",
        "coalesce(hll_union(urls, sketch), urls) AS sketch",
    )


def merge_url_sketches_by_month(summaries: DataFrame) -> DataFrame:
    """Roll up per-snapshot summaries into one `records` count and `sketch` per source and month."""
    return summaries.groupBy("source", "month").agg(
        *named(records="sum(records)", sketch="hll_union_agg(sketch)")
    )


def growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct URLs using only the output of `merge_url_sketches_by_month`."""
    cumulative_sketch = "hll_union_agg(sketch) OVER (PARTITION BY source ORDER BY month ROWS UNBOUNDED PRECEDING)"
    return with_columns(sketches, to_date=cumulative_sketch).selectExpr(
        "source",
        "month",
        "records",
        "hll_sketch_estimate(sketch) AS month_urls",
        "hll_sketch_estimate(to_date) AS total_urls",
    )


def find_frequent_items(
    records: DataFrame, items_col: str, inverse_support: int
) -> DataFrame:
    """Find the heavy hitters in an array column.

    Returns every `item` that makes up at least `1 / inverse_support` of all occurrences, and none below half that.
    Each task keeps a Misra-Gries summary of `4 * inverse_support` counters, so only those are shuffled. The
    summed `estimate` undercounts by less than a quarter of the threshold.
    """
    num_counters = 4 * inverse_support

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        total_count = 0
        max_error = 0
        for batch in batches:
            batch_items = batch["items"].flatten().cast(pa.string())
            encoded = pc.dictionary_encode(pa.concat_arrays([items, batch_items]))
            merged = np.bincount(
                encoded.indices.to_numpy()[len(items) :],
                minlength=len(encoded.dictionary),
            )
            merged[: len(counts)] += counts
            decrement = (
                int(np.partition(merged, -num_counters - 1)[-num_counters - 1])
                if len(merged) > num_counters
                else 0
            )
            items = encoded.dictionary.filter(merged > decrement)
            counts = merged[merged > decrement] - decrement
            total_count = total_count + len(batch_items)
            max_error = max_error + decrement
        # Emit the partition's total count and error bound in a final sentinel row with a null item.
        yield pa.record_batch(
            {
                "item": pa.concat_arrays([items, pa.nulls(1, pa.string())]),
                "n": np.append(counts, total_count),
                "slack": np.append(np.zeros_like(counts), max_error),
            }
        )

    item_lists = records.selectExpr(f"{distinct_items(items_col)} AS items")
    summaries = item_lists.mapInArrow(
        summarize_partition, "item STRING, n BIGINT, slack BIGINT"
    )
    merged = materialize(
        summaries.groupBy("item").agg(*named(estimate="sum(n)", slack="sum(slack)"))
    )
    threshold = (
        merged.filter("item IS NULL")
        .selectExpr(f"max(estimate / {inverse_support:d} - slack)")
        .scalar()
    )
    frequent_items = merged.withColumn("threshold", threshold).filter(
        "item IS NOT NULL AND estimate >= threshold"
    )
    return frequent_items.select("item", "estimate")
