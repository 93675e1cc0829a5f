"""Clean scraped records. Rows with the same `item_id` are duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.functions.fields import UNTITLED, source_or_unknown
from reelmill.functions.text import EMPTY_LIST, stripped, stripped_items
from reelmill.operators.grouping import deduplicate
from reelmill.schema import LIST_FIELDS, RECORD_FIELDS

HAS_TITLE = f"title != {quoted(UNTITLED)}"
NORMALIZED_SOURCE = source_or_unknown("nullif(source, '')")


def title_or_placeholder(title_expr: str) -> str:
    """Return a SQL expression that replaces a null or empty title with the placeholder."""
    return f"coalesce(nullif({title_expr}, ''), {quoted(UNTITLED)})"


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the record fields present in the input and flag rows with a title as `accepted`. Supports streaming.

    Strings and array elements are stripped, empty elements are dropped, and nulls become '' or an empty array.
    Cleaning is idempotent.
    """
    clean_exprs = {
        field: (
            f"coalesce({stripped_items(field)}, {EMPTY_LIST})"
            if field in LIST_FIELDS
            else f"coalesce({stripped(field)}, '')"
        )
        for field in records.columns
        if field in RECORD_FIELDS
    }
    clean_exprs["title"] = title_or_placeholder(clean_exprs["title"])
    return with_columns(with_columns(records, **clean_exprs), accepted=HAS_TITLE)


def clean_items(
    scraped_items: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Deduplicate scraped items by `item_id` and clean the given fields. Supports streaming."""
    return clean_records(
        deduplicate(scraped_items.select("item_id", "run_id", *fields), ["item_id"])
    )


def extract_observed_genres(items: DataFrame) -> DataFrame:
    """Return record counts, run count and first item id per genre in the cleaned items, including rejected ones."""
    per_run = (
        items.selectExpr("*", "explode(array_distinct(genres)) AS genre")
        .groupBy("genre", "run_id")
        .agg(
            *named(
                accepted="count_if(accepted)",
                records="count(*)",
                first_item_id="min(item_id)",
            )
        )
    )
    return per_run.groupBy("genre").agg(
        *named(
            accepted_records="sum(accepted)",
            rejected_records="sum(records - accepted)",
            runs="count(*)",
            first_item_id="min(first_item_id)",
        )
    )


def acceptance_by_source(items: DataFrame) -> DataFrame:
    """Count the accepted and rejected cleaned items per source. Supports streaming."""
    sources = items.selectExpr(f"{NORMALIZED_SOURCE} AS source", "accepted AS titled")
    return sources.groupBy("source").agg(
        *named(accepted="count_if(titled)", rejected="count_if(NOT titled)")
    )
