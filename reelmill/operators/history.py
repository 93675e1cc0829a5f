"""Change tracking for the catalogue across crawls. The data may be heavily skewed towards a single URL."""

from functools import partial

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.functions.fields import crawl_timestamp
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.operators.ordering import (
    agg_following,
    agg_preceding,
    with_global_row_number,
    with_running,
)
from reelmill.operators.skew import HotKeys
from reelmill.schema import NON_URL_FIELDS

# A change to any of these fields creates a new version of a movie.
_TRACKED_FIELDS_EXPR = "struct(title, rating, genres)"
_SECONDS_PER_DAY = 86_400


def build_version_history(movies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, collapsing consecutive records with equal title, rating and genres."""
    sightings = movies.filter("url IS NOT NULL AND crawl_time IS NOT NULL").selectExpr(
        "url", "crawl_time", "record_id", f"{_TRACKED_FIELDS_EXPR} AS tracked"
    )
    return HotKeys.of(sightings, ["url"]).apply_apart(sightings, _collapse_to_versions)


def _collapse_to_versions(sightings: DataFrame, urls: HotKeys) -> DataFrame:
    """Start a version at each record that differs from the previous one, valid until the next version starts."""
    order = ["crawl_time", "record_id"]
    with_previous = with_running(
        sightings,
        urls,
        order,
        previous=agg_preceding("max", "struct(crawl_time, record_id, tracked)"),
        later=agg_following("sum", "1"),
    )
    changes = with_previous.filter(
        "previous IS NULL OR previous.tracked != tracked"
    ).drop("previous")
    versions = with_running(
        changes,
        urls,
        order,
        earlier=agg_preceding("sum", "1"),
        next=agg_following("min", "struct(crawl_time, record_id, later)"),
    )
    return versions.selectExpr(
        "url",
        "earlier + 1 AS version",
        "tracked.*",
        "crawl_time AS valid_from",
        "next.crawl_time AS valid_to",
        "later - coalesce(next.later, -1) AS sightings",
    )


def count_snapshot_changes(movies: DataFrame) -> DataFrame:
    """Count new, changed and unchanged URLs per snapshot, relative to the last snapshot containing each URL."""
    snapshot_urls = movies.groupBy("snapshot_id", "url").agg(
        *named(records="count(*)", tracked=f"max_by({_TRACKED_FIELDS_EXPR}, record_id)")
    )
    hot_urls = HotKeys.of(movies, ["url"])
    previous = agg_preceding("max", "struct(snapshot_id, tracked)")
    with_previous = hot_urls.apply_apart(
        snapshot_urls, partial(with_running, order=["snapshot_id"], previous=previous)
    )
    state_expr = """CASE WHEN url IS NULL THEN NULL WHEN previous IS NULL THEN 'new'
        WHEN previous.tracked = tracked THEN 'unchanged' ELSE 'changed' END"""
    return (
        with_columns(with_previous, state=state_expr)
        .groupBy("snapshot_id")
        .agg(
            *named(
                records="sum(records)",
                no_url="sum(IF(url IS NULL, records, 0))",
                repeats="sum(IF(url IS NULL, 0, records - 1))",
                new_urls="count_if(state = 'new')",
                changed_urls="count_if(state = 'changed')",
                unchanged_urls="count_if(state = 'unchanged')",
            )
        )
    )


def compute_url_staleness(movies: DataFrame, as_of: str, grace_days: int) -> DataFrame:
    """Compute each URL's `last_crawled` time, number of `changes` and `overdue_seconds` at `as_of`.

    A URL's expected change interval is its observed time span plus the grace period, divided by its
    number of versions. Records without a valid crawl time do not count as observations.
    """
    movies_with_url = movies.filter("url IS NOT NULL")
    sightings = movies_with_url.select(
        "url", "record_id", *named(at=crawl_timestamp(), tracked=_TRACKED_FIELDS_EXPR)
    )
    previous = agg_preceding("max", "struct(at, record_id, tracked)")
    with_previous = HotKeys.of(sightings, ["url"]).apply_apart(
        sightings, partial(with_running, order=["at", "record_id"], previous=previous)
    )
    url_stats = with_previous.groupBy("url").agg(
        *named(
            last_crawled="max(at)",
            watched="bigint(max(at) - min(at))",
            changes="count_if(previous.at IS NOT NULL AND previous.tracked != tracked)",
        )
    )
    elapsed = f"bigint(TIMESTAMP_NTZ {quoted(as_of)} - last_crawled)"
    change_interval = (
        f"(watched + {grace_days * _SECONDS_PER_DAY:d}L) DIV (changes + 1)"
    )
    return url_stats.selectExpr(
        "url",
        "last_crawled",
        "changes",
        f"{elapsed} - {change_interval} AS overdue_seconds",
    )


def assign_recrawl_runs(due_urls: DataFrame, run_size: int) -> DataFrame:
    """Batch URLs into runs with a 1-based `run_no`: those with no crawl time first, then the most overdue."""
    flagged = with_columns(due_urls, sighted="overdue_seconds IS NOT NULL")
    ranked = with_global_row_number(
        flagged, ["sighted", "overdue_seconds DESC", "url"], "place"
    )
    return ranked.selectExpr(
        *due_urls.columns, f"(place - 1) DIV {run_size:d} + 1 AS run_no"
    )


def with_rejection_reason(cleaned: DataFrame) -> DataFrame:
    """Add the `reason` a cleaned record is rejected from the catalogue, or null if it is valid."""
    return with_columns(
        cleaned,
        reason="CASE WHEN NOT accepted THEN 'untitled' WHEN url = '' THEN 'no_url' END",
    )


def compute_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert so that each URL has its latest record. Ties keep the existing record.

    `action` is relative to the catalogue's initial state, so an inserted URL stays
    `inserted` when it is updated later.
    """
    candidates = get_max_row_per_key(
        incoming.select("url", "item_id", *NON_URL_FIELDS),
        ["url"],
        ["crawl_time", "item_id"],
    )
    existing_urls = existing.selectExpr("url", "action", "crawl_time AS stored_time")
    upserts = candidates.join(existing_urls, "url", "left").filter(
        "stored_time IS NULL OR crawl_time > stored_time"
    )
    action_expr = "IF(action IN ('kept', 'updated'), 'updated', 'inserted') AS action"
    return upserts.selectExpr("url", action_expr, *NON_URL_FIELDS)
