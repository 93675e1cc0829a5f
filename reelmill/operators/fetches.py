"""Page and request metrics from the fetch log. Rows with the same `page_id` are duplicates."""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named
from reelmill.operators.grouping import deduplicate

# HTTP statuses that trigger a retry, and the maximum number of retries.
RETRY_STATUSES = (500, 502, 503, 504, 522, 524, 408, 429)
RETRIES = 3

IS_SUCCESSFUL = "http_status BETWEEN 200 AND 299"
IS_USABLE = f"{IS_SUCCESSFUL} AND html IS NOT NULL"


def is_retryable(status: str = "http_status") -> str:
    """Return a SQL predicate that is true for a retryable status or a missing response."""
    return f"({status} IS NULL OR {status} IN {RETRY_STATUSES})"


def filter_usable_pages(pages: DataFrame) -> DataFrame:
    """Return the successful fetch attempts that have a response body."""
    return pages.filter(IS_USABLE)


def retry_outcomes(pages: DataFrame, max_retries: int = RETRIES) -> DataFrame:
    """Classify each run's requests by their attempts: `ok`, `recovered`, `refused`, `gave_up` or `retry`."""
    attempts = pages.select(
        "run_id", "request_url", "fetched_at", "page_id", "http_status"
    ).distinct()
    requests = attempts.groupBy("run_id", "request_url").agg(
        *named(
            attempts="count(*)",
            last_status="max_by(http_status, struct(fetched_at, page_id))",
            first_succeeded=f"min_by({IS_SUCCESSFUL}, struct(fetched_at, page_id))",
            any_succeeded=f"any({IS_SUCCESSFUL})",
        )
    )
    outcome_expr = f"""CASE WHEN first_succeeded THEN 'ok'
        WHEN any_succeeded THEN 'recovered'
        WHEN NOT {is_retryable('last_status')} THEN 'refused'
        WHEN attempts > {max_retries:d} THEN 'gave_up'
        ELSE 'retry' END AS outcome"""
    return requests.selectExpr(
        "run_id", "request_url", "attempts", "last_status", outcome_expr
    )


def hourly_health(pages: DataFrame) -> DataFrame:
    """Count successful, retryable and refused fetches per source and clock hour. Supports streaming input."""
    hour_expr = "CAST(to_date(fetched_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at)) AS hour_start"
    fetches = deduplicate(
        pages.selectExpr("page_id", "source", hour_expr, "http_status"), ["page_id"]
    )
    return fetches.groupBy("source", "hour_start").agg(
        *named(
            fetches="count(*)",
            succeeded=f"count_if({IS_SUCCESSFUL})",
            retryable=f"count_if({is_retryable()})",
            refused=f"count_if(NOT {is_retryable()} AND NOT {IS_SUCCESSFUL})",
        )
    )
