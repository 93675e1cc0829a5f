"""Schema definitions for movie records and crawl result tables."""

from collections.abc import Iterable

# Movie record fields, in the column order used by snapshots and tables.
RECORD_FIELDS = (
    "title",
    "english_title",
    "genres",
    "release_date",
    "year",
    "rating",
    "actors",
    "directors",
    "summary",
    "countries",
    "duration",
    "source",
    "url",
    "crawl_time",
)
LIST_FIELDS = ("genres", "actors", "directors", "countries")
TEXT_FIELDS = tuple(field for field in RECORD_FIELDS if field not in LIST_FIELDS)
NON_URL_FIELDS = tuple(field for field in RECORD_FIELDS if field != "url")


def field_type(field: str) -> str:
    """Return the SQL type of a record field."""
    return "ARRAY<STRING>" if field in LIST_FIELDS else "STRING"


def record_schema(fields: Iterable[str] = RECORD_FIELDS) -> str:
    """Return the DDL schema string for the given record fields."""
    return ", ".join(f"{field} {field_type(field)}" for field in fields)


_FETCH_SCHEMA = "url STRING, http_status INT, fetched_at TIMESTAMP_NTZ, html STRING"

TABLE_SCHEMAS = {
    "feeds": "feed STRING, source STRING, url_template STRING, first_page INT, last_page INT, stride INT",
    "crawl_runs": "run_id BIGINT, started_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, target_count INT",
    "list_pages": f"page_id BIGINT, run_id BIGINT, source STRING, feed STRING, page_no INT, {_FETCH_SCHEMA}",
    "detail_pages": f"page_id BIGINT, run_id BIGINT, source STRING, request_url STRING, {_FETCH_SCHEMA}",
    "raw_movies": f"item_id BIGINT, run_id BIGINT, {record_schema()}",
    "movies": f"record_id BIGINT, snapshot_id BIGINT, {record_schema()}",
    "snapshot_files": "file_id BIGINT, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, body STRING",
    "listing_lines": "line_id BIGINT, listing_id BIGINT, listed_at TIMESTAMP_NTZ, line_text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
