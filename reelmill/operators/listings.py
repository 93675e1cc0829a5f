"""Parse raw storage directory listings: permissions, replication, owner, group, size, date, time and path."""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import quoted, with_columns
from reelmill.functions.text import full_match
from reelmill.operators.grouping import get_max_row_per_key

STORE_ROOT = "/movie_data"

_MIN_FIELDS = 8
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]+"
_SIZE_EXPR = f"IF({full_match('get(fields, 4)', '[0-9]{1,18}')}, try_cast(get(fields, 4) AS BIGINT), NULL)"


def store_path_expr(folder: str = "folder", file_name: str = "file_name") -> str:
    """Return a SQL expression for a file's path under the store root."""
    return f"concat_ws('/', {quoted(STORE_ROOT)}, {folder}, {file_name})"


def parse_listings(lines: DataFrame) -> DataFrame:
    """Parse each line with at least eight fields. `name` is the eighth field, so it is truncated at whitespace."""
    tokenized = with_columns(
        lines,
        fields=f"array_remove(split(line_text, {quoted(_WHITESPACE_PATTERN)}), '')",
    )
    return tokenized.filter(
        f"NOT startswith(line_text, 'Found') AND size(fields) >= {_MIN_FIELDS}"
    ).selectExpr(
        "line_id",
        "listing_id",
        "fields[0] AS permissions",
        "fields[2] AS owner",
        "fields[3] AS owner_group",
        f"{_SIZE_EXPR} AS size_bytes",
        "concat(fields[5], ' ', fields[6]) AS modified",
        "fields[7] AS name",
    )


def get_stored_sizes(lines: DataFrame) -> DataFrame:
    """Return `stored_bytes` from the latest listing of each file `path`, preserving spaces within paths."""
    tokenized = with_columns(
        lines, fields=rf"split(btrim(line_text, ' \t\r'), '[ \t\r]+', {_MIN_FIELDS})"
    )
    entries = tokenized.filter(
        f"size(fields) = {_MIN_FIELDS} AND startswith(fields[0], '-')"
    ).selectExpr(
        "get(fields, 7) AS path",
        f"{_SIZE_EXPR} AS stored_bytes",
        "listed_at",
        "line_id",
    )
    latest = get_max_row_per_key(
        entries.filter("stored_bytes IS NOT NULL"), ["path"], ["listed_at", "line_id"]
    )
    return latest.select("path", "stored_bytes")


def reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Check whether each file appears in the store's listings with a size matching its `size_bytes`."""
    local_files = files.selectExpr(
        "folder",
        "file_name",
        "size_bytes AS local_bytes",
        f"{store_path_expr()} AS path",
    )
    status_expr = """CASE WHEN stored_bytes IS NULL THEN 'missing'
        WHEN local_bytes IS NULL THEN 'unreadable'
        WHEN local_bytes != stored_bytes THEN 'size_differs'
        ELSE 'ok' END"""
    return with_columns(
        local_files.join(get_stored_sizes(lines), "path", "left"), verdict=status_expr
    ).drop("path")
