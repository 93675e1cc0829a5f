"""Select, parse, validate and summarize snapshot files.

A snapshot is a file named `movies_*.json`; its body is valid if it is a JSON array of objects.
An overwritten file has multiple versions, and the latest takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmill.functions.expressions import (
    array_literal,
    named,
    quoted,
    collect_sorted_list,
    with_columns,
    with_expensive_column,
)
from reelmill.functions.fields import format_timestamp_ntz, numeric_rating
from reelmill.functions.snapshot_json import (
    field_value,
    has_type_mismatch,
    parse_tagged_objects,
    string_value,
)
from reelmill.functions.text import first_capture, non_null_items
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.operators.labels import combination_expr
from reelmill.operators.ordering import (
    agg_following,
    agg_preceding,
    with_group_row_number,
    with_running,
)
from reelmill.operators.skew import HotKeys
from reelmill.schema import RECORD_FIELDS

FILE_KEY = ("folder", "file_name")
VERSION_ORDER = ("modified_at", "file_id")
NOT_AVAILABLE = "N/A"
IS_SNAPSHOT = "(startswith(file_name, 'movies_') AND endswith(file_name, '.json'))"

_FILE_NAME_COUNT_PATTERN = r"\Amovies_([0-9]{1,18})_items_"


def snapshot_name(count_expr: str, closed_at_expr: str) -> str:
    """Build the SQL expression for the file name `movies_{count}_items_{yyyyMMdd_HHmmss}.json`."""
    return f"concat('movies_', {count_expr}, '_items_', translate({format_timestamp_ntz(closed_at_expr)}, ' -:', '_'), '.json')"


def filter_snapshots(files: DataFrame) -> DataFrame:
    """Keep only snapshot files, excluding statistics, logs and temporary files."""
    return files.filter(IS_SNAPSHOT)


def latest_versions(files: DataFrame) -> DataFrame:
    """Deduplicate by folder and file name, keeping the latest version."""
    return get_max_row_per_key(files, FILE_KEY, VERSION_ORDER)


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return the most recently modified snapshot in each folder."""
    return get_max_row_per_key(filter_snapshots(files), ["folder"], VERSION_ORDER)


def build_store_listing(files: DataFrame) -> DataFrame:
    """List each folder's snapshots with an `entry` number in file name order and a `newest` flag."""
    snapshots = filter_snapshots(files)
    version_expr = f"struct({', '.join(VERSION_ORDER)})"
    listing = with_running(
        latest_versions(snapshots),
        HotKeys.of(snapshots, ["folder"]),
        ["file_name"],
        entry=agg_preceding("sum", "1"),
        above=agg_preceding("max", version_expr),
        below=agg_following("max", version_expr),
    )
    listing = with_columns(
        listing,
        entry="entry + 1",
        newest=f"{version_expr} = greatest({version_expr}, above, below)",
    )
    return listing.drop("above", "below")


def select_entry(files: DataFrame, entry: int) -> DataFrame:
    """Return each folder's `entries` count and the `file_id` of the given entry, or null if it does not exist."""
    snapshots = filter_snapshots(files).select(*FILE_KEY, *VERSION_ORDER)
    listing = with_group_row_number(
        latest_versions(snapshots),
        HotKeys.of(snapshots, ["folder"]),
        ["file_name"],
        "entry",
    )
    return listing.groupBy("folder").agg(
        *named(entries="count(*)", file_id=f"max(IF(entry = {entry:d}, file_id, NULL))")
    )


def parse_bodies(files: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse the given fields of each body into `objects`, and set `problem` for invalid bodies."""
    parsed_files = with_expensive_column(
        files, "objects", expr(parse_tagged_objects("body", fields))
    )
    problem_expr = """CASE WHEN objects IS NOT NULL THEN NULL
        WHEN body IS NULL THEN 'unreadable'
        WHEN try_parse_json(body) IS NULL THEN 'not_json'
        ELSE 'not_an_array_of_objects' END"""
    return with_columns(parsed_files, problem=problem_expr)


def get_invalid_snapshots(parsed_files: DataFrame) -> DataFrame:
    """Return the files that could not be read or parsed, with the `reason`."""
    return parsed_files.filter("problem IS NOT NULL").selectExpr(
        "file_id", *FILE_KEY, "problem AS reason"
    )


def explode_snapshot_records(parsed_files: DataFrame) -> DataFrame:
    """Explode files into one row per object, with `file_id`, the 1-based position `seq` and the record fields."""
    objects = parsed_files.selectExpr(
        "file_id", "posexplode(objects) AS (position, object)"
    )
    field_exprs = (
        f"{field_value('object', field)} AS {field}" for field in RECORD_FIELDS
    )
    return objects.selectExpr("file_id", "position + 1L AS seq", *field_exprs)


def validate(snapshots: DataFrame) -> DataFrame:
    """Validate each file against the record schema and the count in its file name, and assign a `verdict`."""
    maps_expr = (
        "from_json(IF(objects IS NULL, NULL, body), 'ARRAY<MAP<STRING, STRING>>')"
    )

    def count_matching(array_expr: str, condition: str) -> str:
        return (
            f"CAST(array_size(filter({array_expr}, object -> {condition})) AS BIGINT)"
        )

    counts = parse_bodies(snapshots).select(
        "file_id",
        "problem",
        *named(
            named_count=f"CAST({first_capture('file_name', _FILE_NAME_COUNT_PATTERN)} AS BIGINT)",
            records="CAST(array_size(objects) AS BIGINT)",
            untitled=count_matching(
                "objects", f"coalesce({string_value('object', 'title')}, '') = ''"
            ),
            unknown_keys=count_matching(
                maps_expr,
                f"size(array_except(map_keys(object), {array_literal(RECORD_FIELDS)})) > 0",
            ),
            mistyped=count_matching(
                "objects",
                " OR ".join(
                    has_type_mismatch("object", field) for field in RECORD_FIELDS
                ),
            ),
        ),
    )
    verdict_expr = """CASE WHEN problem = 'unreadable' THEN 'unreadable'
        WHEN problem IS NOT NULL THEN 'invalid'
        WHEN records = 0 THEN 'empty'
        WHEN records != named_count THEN 'count_differs'
        WHEN untitled > 0 OR mistyped > 0 THEN 'bad_records'
        ELSE 'ok' END"""
    return with_columns(counts, verdict=verdict_expr).drop("problem")


def summarize_snapshots(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's record count, rating statistics and first `limit` titles and ratings; null if invalid."""

    def build_preview_expr(field: str) -> str:
        display_expr = (
            f"coalesce({field_value('object', field)}, {quoted(NOT_AVAILABLE)})"
        )
        return f"transform(slice(objects, 1, {limit:d}), object -> {display_expr})"

    ratings_expr = f"transform(transform(objects, o -> {field_value('o', 'rating')}), text -> {numeric_rating('text')})"
    files = with_columns(
        parse_bodies(snapshots, ["title", "rating"]),
        numbers=f"array_compact({ratings_expr})",
    )
    summary_columns = named(
        records="CAST(array_size(objects) AS BIGINT)",
        avg_rating="try_divide(aggregate(numbers, 0D, (total, rating) -> total + rating), size(numbers))",
        max_rating="array_max(numbers)",
        min_rating="array_min(numbers)",
        titles=build_preview_expr("title"),
        ratings=build_preview_expr("rating"),
    )
    return files.select("folder", "file_id", *summary_columns)


def preview(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's first `limit` records with file-level rating statistics.

    A file with no records produces one row with `place` 0.
    """
    preview_df = summarize_snapshots(snapshots, limit).selectExpr(
        "*", "posexplode_outer(titles) AS (position, title)"
    )
    return preview_df.selectExpr(
        "folder",
        "coalesce(position + 1, 0) AS place",
        "file_id",
        "title",
        "ratings[position] AS rating",
        "records",
        "avg_rating",
        "max_rating",
        "min_rating",
    )


def extract_genre_lists(snapshots: DataFrame) -> DataFrame:
    """Return each file's `problem` and the genre `lists` of its records, dropping the body."""
    lists_expr = f"transform(objects, object -> {non_null_items(field_value('object', 'genres'))})"
    return parse_bodies(snapshots, ["genres"]).selectExpr(
        "file_id", *FILE_KEY, "problem", f"{lists_expr} AS lists"
    )


def build_genre_reports(files: DataFrame, max_combinations: int = 20) -> DataFrame:
    """Count the genres and most frequent genre combinations of each valid file from `extract_genre_lists`.

    The arrays collected for a file are never larger than its single input row.
    """
    group_keys = ("file_id", *FILE_KEY, "movies_count")
    records = files.filter("problem IS NULL").selectExpr(
        "file_id",
        *FILE_KEY,
        "CAST(size(lists) AS BIGINT) AS movies_count",
        "posexplode_outer(lists) AS (seq, genres)",
    )
    occurrences = records.selectExpr(
        "*",
        f"posexplode_outer(array_prepend(genres, {combination_expr('genres')})) AS (at, name)",
    )
    counts = occurrences.groupBy(*group_keys, "name", *named(is_genre="at > 0")).agg(
        *named(n="count(*)", first_seq="min(seq)")
    )
    reports = counts.groupBy(*group_keys).agg(
        *named(
            genres=collect_sorted_list("struct(name, n)", where="is_genre"),
            mixes=collect_sorted_list(
                "struct(-n, first_seq, name, n)",
                where="NOT is_genre AND name IS NOT NULL",
            ),
        )
    )
    return reports.selectExpr(
        *group_keys,
        "genres.name AS genres_found",
        "genres.n AS genre_counts",
        f"slice(mixes.name, 1, {max_combinations:d}) AS combinations",
        f"slice(mixes.n, 1, {max_combinations:d}) AS combination_counts",
    )


def summarize_fetches(copy_results: DataFrame) -> DataFrame:
    """Return each folder's success and failure counts, total bytes fetched and failed file names."""
    return copy_results.groupBy("folder").agg(
        *named(
            files="count(*)",
            fetched="count_if(action != 'failed')",
            failed="count_if(action = 'failed')",
            size_bytes="sum(IF(action = 'failed', 0, size_bytes))",
            failed_names=collect_sorted_list("file_name", where="action = 'failed'"),
        )
    )
