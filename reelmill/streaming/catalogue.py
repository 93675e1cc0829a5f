"""Streaming jobs that incrementally update the catalogue, handling late and out-of-order records and files."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, struct_expr
from reelmill.functions.snapshot_json import field_value, string_value
from reelmill.operators import genre_sets, snapshots
from reelmill.operators.catalogue import BY_RECENCY
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.schema import NON_URL_FIELDS, RECORD_FIELDS, TABLE_SCHEMAS, record_schema
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.tables import stream_table
from reelmill.sources.workspace import materialize, resolve_output_folder
from reelmill.streaming.runner import for_each_batch, write_batch

_GENRE_PAIR_KEY = ["genre_a", "genre_b"]
_NUM_BUCKETS = 4096


def stream_catalogue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each URL's full latest record and its occurrence count (`sightings`) into the `current_movies` table.

    Each micro-batch writes its own latest records and counts, and the table merges them. The stream is therefore
    stateless, and a micro-batch does not need to read existing rows.
    """
    output = resolve_output_folder(spark, output)
    schema = f"{TABLE_SCHEMAS['movies']}, sightings BIGINT"
    table = KeyedTable(
        spark, f"{output}/current_movies", schema, ["url"], _get_latest_with_counts
    )
    movies = (
        stream_table(spark, data_dir, "movies")
        .filter("url IS NOT NULL")
        .selectExpr("*", "1L AS sightings")
    )
    for_each_batch(
        movies,
        output,
        "current_movies",
        lambda batch_df, batch_id: table.commit(table.combine(batch_df), batch_id),
    )
    return table.read().select(
        "url",
        "record_id",
        "title",
        "genres",
        "rating",
        "source",
        "crawl_time",
        "sightings",
    )


def stream_genre_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain genre and genre-pair counts over the latest movie records in the `genre_pairs` table.

    When a recrawl replaces a movie's record, its old genres are retracted and its new ones added. Each micro-batch
    writes only count deltas. Stored genres are sorted by hash bucket (`lot`), so a small batch skips most data pages.
    """
    output = resolve_output_folder(spark, output)
    movies = stream_table(spark, data_dir, "movies").filter("url IS NOT NULL")
    movies = movies.selectExpr(
        f"pmod(xxhash64(url), {_NUM_BUCKETS}) AS lot", "url", *BY_RECENCY, "genres"
    )
    genres_table = KeyedTable(
        spark,
        f"{output}/current_genres",
        movies.schema.toNullable().toDDL(),
        ["lot", "url"],
    )
    pairs_table = KeyedTable(
        spark,
        f"{output}/genre_pairs",
        "genre_a STRING, genre_b STRING, n BIGINT",
        _GENRE_PAIR_KEY,
        _sum_pair_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            _filter_newer_than_stored(batch_df, genres_table, batch_id)
        )
        deltas = updates.selectExpr(
            "stack(2, genres, 1, stored.genres, -1) AS (genres, change)"
        )
        pairs_table.commit(
            genre_sets.count_genre_pairs(
                genre_sets.aggregate_genre_sets(deltas, weight="change")
            ).filter("n != 0"),
            batch_id,
        )
        genres_table.commit(updates.drop("stored"), batch_id)

    for_each_batch(movies, output, "genre_pairs", process_batch)
    return pairs_table.read()


def stream_snapshot_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming snapshots into the `arrived_snapshots` table; a re-uploaded file replaces its earlier records.

    Invalid versions leave existing records unchanged and are recorded in `invalid_arrivals` with the reason.
    """
    output = resolve_output_folder(spark, output)
    table = _open_arrivals_table(spark, output)
    record_expr = struct_expr(
        f"{field_value('object', field)} AS {field}" for field in RECORD_FIELDS
    )
    urls_expr = f"array_distinct(array_compact(transform(objects, object -> {string_value('object', 'url')})))"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = snapshots.parse_bodies(batch_df).select(
            *snapshots.FILE_KEY,
            *snapshots.VERSION_ORDER,
            "problem",
            *named(
                records="bigint(array_size(objects))",
                urls=f"bigint(size({urls_expr}))",
                movies=f"transform(objects, object -> {record_expr})",
            ),
        )
        parsed = materialize(parsed)
        write_batch(
            snapshots.get_invalid_snapshots(parsed),
            f"{output}/invalid_arrivals",
            batch_id,
        )
        valid_snapshots = parsed.filter("problem IS NULL").drop("problem")
        table.commit(snapshots.latest_versions(valid_snapshots), batch_id)

    files = snapshots.filter_snapshots(stream_table(spark, data_dir, "snapshot_files"))
    for_each_batch(files, output, "arrived_snapshots", process_batch)
    snapshot_stats = table.read(
        columns=[*snapshots.FILE_KEY, *snapshots.VERSION_ORDER, "records", "urls"]
    )
    return snapshot_stats.drop("modified_at")


def read_arrived_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by `stream_snapshot_arrivals`, each with its source file and 1-based position `seq`."""
    records = (
        _open_arrivals_table(spark, output)
        .read()
        .selectExpr("*", "posexplode(movies) AS (position, record)")
    )
    return records.selectExpr(
        *snapshots.FILE_KEY, "file_id", "position + 1L AS seq", "record.*"
    )


def _open_arrivals_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"""folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, file_id BIGINT, records BIGINT,
        urls BIGINT, movies ARRAY<STRUCT<{record_schema()}>>"""
    return KeyedTable(
        spark,
        f"{output}/arrived_snapshots",
        schema,
        snapshots.FILE_KEY,
        snapshots.latest_versions,
    )


def _get_latest_with_counts(movies: DataFrame) -> DataFrame:
    latest_expr = f"max_by({struct_expr(['record_id', 'snapshot_id', *NON_URL_FIELDS])}, {struct_expr(BY_RECENCY)})"
    merged = movies.groupBy("url").agg(
        *named(newest=latest_expr, sightings="sum(sightings)")
    )
    return merged.select("url", "newest.*", "sightings")


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GENRE_PAIR_KEY).agg(*named(n="sum(n)")).filter("n != 0")


def _filter_newer_than_stored(
    batch_df: DataFrame, table: KeyedTable, batch_id: int
) -> DataFrame:
    """Return the batch's latest record per URL if it is new or supersedes the existing one, attached as `stored`."""
    latest = materialize(get_max_row_per_key(batch_df, table.keys, BY_RECENCY))
    buckets_sql = ", ".join(
        f"{bucket}L" for (bucket,) in latest.select("lot").distinct().collect()
    )
    existing = table.read(batch_id, keys_of=latest).filter(
        f"lot IN ({buckets_sql or 'NULL'})"
    )
    stored = existing.selectExpr(
        *table.keys, f"struct({struct_expr(BY_RECENCY)} AS recency, genres) AS stored"
    )
    joined = latest.join(stored, list(table.keys), "left")
    return joined.filter(
        f"stored IS NULL OR {struct_expr(BY_RECENCY)} > stored.recency"
    )
