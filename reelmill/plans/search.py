"""Jobs that find movies by genre, highest rated first. A record without a numeric rating scores 0."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import quoted, with_columns
from reelmill.operators import catalogue
from reelmill.operators.ordering import with_global_row_number
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.tables import write_table
from reelmill.sources.workspace import resolve_output_folder

SCIENCE_FICTION = "科幻"

_INDEX_TABLE = "genre_index"
_INDEX_SCHEMA = "genre STRING, place BIGINT, record_id BIGINT, title STRING, score DOUBLE, shelf INT"
_NUM_BUCKETS = 32


def find_movies_by_genre(
    spark: SparkSession,
    data_dir: str,
    genre: str = SCIENCE_FICTION,
    strict: bool = False,
) -> DataFrame:
    """Return all records of one genre, ranked by rating.

    With `strict`, the job fails if a matching record has no numeric rating.
    """
    matching = catalogue.filter_by_genre(read_catalogue(spark, data_dir), genre, strict)
    ranked = with_global_row_number(matching, catalogue.BY_SCORE, "place")
    return ranked.select(
        "record_id", "place", "title", "rating", "year", "genres", "score"
    )


def best_movies_of_genre(
    spark: SparkSession, data_dir: str, genre: str = SCIENCE_FICTION, count: int = 5
) -> DataFrame:
    """Return the top-rated records of one genre without a full sort."""
    top_movies = catalogue.top_rated_in_genre(
        read_catalogue(spark, data_dir), genre, count
    )
    return top_movies.select("place", "record_id", "title", "year", "rating", "score")


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top-rated movies for each genre, using each movie's latest record."""
    return catalogue.top_rated_per_genre(read_catalogue(spark, data_dir), count)


def genre_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each genre's records to `genre_index` in rating order, for pagination with `read_genre_page`.

    The table is partitioned by genre hash bucket, and the files are sorted by `genre` and `place`. A read scans
    one partition, where Parquet statistics let it skip other genres and pages. Partitioning by the genre
    itself would lose the empty string and cause collisions between labels that differ only in case.
    """
    index = with_columns(
        catalogue.rank_per_genre(read_catalogue(spark, data_dir)),
        shelf=_bucket_expr("genre"),
    )
    index = index.sortWithinPartitions("shelf", "genre", "place")
    return write_table(
        index,
        resolve_output_folder(spark, output),
        _INDEX_TABLE,
        partition_by=["shelf"],
    ).drop("shelf")


def read_genre_page(
    spark: SparkSession, output: str, genre: str, page: int = 1, page_size: int = 20
) -> DataFrame:
    """Read one page of results for a genre from the index that `genre_search_index` wrote to `output`."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{output}/{_INDEX_TABLE}")
    page_filter = (
        f"place > {(page - 1) * page_size:d} AND place <= {page * page_size:d}"
    )
    page_rows = index.filter(
        f"shelf = {_bucket_expr(quoted(genre))} AND genre = {quoted(genre)} AND {page_filter}"
    )
    return page_rows.drop("shelf").orderBy("place").limit(page_size)


def _bucket_expr(genre: str) -> str:
    return f"pmod(hash({genre}), {_NUM_BUCKETS})"
