"""Jobs that match and compare movies within and across sites."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import films
from reelmill.operators.similarity import find_similar_movies
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.tables import write_table
from reelmill.sources.workspace import resolve_output_folder


def merge_films_across_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each film's partial records from all sites into one record, and write the `merged_films` table."""
    return write_table(
        films.merge_films(read_catalogue(spark, data_dir)),
        resolve_output_folder(spark, output),
        "merged_films",
    )


def cross_site_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between pairs of sites, and their genre and rating agreement on shared films."""
    return films.site_agreement(read_catalogue(spark, data_dir))


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same film by transitively matching titles and alternative titles."""
    return films.resolve_film_entities(read_catalogue(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each movie's `count` most similar movies on the same site, based on shared people and genres."""
    return find_similar_movies(read_catalogue(spark, data_dir), count)
