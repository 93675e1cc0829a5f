"""Jobs that use sketches to approximate results whose exact computation would shuffle every value."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import sketches
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.tables import write_table
from reelmill.sources.workspace import resolve_output_folder


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct genres, people, countries and URLs per source."""
    return sketches.estimate_vocabulary_sizes(read_catalogue(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles per genre."""
    return sketches.estimate_rating_quantiles(read_catalogue(spark, data_dir))


def approx_frequent_actors(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find actors with at least `1 / one_in` of all credits, without keeping a count for every name."""
    return sketches.find_frequent_items(
        read_catalogue(spark, data_dir), "actors", one_in
    ).withColumnRenamed("item", "actor")


def approx_catalogue_growth(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct movie counts per source from the `url_sketches` table.

    That table is the union of `snapshot_sketches`, which each run updates incrementally. Later runs
    only need the new records, from any month, and reprocessing records is idempotent.
    """
    output = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark,
        f"{output}/snapshot_sketches",
        sketches.SKETCH_SCHEMA,
        sketches.SKETCH_KEY,
    )
    table.commit(
        sketches.update_url_sketches(read_catalogue(spark, data_dir), table.read()),
        table.next_version(),
    )
    return sketches.growth(
        write_table(
            sketches.merge_url_sketches_by_month(table.read()), output, "url_sketches"
        )
    )
