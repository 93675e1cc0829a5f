"""Jobs that analyse the catalogue's genres."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import genre_profiles, genre_sets, labels
from reelmill.operators.catalogue import current_movies
from reelmill.operators.ordering import top_n_rows
from reelmill.sources.catalogues import read_catalogue


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's occurrence count, record count, percentage and rank across the catalogue."""
    return labels.compute_label_distribution(read_catalogue(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the most frequent genres and their percentages for a bar chart."""
    movies = read_catalogue(spark, data_dir)
    top_rows = labels.with_percentage(
        top_n_rows(labels.count_labels(movies), labels.FREQUENCY_ORDER, count), movies
    )
    return top_rows.select("place", "genre", "occurrences", "percentage")


def source_genre_leaders(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the record count and most frequent genres for each source."""
    return labels.get_top_labels_by_source(read_catalogue(spark, data_dir), count)


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by their full genre combination."""
    return labels.count_label_combinations(read_catalogue(spark, data_dir))


def top_genre_combinations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most frequent full genre combinations."""
    return labels.get_top_combinations(read_catalogue(spark, data_dir), count)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two genres co-occur in a record, as a sparse table of pairs."""
    return labels.count_label_pairs(read_catalogue(spark, data_dir)).filter("n > 0")


def genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the square, zero-filled co-occurrence matrix over the sorted genres, one array per row."""
    return labels.build_cooccurrence_matrix(read_catalogue(spark, data_dir))


def genre_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence matrix with one column per genre, for spreadsheets and heat maps."""
    return labels.build_wide_cooccurrence_matrix(read_catalogue(spark, data_dir))


def genre_pair_affinity(
    spark: SparkSession, data_dir: str, min_together: int = 5
) -> DataFrame:
    """Measure the association between genre pairs in the latest movie records, adjusted for genre frequency."""
    return genre_sets.compute_pair_affinities(
        _load_current_genre_sets(spark, data_dir), min_together
    )


def frequent_genre_sets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    min_movies: int = 5,
    one_in: int = 500,
) -> DataFrame:
    """Find genre itemsets that occur in at least `min_movies`, and one in `one_in`, of the latest movie records."""
    return genre_sets.find_frequent_itemsets(
        _load_current_genre_sets(spark, data_dir), max_size, min_movies, one_in
    )


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of the movies released per year."""
    return genre_profiles.yearly_shares(read_catalogue(spark, data_dir))


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics by genre and site."""
    return genre_profiles.compute_rating_stats(read_catalogue(spark, data_dir))


def country_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by country and genre. Subtotals count each co-production or multi-genre movie once."""
    return genre_profiles.count_movies_by_country_and_genre(
        read_catalogue(spark, data_dir)
    )


def genre_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each source's genre distribution from one crawl month to the next."""
    return genre_profiles.compute_monthly_drift(read_catalogue(spark, data_dir))


def _load_current_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_sets.aggregate_genre_sets(
        current_movies(read_catalogue(spark, data_dir), "genres")
    )
