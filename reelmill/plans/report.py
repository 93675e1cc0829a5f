"""Build a catalogue's full genre analysis report, as a table and as a single JSON document."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, quoted, collect_sorted_list
from reelmill.operators import labels
from reelmill.operators.catalogue import top_rated_in_genre
from reelmill.operators.ordering import with_global_row_number
from reelmill.plans.search import SCIENCE_FICTION
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.files import write_files
from reelmill.sources.workspace import materialize, resolve_output_folder

REPORT_NAME = "genre_analysis_report.json"
REPORTED_COMBINATIONS = 20
REPORTED_MOVIES = 5


def genre_analysis_report(
    spark: SparkSession,
    data_dir: str,
    genre: str = SCIENCE_FICTION,
    report_path: str | None = None,
) -> DataFrame:
    """Report the genre distribution, the most frequent combinations and the top-rated records of one genre.

    Returns the report as rows by `section` and exports it as one UTF-8 JSON document. A missing
    catalogue raises `FileNotFoundError` before anything is written.
    """
    movies = read_catalogue(spark, data_dir)
    return export_analysis(
        movies,
        genre,
        report_path or f"{resolve_output_folder(spark, None)}/{REPORT_NAME}",
    )


def export_analysis(movies: DataFrame, genre: str, report_path: str) -> DataFrame:
    """Analyse `movies` as in `genre_analysis_report`, write the JSON report and return its rows."""
    # Counting a Parquet table reads only the file footers.
    total = f"{movies.count()}L"
    counts = with_global_row_number(
        labels.count_labels(movies), labels.FREQUENCY_ORDER, "place"
    )
    combinations = labels.get_top_combinations(movies, REPORTED_COMBINATIONS)
    top_movies = top_rated_in_genre(movies, genre, REPORTED_MOVIES)
    sections = [
        section("movies_count", movies.sparkSession.sql("SELECT 1"), n=total),
        section("genres_found", counts, n="count(*)"),
        section(
            "genre_stats",
            counts,
            "place",
            name="genre",
            n="occurrences",
            value=f"100 * occurrences / {total}",
        ),
        section(
            "genre_combinations", combinations, "place", name="combination", n="records"
        ),
        section("top_movies", top_movies, "place", name="title", value="score"),
    ]
    report = materialize(reduce(DataFrame.unionByName, sections))
    folder, file_name = posixpath.split(report_path)
    write_files(
        _serialize_report(report).selectExpr(f"{quoted(file_name)} AS path", "content"),
        folder or ".",
    )
    return report


def section(
    title: str,
    df: DataFrame,
    place: str = "1",
    name: str = "NULL",
    n: str = "NULL",
    value: str = "NULL",
) -> DataFrame:
    """Project `df` onto the report schema. `place`, `name`, `n` and `value` are SQL expressions over `df`."""
    return df.select(
        *named(
            section=quoted(title),
            place=f"bigint({place})",
            name=f"string({name})",
            n=f"bigint({n})",
            value=f"double({value})",
        )
    )


def _serialize_report(report: DataFrame) -> DataFrame:
    def count_map_expr(title: str) -> str:
        entries = collect_sorted_list(
            "struct(place, name, n)", where=f"section = '{title}'"
        )
        return f"map_from_entries(transform({entries}, entry -> struct(entry.name, entry.n)))"

    summary = report.select(
        *named(
            movies_count="max(n) FILTER (WHERE section = 'movies_count')",
            genre_stats=count_map_expr("genre_stats"),
            genre_combinations=count_map_expr("genre_combinations"),
        )
    )
    genres = "sort_array(map_keys(genre_stats)) AS genres_found"
    return summary.selectExpr(
        f"to_json(struct(movies_count, {genres}, genre_stats, genre_combinations)) AS content"
    )
