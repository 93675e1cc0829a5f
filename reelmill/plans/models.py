"""Jobs that train models on the catalogue. Reload saved models with `PipelineModel.load` and `RatingModel.load`."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import with_columns
from reelmill.functions.fields import numeric_rating
from reelmill.learning import genre_model, rating_model
from reelmill.learning.segments import segment_movies
from reelmill.learning.synonyms import learn_synonyms
from reelmill.learning.themes import find_themes
from reelmill.operators.catalogue import current_movies
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.workspace import materialize, resolve_output_folder

# Hold out every fifth movie for evaluation: it is scored but excluded from training.
_HOLDOUT_CONDITION = "record_id % 5 = 0"


def predict_movie_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on summaries, save it as `genre_model`, and predict a genre for each movie with a summary."""
    with_summary = current_movies(
        read_catalogue(spark, data_dir), "summary", "genres"
    ).filter("summary != ''")
    movies = materialize(with_columns(with_summary, held_out=_HOLDOUT_CONDITION))
    model = genre_model.fit_genre_model(movies.filter("NOT held_out"))
    if model is not None:
        model.write().overwrite().save(
            f"{resolve_output_folder(spark, output)}/genre_model"
        )
    return genre_model.predict_genres(model, movies).select(
        "url", "held_out", "predicted_genre", "confidence"
    )


def predict_movie_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a rating for every movie, including those from sites without ratings, and save `rating_model`."""
    latest_movies = current_movies(
        read_catalogue(spark, data_dir), *rating_model.INPUT_FIELDS, "rating"
    )
    movies = materialize(
        with_columns(
            latest_movies, held_out=_HOLDOUT_CONDITION, actual=numeric_rating()
        )
    )
    model = rating_model.fit_rating_model(movies.filter("NOT held_out"))
    if model is not None:
        model.save(f"{resolve_output_folder(spark, output)}/rating_model")
    return rating_model.predict_ratings(model, movies).select(
        "url", "held_out", "actual", "predicted"
    )


def movie_segments(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """Cluster the latest movie records into segments with similar genres."""
    return segment_movies(
        current_movies(read_catalogue(spark, data_dir), "genres"), segments
    )


def genre_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn genre synonyms, such as script variants and translations, and map them to a canonical label."""
    return learn_synonyms(read_catalogue(spark, data_dir))


def summary_themes(spark: SparkSession, data_dir: str, themes: int = 10) -> DataFrame:
    """Find topics in the summaries that genre labels do not cover, with representative terms and movies."""
    return find_themes(
        current_movies(read_catalogue(spark, data_dir), "title", "summary", "genres"),
        themes,
    )
