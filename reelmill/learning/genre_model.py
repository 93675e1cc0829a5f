"""Predict a movie's genre from its summary with multinomial naive Bayes."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from reelmill.functions.expressions import array_literal
from reelmill.functions.text import distinct_items
from reelmill.learning.terms import SUMMARY_TERMS, TERM_FEATURES


def fit_genre_model(movies_df: DataFrame) -> PipelineModel | None:
    """Train a classifier on movies with a `summary` and `genres`, or return None if there are none.

    All genres and terms are used, with no frequency cutoff. A movie yields one training example per genre.
    """
    train_df = movies_df.selectExpr(
        "summary", f"{distinct_items('genres')} AS genres"
    ).filter("size(genres) > 0")
    classes = sorted(
        genre
        for (genre,) in train_df.selectExpr("explode(genres)").distinct().collect()
    )
    if not classes:
        return None
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {SUMMARY_TERMS} AS terms FROM __THIS__"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=TERM_FEATURES,
            binary=True,
        ),
    ]
    labelled_df = (
        PipelineModel(feature_stages)
        .transform(train_df)
        .selectExpr("features", "explode(genres) AS genre")
        .selectExpr(
            "features", f"array_position({array_literal(classes)}, genre) - 1D AS label"
        )
    )
    classifier = NaiveBayes(modelType="multinomial", smoothing=0.5).fit(labelled_df)
    return PipelineModel(
        [
            *feature_stages,
            classifier,
            IndexToString(
                inputCol="prediction", outputCol="predicted_genre", labels=classes
            ),
        ]
    )


def predict_genres(model: PipelineModel | None, movies_df: DataFrame) -> DataFrame:
    """Add `predicted_genre` and its probability as `confidence`. Both are null if `model` is None."""
    if model is None:
        return movies_df.selectExpr(
            "*", "string(NULL) AS predicted_genre", "double(NULL) AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(movies_df).select(
        *movies_df.columns, "predicted_genre", confidence
    )
