"""Predict a movie's rating from its genres, people, countries, source site and film identity.

Film and person cardinality grows with the catalogue, so categorical features are target-encoded in a table.
Each category's effect is its movies' mean deviation from the global mean, shrunk towards 0. A movie's effects
are summed per feature and weighted by a closed-form ridge regression, which is fitted on leave-one-out effects.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named
from reelmill.functions.fields import film_name, release_year, source_or_unknown
from reelmill.functions.text import distinct_items
from reelmill.operators.skew import join_with_auto_broadcast
from reelmill.schema import LIST_FIELDS
from reelmill.sources.tables import write_table
from reelmill.sources.workspace import materialize_to_parquet

INPUT_FIELDS = (*LIST_FIELDS, "source", "title", "year", "release_date")

_CATEGORICAL_FEATURES = {
    # Film identity is also a feature: its rating on one site strongly predicts its rating on another.
    "film": f"array_compact(array({release_year()} || {film_name()}))",
    "source": f"array({source_or_unknown()})",
    **{field: distinct_items(field) for field in LIST_FIELDS},
}


@dataclass(frozen=True)
class RatingModel:
    """Target encoding statistics and ridge regression parameters.

    `effects` has one row per feature (`kind`) and category (`trait`), with the count of rated movies (`rated`)
    and the sum of their residuals from the global mean (`excess`).
    """

    effects: DataFrame
    mean: float
    lowest: float
    highest: float
    shrinkage: float
    weights: list[float]

    def save(self, model_dir: str) -> None:
        """Write the model as the tables `effects` and `regression`."""
        scalars = {
            name: f"{getattr(self, name)!r}D"
            for name in ("mean", "lowest", "highest", "shrinkage")
        }
        columns = named(
            **scalars,
            weights=f"array({', '.join(f'{weight!r}D' for weight in self.weights)})",
        )
        write_table(self.effects, model_dir, "effects")
        write_table(
            self.effects.sparkSession.sql("SELECT 1").select(*columns),
            model_dir,
            "regression",
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RatingModel":
        return cls(
            spark.read.parquet(f"{model_dir}/effects"),
            *spark.read.parquet(f"{model_dir}/regression").first(),
        )


def fit_rating_model(
    movies_df: DataFrame, shrinkage: float = 4.0
) -> RatingModel | None:
    """Train on movies with an `actual` rating, or return None if there are none. Expects one row per `url`.

    Each effect is shrunk towards 0 as if its category had `shrinkage` additional movies rated at the global mean.
    """
    train_df = movies_df.filter("actual < double('Infinity')")
    # Sum as decimals so the result does not depend on row order.
    stats_exprs = (
        "double(try_avg(try_cast(actual AS DECIMAL(24, 9))))",
        "min(actual)",
        "max(actual)",
    )
    mean, min_rating, max_rating = train_df.selectExpr(*stats_exprs).first()
    if min_rating is None:
        return None
    mean = min_rating if mean is None else mean
    residual = f"(actual - {mean!r}D)"
    aggregates = named(rated="count(*)", excess=f"sum({residual})")
    effects_df = materialize_to_parquet(
        _explode_categorical_features(train_df, ["actual"])
        .groupBy("kind", "trait")
        .agg(*aggregates)
    )

    features_df = _build_features(
        train_df, ["url", "actual"], effects_df, shrinkage, own_excess=residual
    )
    cross_products = (
        f"sum({feature} * {other})"
        for feature in _CATEGORICAL_FEATURES
        for other in (*_CATEGORICAL_FEATURES, residual)
    )
    sums = np.reshape(
        features_df.selectExpr(*cross_products).first(),
        (len(_CATEGORICAL_FEATURES), -1),
    )
    weights = np.linalg.solve(
        sums[:, :-1] + shrinkage * np.eye(len(_CATEGORICAL_FEATURES)), sums[:, -1]
    )
    return RatingModel(
        effects_df,
        mean,
        min_rating,
        max_rating,
        float(shrinkage),
        np.nan_to_num(weights).tolist(),
    )


def predict_ratings(model: RatingModel | None, movies_df: DataFrame) -> DataFrame:
    """Replace the `INPUT_FIELDS` columns with `predicted`, which is null if `model` is None.

    Expects one row per `url`. Predictions are clipped to the range of the training ratings.
    """
    passthrough_cols = [
        column for column in movies_df.columns if column not in INPUT_FIELDS
    ]
    if model is None:
        return movies_df.selectExpr(*passthrough_cols, "double(NULL) AS predicted")
    raw_prediction = " + ".join(
        [
            f"{model.mean!r}D",
            *(
                f"{weight!r}D * {feature}"
                for feature, weight in zip(_CATEGORICAL_FEATURES, model.weights)
            ),
        ]
    )
    prediction = f"least(greatest({raw_prediction}, {model.lowest!r}D), {model.highest!r}D) AS predicted"
    return _build_features(
        movies_df, passthrough_cols, model.effects, model.shrinkage
    ).selectExpr(*passthrough_cols, prediction)


def _explode_categorical_features(
    movies_df: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{feature}', {categories}"
        for feature, categories in _CATEGORICAL_FEATURES.items()
    )
    exploded_df = movies_df.selectExpr(
        *passthrough_cols, f"explode(map({map_entries})) AS (kind, traits)"
    )
    return exploded_df.selectExpr(*passthrough_cols, "kind", "explode(traits) AS trait")


def _build_features(
    movies_df: DataFrame,
    passthrough_cols: list[str],
    effects_df: DataFrame,
    shrinkage: float,
    own_excess: str | None = None,
) -> DataFrame:
    """Sum each movie's effects into one column per feature, downweighting non-film ones by the film's rating count."""
    rating_count, residual_sum = (
        ("(rated - 1)", f"(excess - {own_excess})")
        if own_excess
        else ("rated", "excess")
    )
    effect = f"{residual_sum} / ({rating_count} + IF(kind = 'film', 1D, {float(shrinkage)!r}D))"
    joined_df = join_with_auto_broadcast(
        _explode_categorical_features(movies_df, passthrough_cols),
        effects_df,
        ["kind", "trait"],
        ["url"],
        "left",
    )
    aggregated_df = joined_df.groupBy(*passthrough_cols).agg(
        *named(
            **{
                feature: f"coalesce(sum({effect}) FILTER (WHERE kind = '{feature}'), 0D)"
                for feature in _CATEGORICAL_FEATURES
            },
            namesakes=f"coalesce(sum({rating_count}) FILTER (WHERE kind = 'film'), 0)",
        )
    )
    downweighted = {
        feature: f"{feature} / (1 + namesakes)"
        for feature in _CATEGORICAL_FEATURES
        if feature != "film"
    }
    return aggregated_df.select(*passthrough_cols, "film", *named(**downweighted))
