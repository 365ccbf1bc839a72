"""Predict a race's winning time from its distance, course, going and class.

A ridge regression predicts log pace, with pace in seconds per metre. Categories are hashed into a fixed number of
features, so the model's size does not grow with the data and an unseen venue needs no special case.
"""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from furlong.analytics.facts import join_dated_meetings, build_race_facts
from furlong.models.training import CUTOFF, load_model, save_model
from furlong.schemas import MEETINGS, RACE_DETAILS, RACES
from furlong.sources.scratch import checkpoint
from furlong.sources.store import Store

MODEL_NAME = "winning_time"

_NUM_HASH_FEATURES = 1 << 14

# Distances are normalised by this typical race distance.
_REFERENCE_DISTANCE = 1_400

# The Cauchy loss halves a race's weight when its error is this multiple of the median absolute error.
_LOSS_SCALE = 3.5
_REWEIGHTING_ITERATIONS = 2


def build_race_features(store: Store) -> DataFrame:
    """Return ``features`` and a nullable ``actual_time`` for every dated race with a positive distance."""
    races = join_dated_meetings(
        build_race_facts(store.read(RACES), store.read(RACE_DETAILS)),
        store.read(MEETINGS),
    )
    raw_features = races.filter("distance > 0").selectExpr(
        "*",
        "if(winning_time > 0, winning_time, NULL) AS actual_time",
        f"ln(distance / {_REFERENCE_DISTANCE}) AS trip",
        "trip * trip AS trip_squared",
    )
    input_cols = ["trip", "trip_squared", "venue", "going", "race_class"]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(raw_features).select(
        "race_id", "day", "distance", "actual_time", "features"
    )


def train(store: Store, races: DataFrame) -> None:
    """Fit and save the model, unless none of the races has a time.

    Erroneous times and distances are down-weighted by a robust loss rather than filtered out. The loss is
    minimised by iteratively reweighted least squares, starting from the median pace.
    """
    examples = races.filter("actual_time IS NOT NULL").selectExpr(
        "features", "ln(actual_time) - ln(distance) AS label"
    )
    for median in examples.approxQuantile("label", [0.5], 0.001):
        predictions = examples.withColumn("prediction", lit(median))
        for _ in range(_REWEIGHTING_ITERATIONS):
            errors = predictions.selectExpr(
                "features", "label", "abs(label - prediction) AS error"
            )
            scale = _LOSS_SCALE * errors.approxQuantile("error", [0.5], 0.001)[0] or 1
            weighted = errors.withColumn(
                "weight", 1 / (1 + (col("error") / scale) ** 2)
            )
            model = LinearRegression(
                regParam=1e-4, tol=1e-5, solver="l-bfgs", weightCol="weight"
            ).fit(weighted)
            predictions = model.transform(examples)
        save_model(store, MODEL_NAME, model)


def score(store: Store, races: DataFrame) -> DataFrame:
    """Return each race's ``predicted_time`` in seconds, which is null if no model has been saved."""
    model = load_model(store, MODEL_NAME, LinearRegressionModel)
    scored = (
        model.transform(races)
        if model
        else races.withColumn("prediction", lit(None).cast("double"))
    )
    return scored.selectExpr(
        "race_id",
        "day",
        "distance",
        "actual_time",
        "distance * exp(prediction) AS predicted_time",
    )


def backtest(store: Store, cutoff: date = CUTOFF) -> DataFrame:
    """Train on races before the cutoff and score those on or after it."""
    races = checkpoint(build_race_features(store))
    train(store, races.filter(col("day") < cutoff))
    return score(store, races.filter(col("day") >= cutoff))
