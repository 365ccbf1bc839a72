"""Impute ratings for unrated runners, as an alternative to the zeros assigned during cleaning.

A linear regression predicts the log rating from a runner's form, weight and price, and from its field's means,
which are a proxy for race class. Ratings and the runner's own result are never used as features.
"""

import sys
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    isnotnull,
    least,
    lit,
    when,
)

from furlong.models.training import (
    CUTOFF,
    FORM_FEATURES,
    runner_form,
    log_scale_features,
    with_field_means,
    with_feature_vector,
)
from furlong.schemas import HORSE_RESULTS, MEETINGS, Table, build_schema
from furlong.sources.scratch import checkpoint, observe_metrics, stage
from furlong.sources.store import Store, replace

IMPUTED_RATINGS = Table(
    "imputed_ratings",
    build_schema(
        "race_id, raw_number, day date, known_rating double, estimated_rating double, filled_rating double"
    ),
    ["race_id", "raw_number"],
)
RATING_ERRORS = Table(
    "imputed_rating_errors",
    build_schema(
        "cutoff date, rated_starts bigint, mean_absolute_error double, error_of_training_mean double"
    ),
    ["cutoff"],
)

_FEATURES = {**FORM_FEATURES, "market": "ln(coalesce(sp, best_win))"}


def _build_examples(store: Store) -> DataFrame:
    keys = ["race_id", "raw_number", "day"]
    cleaned = runner_form(store.read(HORSE_RESULTS, spread=True), store.read(MEETINGS))
    rating_sql = "if(rating > 0, rating, NULL)"
    runners = stage(
        cleaned.selectExpr(
            *keys,
            f"{rating_sql} AS known_rating",
            *log_scale_features({"label": rating_sql, **_FEATURES}),
        )
    )
    # Impute missing values with the field mean; an indicator flags fields where every value is missing.
    templates = ("{0} - field_{0}", "field_{0}", "field_{0} IS NULL")
    feature_exprs = [
        template.format(name) for name in _FEATURES for template in templates
    ]
    with_means = with_field_means(runners, ["race_id"], list(_FEATURES))
    return with_feature_vector(with_means, feature_exprs).select(
        *keys, "known_rating", "label", "features"
    )


def impute_ratings(store: Store, cutoff: date = CUTOFF) -> DataFrame:
    """Overwrite and return ``imputed_ratings``, training on rated starts before the cutoff.

    Error metrics for rated starts on or after the cutoff are written to ``imputed_rating_errors`` in the same commit.
    """
    is_training = (col("day") < cutoff) & isnotnull("label")
    examples, observation = observe_metrics(
        _build_examples(store), mean=avg(when(is_training, col("known_rating")))
    )
    examples = checkpoint(examples)
    training_mean = observation.get["mean"]
    if training_mean is None:
        estimated = examples.withColumn("estimated_rating", lit(None).cast("double"))
    else:
        model = LinearRegression(regParam=1e-4, solver="normal").fit(
            examples.filter(is_training)
        )
        rating = least(expm1("prediction"), lit(sys.float_info.max))
        estimated = model.transform(examples).withColumn("estimated_rating", rating)
    errors = estimated.filter(col("day") >= cutoff).agg(
        lit(cutoff).alias("cutoff"),
        count("known_rating").alias("rated_starts"),
        expr("avg(abs(estimated_rating - known_rating)) AS mean_absolute_error"),
        avg(F.abs(col("known_rating") - training_mean)).alias("error_of_training_mean"),
    )
    imputed = estimated.withColumn(
        "filled_rating", coalesce("known_rating", "estimated_rating")
    )
    store.commit(replace(IMPUTED_RATINGS, imputed), replace(RATING_ERRORS, errors))
    return store.read(IMPUTED_RATINGS)
