"""Predict each runner's win probability from pre-race form, without using prices.

A logistic regression is trained on features centred on the field mean. The predicted odds are
then normalised to sum to 1 within each race.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    zip_with,
)

from furlong.functions.runner import price
from furlong.models.training import (
    CUTOFF,
    FORM_FEATURES,
    load_model,
    runner_form,
    save_model,
    log_scale_features,
    with_field_means,
    with_feature_vector,
)
from furlong.operators.balance import skew_join
from furlong.schemas import HORSE_RESULTS, MEETINGS
from furlong.sources.scratch import checkpoint, stage
from furlong.sources.store import Store

MODEL_NAME = "win_probability"

_FEATURES = {**FORM_FEATURES, "official_rating": "nullif(rating, 0)", "draw": "barrier"}

# Log odds are clipped to this magnitude so that no probability underflows to 0.
_MAX_LOG_ODDS = 30.0

_CARD_COLUMNS = ["race_id", "raw_number", "day", "season", "price", "won"]


def race_cards(
    store: Store,
    cutoff: date = CUTOFF,
    field: Sequence[str] = ("race_id", "is_training"),
) -> DataFrame:
    """Return every dated start with its ``features``, ``won`` label and ``is_training`` flag (before the cutoff).

    Features are mean-centred within each ``field`` group. ``price`` is passed through but is not a feature.
    """
    form = runner_form(
        store.read(HORSE_RESULTS, spread=True).withColumn("price", price("sp")),
        store.read(MEETINGS),
    )
    labelled = form.withColumns(
        {"won": expr("finish_position <=> 1"), "is_training": col("day") < cutoff}
    )
    cards = stage(
        labelled.filter("day IS NOT NULL").selectExpr(
            *_CARD_COLUMNS, "is_training", *log_scale_features(_FEATURES)
        )
    )
    with_means = with_field_means(cards, field, list(_FEATURES))
    centred = with_feature_vector(
        with_means, [f"{name} - field_{name}" for name in _FEATURES]
    )
    return centred.select(*_CARD_COLUMNS, "is_training", "features")


def fit(cards: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model, or return None if the training data lacks winners or losers."""
    examples = checkpoint(cards.selectExpr("features", "double(won) AS label"))
    if examples.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)


def with_odds(cards: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace each start's features with its predicted win ``odds``. Without a model, all odds are equal."""
    if model is None:
        return cards.select(*_CARD_COLUMNS, lit(1.0).alias("odds"))
    # A newly fitted model references its session, so its ``transform`` cannot be serialised into a task.
    terms = zip_with(
        vector_to_array("features"),
        lit(model.coefficients.toArray().tolist()),
        lambda x, w: x * w,
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return cards.select(*_CARD_COLUMNS, exp(clipped).alias("odds"))


def normalise_odds(scored: DataFrame, race_key: Sequence[str]) -> DataFrame:
    """Normalise ``odds`` to a ``win_probability`` that sums to 1 within each race."""
    scored = checkpoint(scored)
    odds_totals = scored.groupBy(*race_key).agg(F.sum("odds").alias("book"))
    return skew_join(scored, odds_totals, race_key).selectExpr(
        "* EXCEPT (odds, book)", "odds / book AS win_probability"
    )


def train(store: Store, cards: DataFrame) -> None:
    """Fit and save the model if the training data contains both classes."""
    if model := fit(cards):
        save_model(store, MODEL_NAME, model)


def score(store: Store, cards: DataFrame) -> DataFrame:
    """Predict ``win_probability`` with the saved model. Without one, probabilities are uniform within each race."""
    scored = with_odds(cards, load_model(store, MODEL_NAME, LogisticRegressionModel))
    return normalise_odds(scored.drop("season", "price"), ["race_id"])


def backtest(store: Store, cutoff: date = CUTOFF) -> DataFrame:
    """Train on starts before the cutoff and score those on or after it."""
    cards = race_cards(store, cutoff)
    train(store, cards.filter("is_training"))
    return score(store, cards.filter("NOT is_training"))
