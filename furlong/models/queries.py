"""Queries that run the models on a directory of tables. Fitted models are saved in a sandbox of that directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.models import (
    effects,
    ratings,
    running_styles,
    value_bets,
    win_probability,
    winning_time,
)
from furlong.schemas import HORSE_RESULTS
from furlong.sources.store import Store, read_tables


def connection_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ``merit`` of each horse, jockey and trainer, controlling for the other two."""
    return effects.connection_effects(*read_tables(spark, data_dir, HORSE_RESULTS))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of every runner after the cutoff, using a model trained on earlier races."""
    return win_probability.backtest(Store(spark, data_dir).sandbox())


def backtest_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every start since 2020 with its win probability, bet and cumulative profit.

    Probabilities come from a model trained on earlier seasons.
    """
    return value_bets.backtest(Store(spark, data_dir).sandbox())


def winning_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winning time of every race after the cutoff, using a model trained on earlier races."""
    return winning_time.backtest(Store(spark, data_dir).sandbox())


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every start with its rating, imputing missing values."""
    return ratings.impute_ratings(Store(spark, data_dir).sandbox())


def running_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster horses into four running styles."""
    return running_styles.running_styles(*read_tables(spark, data_dir, HORSE_RESULTS))
