"""Query entry points that run each analysis on a data directory. Any writes go to a sandbox of that directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.analytics import (
    collateral,
    connections,
    features,
    horses,
    markets,
    places,
    sketches,
    tracks,
)
from furlong.schemas import HORSE_RESULTS, MEETINGS, RACE_DETAILS, RACES
from furlong.sources.store import Store, read_tables


def runner_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its race and meeting attributes and features relative to the field."""
    return features.publish_runner_features(Store(spark, data_dir).sandbox())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between twelve cleaned runner features."""
    return features.feature_correlations(
        Store(spark, data_dir).read(HORSE_RESULTS, spread=True)
    )


def horse_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's point-in-time record before every start."""
    return horses.compute_form_history(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def collateral_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with the intervening results of the rivals from its horse's previous race."""
    return collateral.compute_collateral_form(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def horse_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each horse's starts into campaigns separated by spells."""
    return horses.compute_campaigns(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def stable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horse's trainer history as validity periods (SCD Type 2)."""
    return horses.stable_history(*read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS))


def horse_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prize money per horse and season, with a running career total."""
    return horses.earnings(
        *read_tables(spark, data_dir, HORSE_RESULTS, RACE_DETAILS, MEETINGS)
    )


def trainer_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start with its trainer's rolling form before that day."""
    return connections.compute_trainer_form(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def jockey_premiership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jockeys per state and season."""
    return connections.jockey_premiership(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def trainer_jockey_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strike rate and betting return of each trainer-jockey pair."""
    return connections.trainer_jockey_returns(
        *read_tables(spark, data_dir, HORSE_RESULTS)
    )


def sire_going_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sire's progeny results on dry and wet tracks."""
    return connections.sire_going_record(
        *read_tables(spark, data_dir, HORSE_RESULTS, RACES)
    )


def speed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each winning time against its par time and the day's track speed."""
    return tracks.speed_figures(
        *read_tables(spark, data_dir, RACES, RACE_DETAILS, MEETINGS)
    )


def barrier_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected wins for each barrier by course and distance."""
    return tracks.barrier_bias(
        *read_tables(spark, data_dir, HORSE_RESULTS, RACES, MEETINGS)
    )


def pace_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of leaders and backmarkers by course and rail position."""
    return tracks.pace_bias(*read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS))


def prize_money_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up meetings, races and prize money by season, state and venue, with subtotals."""
    return tracks.prize_money_rollup(
        *read_tables(spark, data_dir, RACES, RACE_DETAILS, MEETINGS)
    )


def form_flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strike rate and betting return with and without each form flag."""
    return markets.form_flag_returns(*read_tables(spark, data_dir, HORSE_RESULTS))


def price_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market-implied probabilities with actual wins, by price band."""
    return markets.price_calibration(*read_tables(spark, data_dir, HORSE_RESULTS))


def place_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each runner's probability of finishing in a paid place from the starting prices."""
    return places.place_chances(*read_tables(spark, data_dir, HORSE_RESULTS, RACES))


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract opening, closing and drift features from each runner's price fluctuations."""
    return markets.price_moves(*read_tables(spark, data_dir, HORSE_RESULTS))


def favourite_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns from backing every favourite."""
    return markets.favourite_returns(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def approx_distinct_horses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trainer's distinct horse count, per season and overall."""
    return sketches.estimate_distinct_horses(
        sketches.publish_stable_sketches(Store(spark, data_dir).sandbox())
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate starting price quantiles per state and season."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def approx_frequent_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trainers, jockeys and sires (heavy hitters) across all starts."""
    return sketches.find_frequent_connections(
        *read_tables(spark, data_dir, HORSE_RESULTS)
    )
