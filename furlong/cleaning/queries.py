"""Cleaning jobs exposed as queries over a data directory. Jobs that write use a sandbox of that directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.cleaning import meetings, price_gate, races, runners
from furlong.schemas import HORSE_RESULTS, RACE_DETAILS, RACES
from furlong.sources.store import Store, read_tables


def clean_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, normalised meetings."""
    raw_store = Store(spark, data_dir)
    return meetings.publish_meetings(raw_store, raw_store.sandbox())


def clean_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed races with their prizes, times and entry conditions."""
    raw_store = Store(spark, data_dir)
    return races.publish_races(raw_store, raw_store.sandbox())


def clean_horse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 151 typed columns for each runner, plus its raw running number."""
    raw_store = Store(spark, data_dir)
    return runners.publish_runners(raw_store, raw_store.sandbox())


def preview_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five races with the lowest IDs, joined to their raw details."""
    return races.get_race_preview(*read_tables(spark, data_dir, RACES, RACE_DETAILS))


def race_condition_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the races for each age restriction, sex restriction, race type and class."""
    return races.compute_condition_frequencies(Store(spark, data_dir).read(RACES))


def win_percent_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each cleaned career win rate."""
    return runners.win_percent_frequencies(Store(spark, data_dir).read(HORSE_RESULTS))


def strict_price_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose starting price would fail strict validation."""
    raw_store = Store(spark, data_dir)
    invalid_df = price_gate.quarantine_prices(raw_store, raw_store.sandbox())
    return price_gate.build_invalid_price_report(
        invalid_df, raw_store.read(HORSE_RESULTS)
    )


def _select_rule_features(
    spark: SparkSession, data_dir: str, rules: runners.FeatureRules
) -> DataFrame:
    raw_df = runners.with_raw_number(
        Store(spark, data_dir).read(HORSE_RESULTS, spread=True)
    )
    return runners.apply_rules(raw_df, rules).selectExpr(
        *runners.RUNNER_KEY, *rules.features
    )


def parse_runner_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each runner's place, number, barrier, age, weights, positions, margin, prices and rating."""
    return _select_rule_features(spark, data_dir, runners.result_rules())


def parse_form_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each runner's form letters into ten 0/1 flags."""
    return _select_rule_features(spark, data_dir, runners.form_flag_rules())


def parse_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each runner's 25 form records into starts, wins, seconds and thirds."""
    return _select_rule_features(spark, data_dir, runners.record_rules())


def parse_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each runner's recent finishes."""
    return _select_rule_features(spark, data_dir, runners.recent_form_rules())


def parse_earnings_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each runner's earnings into dollars and its percentages into fractions."""
    return _select_rule_features(spark, data_dir, runners.earnings_rules())


def parse_runner_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each runner's sire statistics and last race into numeric columns."""
    return _select_rule_features(spark, data_dir, runners.extra_rules())
