"""Runner features for analysis and modelling."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from furlong.analytics.facts import with_meeting_columns, build_race_facts, starts
from furlong.cleaning.runners import RUNNER_KEY, parse_numeric_form
from furlong.operators.balance import skew_join
from furlong.operators.ordered import max_group_size, with_group_totals
from furlong.schemas import (
    HORSE_RESULTS,
    MEETINGS,
    RACE_DETAILS,
    RACES,
    Table,
    build_schema,
)
from furlong.sources.store import Store

RUNNER_FEATURES = Table(
    "runner_features",
    build_schema(
        """race_id, raw_number, horse, trainer, jockey, day date, venue, race_distance int, going, race_class,
        total_prize double, place int, price double, field_size int, rating double, rating_edge double,
        price_rank int, market_probability double"""
    ),
    RUNNER_KEY,
)

CORRELATED_FEATURES = (
    """finish_position barrier age adjusted_weight sp rating pos_400 career_starts
    career_wins win_percent avg_earn last10_wavg_pos""".split()
)


def _rank_prices(starts_df: DataFrame) -> DataFrame:
    """Return one row per race and price (including null) with the price rank and race-level aggregates."""
    aggregates = {
        "priced": "count(price)",
        "runners": "count(*)",
        "rated": "count_if(rating > 0)",
        "ratings": "sum(if(rating > 0, rating, 0))",
        "implied": "zeroifnull(count(*) / price)",
    }
    price_totals_df = starts_df.groupBy("race_id", "price").agg(
        *[F.expr(expr).alias(name) for name, expr in aggregates.items()]
    )
    return with_group_totals(
        price_totals_df,
        ["race_id"],
        "price",
        list(aggregates),
        max_group_size(starts_df, ["race_id"]),
    ).selectExpr(
        "race_id",
        "price",
        "if(price IS NULL, NULL, through - priced + 1) AS price_rank",
        "all_runners AS field_size",
        "try_divide(all_ratings, all_rated) AS mean_rating",
        "nullif(all_implied, 0) AS overround",
    )


def runner_features(
    horse_results_df: DataFrame,
    races_df: DataFrame,
    race_details_df: DataFrame,
    meetings_df: DataFrame,
) -> DataFrame:
    """Return each start with its race and meeting attributes, and its rating and price relative to the field."""
    starts_df = starts(horse_results_df)
    ranked_df = skew_join(starts_df, _rank_prices(starts_df), ["race_id", "price"])
    race_facts_df = build_race_facts(races_df, race_details_df, "full").drop(
        "meeting_id"
    )
    joined_df = with_meeting_columns(
        skew_join(ranked_df, race_facts_df, "race_id", "left"), meetings_df
    )
    features_df = joined_df.withColumns(
        {
            "race_distance": col("distance"),
            "rating": zeroifnull("rating"),
            "rating_edge": F.expr("if(rating > 0, rating / mean_rating, NULL)"),
            "market_probability": F.expr("1 / price / overround"),
        }
    )
    return features_df.to(RUNNER_FEATURES.schema)


def publish_runner_features(store: Store) -> DataFrame:
    """Overwrite and return the store's ``runner_features`` table."""
    tables = map(store.read, (HORSE_RESULTS, RACES, RACE_DETAILS, MEETINGS))
    return store.publish(RUNNER_FEATURES, runner_features(*tables))


def compute_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of ``columns`` in one pass, using rows where both values are non-null.

    The correlation is null if there are fewer than two such rows or either column is constant across them.
    """
    column_pairs = list(combinations(sorted(columns), 2))
    value_structs = ", ".join(
        f"struct({index} AS pair, {a} AS a, {b} AS b)"
        for index, (a, b) in enumerate(column_pairs)
    )
    name_structs = ", ".join(
        f"struct('{a}' AS feature_a, '{b}' AS feature_b)" for a, b in column_pairs
    )
    correlations_df = (
        df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
        .selectExpr(f"inline(array({value_structs}))")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_rows"),
            F.expr(
                """if(min(a) < max(a) AND min(b) < max(b),
                    try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL) AS correlation"""
            ),
        )
    )
    pairs_df = df.sparkSession.tvf.posexplode(
        F.expr(f"array({name_structs})")
    ).selectExpr("pos AS pair", "col.*")
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "nanvl(correlation, NULL) AS correlation",
    )


def feature_correlations(horse_results_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations between the cleaned runner features in ``CORRELATED_FEATURES``."""
    return compute_correlations(
        parse_numeric_form(horse_results_df, records=["career"]), CORRELATED_FEATURES
    )
