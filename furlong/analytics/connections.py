"""Performance statistics for trainers, jockeys and sires."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    max_by,
    rank,
    row_number,
    try_divide,
)

from furlong.analytics.facts import (
    START_ORDER,
    join_dated_meetings,
    starts,
    start_and_win_aggregates,
)
from furlong.analytics.history import DailyHistory
from furlong.functions.race import going
from furlong.operators.balance import skew_join
from furlong.sources.scratch import checkpoint

_GOINGS = {"dry": ["firm", "good"], "wet": ["soft", "heavy"]}

_FORM_STARTS = 100


def _count_recent_wins(starts_df: DataFrame) -> DataFrame:
    """For each trainer and day, count the wins in the last ``_FORM_STARTS`` starts before that day.

    The lookback never needs more than that many starts from a single day, so each day's earlier starts are
    filtered out map-side. A trainer's window partition then grows only with the number of days.
    """
    latest_first_window = Window.partitionBy("trainer", "day").orderBy(
        desc("race_id"), desc("raw_number")
    )
    latest_starts_df = starts_df.withColumn(
        "back", row_number().over(latest_first_window)
    ).filter(col("back") <= _FORM_STARTS)
    trainer_window = Window.partitionBy("trainer").orderBy(*START_ORDER)
    prior_wins, wins_before_lookback = (
        count_if("won").over(
            trainer_window.rowsBetween(Window.unboundedPreceding, -offset)
        )
        for offset in (1, _FORM_STARTS + 1)
    )
    return (
        latest_starts_df.withColumn("recent_wins", prior_wins - wins_before_lookback)
        .groupBy("trainer", "day")
        .agg(max_by("recent_wins", "back").alias(f"wins_last_{_FORM_STARTS}"))
    )


def compute_trainer_form(
    horse_results_df: DataFrame, meetings_df: DataFrame
) -> DataFrame:
    """Return each dated start with its trainer's results over the 30 days, 365 days and 100 starts before that day."""
    dated_starts_df = join_dated_meetings(
        starts(horse_results_df).filter("trainer IS NOT NULL"), meetings_df
    )
    starts_df = checkpoint(dated_starts_df.select(*START_ORDER, "trainer", "won"))
    history = DailyHistory("trainer")
    rolling_totals = [
        history.recent(name, days).alias(f"{name}_{days}")
        for days in (30, 365)
        for name in ("starts", "wins")
    ]
    form_df = (
        starts_df.groupBy("trainer", "day")
        .agg(*start_and_win_aggregates())
        .select("trainer", "day", *rolling_totals)
        .withColumn("strike_rate_365", try_divide("wins_365", "starts_365"))
        .join(_count_recent_wins(starts_df), ["trainer", "day"])
    )
    return skew_join(
        starts_df.select("race_id", "raw_number", "trainer", "day"),
        form_df,
        ["trainer", "day"],
    )


def jockey_premiership(
    horse_results_df: DataFrame, meetings_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top winning jockeys per state and season, ranked by wins, then seconds, then thirds."""
    placings = {"wins": 1, "seconds": 2, "thirds": 3}
    rank_window = Window.partitionBy("state", "season").orderBy(*map(desc, placings))
    return (
        join_dated_meetings(starts(horse_results_df), meetings_df)
        .filter("jockey IS NOT NULL AND state IS NOT NULL")
        .groupBy("state", "season", "jockey")
        .agg(
            expr("count(*) AS rides"),
            *[
                expr(f"count_if(place = {place}) AS {name}")
                for name, place in placings.items()
            ],
        )
        .filter("wins > 0")
        .withColumn("standing", rank().over(rank_window))
        .filter(col("standing") <= top_n)
        .selectExpr(
            "state",
            "season",
            "jockey",
            "standing",
            "rides",
            *placings,
            "wins / rides AS strike_rate",
        )
    )


def trainer_jockey_returns(horse_results_df: DataFrame) -> DataFrame:
    """Compute each trainer-jockey pair's level-stakes return and its strike rate versus the trainer's other jockeys."""
    starts_df = starts(horse_results_df).filter(
        "trainer IS NOT NULL AND jockey IS NOT NULL"
    )
    pair_stats_df = starts_df.groupBy("trainer", "jockey").agg(
        *start_and_win_aggregates(),
        expr("count(price) AS priced_starts"),
        expr("avg(price * int(won)) AS return_per_unit"),
    )
    trainer_totals_df = starts_df.groupBy("trainer").agg(
        expr("count(*) AS all_starts"), expr("count_if(won) AS all_wins")
    )
    return skew_join(pair_stats_df, trainer_totals_df, "trainer").selectExpr(
        "trainer",
        "jockey",
        "starts",
        "wins",
        "wins / starts AS strike_rate",
        "try_divide(all_wins - wins, all_starts - starts) AS other_strike_rate",
        "priced_starts",
        "return_per_unit",
    )


def sire_going_record(horse_results_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Aggregate each sire's progeny results on dry and wet ground; ``wet_index`` > 1 means a higher wet win rate."""
    goings_df = races_df.select(
        "race_id", going("track_condition_overall").alias("going")
    )
    ground_aggregates = []
    for ground, going_values in _GOINGS.items():
        matches_ground = col("going").isin(going_values)
        ground_aggregates.append(count_if(matches_ground).alias(f"{ground}_starts"))
        ground_aggregates.append(
            count_if(matches_ground & col("won")).alias(f"{ground}_wins")
        )
    wet_rate = try_divide("wet_wins", "wet_starts")
    dry_rate = try_divide("dry_wins", "dry_starts")
    return (
        skew_join(
            starts(horse_results_df).filter("sire IS NOT NULL"),
            goings_df,
            "race_id",
            "left",
        )
        .groupBy("sire")
        .agg(
            count_distinct("horse").alias("progeny"),
            *start_and_win_aggregates(),
            *ground_aggregates,
        )
        .withColumn("wet_index", try_divide(wet_rate, dry_rate))
    )
