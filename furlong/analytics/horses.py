"""Horse career analysis: point-in-time form, campaigns, stable history and earnings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    lag,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from furlong.analytics.facts import (
    START_ORDER,
    join_dated_meetings,
    starts,
    start_and_win_aggregates,
)
from furlong.analytics.history import DailyHistory
from furlong.functions.numbers import parse_dollars
from furlong.operators.balance import skew_join
from furlong.operators.ordered import OrderedGroups
from furlong.sources.scratch import checkpoint

# A break of twelve weeks or more is a spell, and the next start is "first up".
SPELL_DAYS = 84

_PRIZE_COLUMN_BY_PLACE = {1: "first_prize", 2: "second_prize", 3: "third_prize"}


def _get_dated_starts(horse_results_df: DataFrame, meetings_df: DataFrame) -> DataFrame:
    return join_dated_meetings(
        starts(horse_results_df).filter("horse IS NOT NULL"), meetings_df
    )


def compute_form_history(
    horse_results_df: DataFrame, meetings_df: DataFrame
) -> DataFrame:
    """Return each dated start with its horse's record, using only strictly earlier days to avoid data leakage."""
    starts_df = checkpoint(
        _get_dated_starts(horse_results_df, meetings_df).select(
            *START_ORDER, "horse", "venue", "place", "won"
        )
    )
    career_history = DailyHistory("horse")
    venue_history = DailyHistory("horse", "venue")
    horse_days_df = starts_df.groupBy("horse", "day").agg(
        *start_and_win_aggregates(),
        expr("count_if(place BETWEEN 1 AND 3) AS top3"),
        expr("count(place) AS placed"),
        expr("sum(place) AS places"),
    )
    career_stats_df = horse_days_df.select(
        "horse",
        "day",
        career_history.total("starts").alias("prior_starts"),
        career_history.total("wins").alias("prior_wins"),
        career_history.total("top3").alias("prior_top3"),
        career_history.days_since("starts").alias("days_since_run"),
        career_history.days_since("wins").alias("days_since_win"),
        try_divide(
            career_history.recent("places", 365), career_history.recent("placed", 365)
        ).alias("mean_place_365"),
    )
    venue_days_df = (
        starts_df.filter("venue IS NOT NULL").groupBy("horse", "venue", "day").count()
    )
    venue_stats_df = venue_days_df.select(
        "horse", "venue", "day", venue_history.total("count").alias("venue_starts")
    )
    joined_df = skew_join(
        skew_join(starts_df, career_stats_df, ["horse", "day"]),
        venue_stats_df,
        ["horse", "venue", "day"],
        "left",
    )
    return joined_df.selectExpr(
        "race_id",
        "raw_number",
        "horse",
        "day",
        "prior_starts",
        "prior_wins",
        "prior_top3",
        "coalesce(venue_starts, 0) AS venue_starts",
        "days_since_run",
        "days_since_win",
        "mean_place_365",
    )


def compute_campaigns(
    horse_results_df: DataFrame, meetings_df: DataFrame, spell_days: int = SPELL_DAYS
) -> DataFrame:
    """Return one row per campaign (a horse's starts between spells) with its first-up place and preceding rest days."""
    horse_days_df = (
        _get_dated_starts(horse_results_df, meetings_df)
        .groupBy("horse", "day")
        .agg(
            *start_and_win_aggregates(),
            expr("min(struct(race_id, raw_number, place)).place AS opening_place"),
        )
    )
    horse_window = Window.partitionBy("horse").orderBy("day")
    return (
        horse_days_df.withColumn(
            "rest_days", datediff("day", lag("day").over(horse_window))
        )
        .withColumn(
            "campaign",
            (count_if(col("rest_days") >= spell_days).over(horse_window) + 1).cast(
                "int"
            ),
        )
        .groupBy("horse", "campaign")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("starts").alias("starts"),
            F.sum("wins").alias("wins"),
            min_by("opening_place", "day").alias("first_up_place"),
            min_by("rest_days", "day").alias("rest_days"),
        )
    )


def stable_history(horse_results_df: DataFrame, meetings_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per horse and unbroken period with a trainer, valid until the next begins."""
    starts_df = _get_dated_starts(horse_results_df, meetings_df).filter(
        "trainer IS NOT NULL"
    )
    trainer_changed = expr("NOT previous.trainer <=> trainer")
    return (
        OrderedGroups.by(
            starts_df.select("horse", *START_ORDER, "trainer", "won"),
            ["horse"],
            START_ORDER,
        )
        .with_neighbours("trainer", "day")
        .with_running_total("period", trainer_changed.cast("int"))
        .rows()
        .groupBy("horse", col("period").cast("int").alias("period"), "trainer")
        .agg(
            F.max(when(trainer_changed, col("previous.trainer"))).alias(
                "previous_trainer"
            ),
            F.min("day").alias("valid_from"),
            expr(
                "max(if(following.trainer != trainer, following.day, NULL)) AS valid_to"
            ),
            *start_and_win_aggregates(),
        )
    )


def earnings(
    horse_results_df: DataFrame, race_details_df: DataFrame, meetings_df: DataFrame
) -> DataFrame:
    """Compute prize money per horse and season, with a running career total.

    Runners in a dead heat split the combined prizes for the places they occupy.
    """
    starts_df = starts(horse_results_df)
    paid_places_df = (
        starts_df.filter(col("place") <= max(_PRIZE_COLUMN_BY_PLACE))
        .groupBy("race_id", "place")
        .count()
    )
    prize_pool = sum(
        zeroifnull(
            when(
                expr(f"{place} BETWEEN place AND place + count - 1"),
                parse_dollars(prize_column),
            )
        )
        for place, prize_column in _PRIZE_COLUMN_BY_PLACE.items()
    )
    prize_share = (prize_pool / col("count")).alias("share")
    prize_shares_df = paid_places_df.join(race_details_df, "race_id").select(
        "race_id", "place", prize_share
    )
    start_earnings_df = skew_join(
        starts_df.filter("horse IS NOT NULL"),
        prize_shares_df,
        ["race_id", "place"],
        "left",
    )
    return (
        join_dated_meetings(start_earnings_df, meetings_df)
        .groupBy("horse", "season")
        .agg(expr("count(*) AS starts"), expr("coalesce(sum(share), 0D) AS earnings"))
        .withColumn(
            "career_earnings",
            F.sum("earnings").over(Window.partitionBy("horse").orderBy("season")),
        )
    )
