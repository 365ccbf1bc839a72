"""Track analytics: speed figures, barrier bias, pace bias and prize money."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from furlong.analytics.facts import (
    join_dated_meetings,
    with_meeting_columns,
    build_race_facts,
    starts,
    start_and_win_aggregates,
    with_field_size,
)
from furlong.operators.balance import skew_join
from furlong.operators.ordered import exact_median
from furlong.sources.scratch import checkpoint


def speed_figures(
    races: DataFrame, race_details: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Compute a speed figure for each winning time, where 100 is par and higher is faster.

    Par is the median time for the venue, distance and going. The track variant is a meeting's median
    ratio of winning time to par, and adjusts for track speed on the day.
    """
    course_keys = ["venue", "distance", "going"]
    timed_races = checkpoint(
        with_meeting_columns(build_race_facts(races, race_details), meetings)
        .filter(
            "venue IS NOT NULL AND going IS NOT NULL AND distance > 0 AND winning_time > 0"
        )
        .select("race_id", "meeting_id", *course_keys, "winning_time")
    )
    par_times = exact_median(timed_races, course_keys, "winning_time").selectExpr(
        *course_keys, "median AS par_time", "observations AS par_races"
    )
    par_ratios = checkpoint(
        skew_join(timed_races, par_times, course_keys).withColumn(
            "over_par", expr("winning_time / par_time")
        )
    )
    track_variants = exact_median(par_ratios, ["meeting_id"], "over_par").selectExpr(
        "meeting_id", "median AS track_variant"
    )
    return skew_join(par_ratios, track_variants, "meeting_id").selectExpr(
        "race_id",
        *course_keys,
        "winning_time",
        "par_time",
        "par_races",
        "track_variant",
        "100 * par_time * track_variant / winning_time AS speed_figure",
    )


def barrier_bias(
    horse_results: DataFrame, races: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Compare actual wins with the wins expected from field size, per venue, distance and barrier."""
    runners = starts(horse_results)
    expected_win_rates = (
        runners.groupBy("race_id")
        .agg(expr("count_if(won) / count(*) AS fair_share"))
        .filter("fair_share > 0")
        .join(races.select("race_id", "distance").filter("distance > 0"), "race_id")
    )
    return (
        with_meeting_columns(
            skew_join(runners.filter("barrier > 0"), expected_win_rates, "race_id"),
            meetings,
        )
        .filter("venue IS NOT NULL")
        .groupBy("venue", "distance", "barrier")
        .agg(*start_and_win_aggregates(), F.sum("fair_share").alias("expected_wins"))
        .withColumn("impact_value", expr("wins / expected_wins"))
    )


def pace_bias(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Aggregate results by venue, rail position and running style (position 800 m from the finish)."""
    running_style_sql = """
        CASE WHEN pos_800 = 1 THEN 'leader'
             WHEN 3L * pos_800 <= field_size THEN 'on_pace'
             WHEN 3L * pos_800 <= 2 * field_size THEN 'midfield'
             ELSE 'back' END AS style"""
    return (
        with_meeting_columns(with_field_size(starts(horse_results)), meetings)
        .filter("venue IS NOT NULL AND pos_800 BETWEEN 1 AND field_size")
        .groupBy(
            "venue", expr("coalesce(rail, 'unknown') AS rail"), expr(running_style_sql)
        )
        .agg(
            *start_and_win_aggregates(),
            expr("count_if(won) / count(*) AS strike_rate"),
            expr("avg(pos_800 - place) AS mean_places_gained"),
        )
    )


def prize_money_rollup(
    races: DataFrame, race_details: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Roll up meetings, races and prize money by season, state and venue, with subtotals at each ``level``.

    Abandoned races are included in the race count but excluded from prize money.
    """
    dated_races = join_dated_meetings(
        build_race_facts(races, race_details), meetings
    ).fillna("unknown", subset=["state", "venue"])
    races_by_level = dated_races.selectExpr(
        "meeting_id",
        "is_abandoned",
        "if(is_abandoned, NULL, total_prize) AS prize",
        """stack(4, 'venue', season, state, venue,
                    'state', season, state, NULL,
                    'season', season, NULL, NULL,
                    'total', NULL, NULL, NULL) AS (level, season, state, venue)""",
    )
    group_keys = ["level", "season", "state", "venue"]
    totals = races_by_level.groupBy(*group_keys).agg(
        expr("count(DISTINCT meeting_id) AS meeting_count"),
        expr("count(*) AS race_count"),
        expr("count_if(is_abandoned) AS abandoned"),
        expr("coalesce(sum(prize), 0D) AS prize_money"),
    )
    medians = exact_median(races_by_level, group_keys, "prize").selectExpr(
        *group_keys, "median AS median_prize"
    )
    return skew_join(totals, medians, group_keys, "left")
