"""Collateral form: how the rivals from a horse's previous race have performed since.

A horse has no starts between its previous race and the current one, so the result depends only on the previous race
and the current day. This avoids a pairwise join of horses to rivals. Each race gets a daily timeline of its runners'
later results, ending when the last of them runs again, and each start joins to it on previous race and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, lead

from furlong.analytics.facts import (
    join_dated_meetings,
    starts,
    start_and_win_aggregates,
)
from furlong.analytics.history import DailyHistory
from furlong.operators.balance import skew_join
from furlong.sources.scratch import stage

_PREVIOUS_RACE_COLUMNS = ["previous_race_id", "previous_day"]
_RIVAL_COUNT_COLUMNS = [
    "rivals",
    "rivals_run",
    "rivals_won",
    "rival_starts",
    "rival_wins",
]

# Bucket size for the range join: a race only joins to horse-days in the date buckets that its timeline overlaps.
_DATE_BUCKET_DAYS = 128


def _aggregate_horse_days(starts_df: DataFrame) -> DataFrame:
    """Aggregate ``starts`` and ``wins`` per horse and day, adding the previous race and the next start and win dates."""
    horse_days_df = starts_df.groupBy("horse", "day").agg(
        *start_and_win_aggregates(), F.max("race_id").alias("last_race_id")
    )
    desc_window = Window.partitionBy("horse").orderBy(desc("day"))
    later_days_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return horse_days_df.withColumns(
        {
            "previous_race_id": lead("last_race_id").over(desc_window),
            "previous_day": lead("day").over(desc_window),
            "next_day": lag("day").over(desc_window),
            "next_win_day": F.min(expr("if(wins > 0, day, NULL)")).over(
                later_days_window
            ),
        }
    )


def _date_bucket_sql(date_column: str) -> str:
    return f"floor(unix_date({date_column}) / {_DATE_BUCKET_DAYS})"


def _build_rival_timelines(starts_df: DataFrame, horse_days_df: DataFrame) -> DataFrame:
    """Compute ``_RIVAL_COUNT_COLUMNS`` per race and later ``day`` on which one of its horses runs, as of the day before."""
    entrants_df = skew_join(
        starts_df.select("race_id", "day", "horse").distinct(),
        horse_days_df,
        ["horse", "day"],
    ).selectExpr(
        "race_id AS previous_race_id",
        "day AS previous_day",
        "horse",
        "next_day",
        "next_win_day",
    )
    entrants_df = stage(entrants_df)
    race_summary_df = entrants_df.groupBy(*_PREVIOUS_RACE_COLUMNS).agg(
        expr("count(*) - 1 AS rivals"), expr("max(next_day) AS horizon")
    )
    entrant_buckets_df = skew_join(
        entrants_df.filter("next_day IS NOT NULL"),
        race_summary_df,
        _PREVIOUS_RACE_COLUMNS,
    ).selectExpr(
        *_PREVIOUS_RACE_COLUMNS,
        "horse",
        "horizon",
        f"explode(sequence({_date_bucket_sql('next_day')}, {_date_bucket_sql('horizon')})) AS stretch",
    )
    bucketed_days_df = horse_days_df.selectExpr(
        "horse", "day", "starts", "wins", f"{_date_bucket_sql('day')} AS stretch"
    )
    later_results_df = skew_join(
        entrant_buckets_df, bucketed_days_df, ["horse", "stretch"]
    ).filter("day > previous_day AND day < horizon")
    events_df = (
        race_summary_df.selectExpr(
            *_PREVIOUS_RACE_COLUMNS, "previous_day", "rivals", "0", "0", "0", "0"
        )
        .union(
            entrants_df.selectExpr(
                *_PREVIOUS_RACE_COLUMNS, "next_day", "0", "1", "0", "0", "0"
            )
        )
        .union(
            entrants_df.selectExpr(
                *_PREVIOUS_RACE_COLUMNS, "next_win_day", "0", "0", "1", "0", "0"
            )
        )
        .union(
            later_results_df.selectExpr(
                *_PREVIOUS_RACE_COLUMNS, "day", "0", "0", "0", "starts", "wins"
            )
        )
        .toDF(*_PREVIOUS_RACE_COLUMNS, "day", *_RIVAL_COUNT_COLUMNS)
        .filter("day IS NOT NULL")
    )
    daily_df = events_df.groupBy(*_PREVIOUS_RACE_COLUMNS, "day").agg(
        *[F.sum(name).alias(name) for name in _RIVAL_COUNT_COLUMNS]
    )
    return daily_df.withColumns(
        {
            name: DailyHistory(*_PREVIOUS_RACE_COLUMNS).total(name)
            for name in _RIVAL_COUNT_COLUMNS
        }
    )


def compute_collateral_form(
    horse_results_df: DataFrame, meetings_df: DataFrame
) -> DataFrame:
    """Return each dated start of a named horse with its previous race and the number of ``rivals`` in that race.

    The previous race is the one on the horse's latest earlier day, with ties broken by highest race id.
    ``rival_starts`` and ``rival_wins`` count the rivals' starts and wins strictly between the two days;
    ``rivals_run`` and ``rivals_won`` count the rivals with at least one such start or win.
    """
    named_starts_df = join_dated_meetings(starts(horse_results_df), meetings_df).filter(
        "horse IS NOT NULL"
    )
    starts_df = stage(
        named_starts_df.select("race_id", "raw_number", "horse", "day", "won")
    )
    horse_days_df = stage(_aggregate_horse_days(starts_df))
    with_previous_race_df = skew_join(
        starts_df.drop("won"),
        horse_days_df.select("horse", "day", *_PREVIOUS_RACE_COLUMNS),
        ["horse", "day"],
    )
    return skew_join(
        with_previous_race_df,
        _build_rival_timelines(starts_df, horse_days_df),
        [*_PREVIOUS_RACE_COLUMNS, "day"],
        "left",
    ).fillna(0, subset=_RIVAL_COUNT_COLUMNS)
