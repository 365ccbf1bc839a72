"""Typed views of starts, meeting days and races, shared by the analyses.

These are plain projections, so Spark can prune the columns that a query doesn't use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from furlong.functions import runner
from furlong.functions.dates import parse_iso_date, season_of
from furlong.functions.numbers import parse_dollars, integer, number, ordinal
from furlong.functions.race import parse_clock_seconds, going, parse_race_condition
from furlong.functions.text import fold_case
from furlong.operators.balance import skew_join
from furlong.operators.ordered import max_group_size, with_group_totals

# Sort key for a horse's or a trainer's starts; ids and numbers are compared as strings.
START_ORDER = ["day", "race_id", "raw_number"]


def starts(horse_results_df: DataFrame, *raw_columns: str) -> DataFrame:
    """Return one row per runner per race. Names are case-folded; ``won`` includes dead heats and is never null."""
    columns = {
        "raw_number": col("running_number"),
        "horse": fold_case("name"),
        **{name: fold_case(name) for name in ("trainer", "jockey", "sire", "dam")},
        "place": ordinal("finish_position"),
        "pos_400": ordinal("position_400m"),
        "pos_800": ordinal("position_800m"),
        "barrier": integer("barrier"),
        "rating": number("rating"),
        "price": runner.price("sp"),
    }
    typed_df = horse_results_df.withColumns(columns)
    return typed_df.selectExpr(
        "meeting_id", "race_id", *columns, "place <=> 1 AS won", *raw_columns
    )


def meeting_days(meetings_df: DataFrame) -> DataFrame:
    """Return one row per meeting with its location, ``day`` and ``season``; the last two are null without a valid date."""
    return meetings_df.withColumn("day", parse_iso_date("date_utc")).select(
        "meeting_id",
        "day",
        season_of("day").alias("season"),
        fold_case("name").alias("venue"),
        fold_case("state").alias("state"),
        fold_case("rail_position").alias("rail"),
    )


def with_meeting_columns(df: DataFrame, meetings_df: DataFrame) -> DataFrame:
    """Left join the ``meeting_days`` columns on ``meeting_id``; they are null for unmatched rows."""
    return skew_join(df, meeting_days(meetings_df), "meeting_id", "left")


def join_dated_meetings(df: DataFrame, meetings_df: DataFrame) -> DataFrame:
    """Like ``with_meeting_columns``, but keep only rows whose meeting has a valid date."""
    return skew_join(
        df, meeting_days(meetings_df).filter("day IS NOT NULL"), "meeting_id"
    )


def build_race_facts(
    races_df: DataFrame, race_details_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Return one row per race with its distance, going, class, total prize and winning time in seconds."""
    parsed_races_df = races_df.select(
        "race_id",
        "meeting_id",
        "distance",
        expr("is_abandoned IS TRUE AS is_abandoned"),
        going("track_condition_overall").alias("going"),
        parse_race_condition("event_class", "race_class").alias("race_class"),
    )
    parsed_details_df = race_details_df.select(
        "race_id",
        parse_dollars("total_prize").alias("total_prize"),
        parse_clock_seconds("winning_time").alias("winning_time"),
    )
    return parsed_races_df.join(parsed_details_df, "race_id", how)


def start_and_win_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``starts`` and ``wins``."""
    return [expr("count(*) AS starts"), expr("count_if(won) AS wins")]


def with_field_size(starts_df: DataFrame) -> DataFrame:
    """Add ``field_size``, the number of starts in each row's race. Expects all the starts of each race."""
    return skew_join(
        starts_df,
        starts_df.groupBy("race_id").agg(expr("count(*) AS field_size")),
        "race_id",
    )


def compute_place_counts(
    df: DataFrame,
    race_keys: Sequence[str] = ("race_id",),
    max_race_rows: int | None = None,
) -> DataFrame:
    """For each race and place, count the rows ``tied`` on that place, ``ahead`` of it and ``behind`` it.

    ``max_race_rows`` is computed from the data unless the caller passes a cheaper upper bound.
    """
    place_counts_df = (
        df.filter("place IS NOT NULL")
        .groupBy(*race_keys, "place")
        .agg(expr("count(*) AS tied"))
    )
    totals_df = with_group_totals(
        place_counts_df,
        race_keys,
        "place",
        ["tied"],
        max_group_size(df, race_keys) if max_race_rows is None else max_race_rows,
    )
    return totals_df.selectExpr(
        *race_keys,
        "place",
        "tied",
        "through - tied AS ahead",
        "all_tied - through AS behind"
    )
