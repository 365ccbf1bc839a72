"""Race cleaning: join races to their details and parse prizes, times and entry conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, lower, nullif, row_number

from furlong.cleaning.blanks import blanks_to_null
from furlong.functions.dates import parse_iso_timestamp
from furlong.functions.numbers import parse_dollars
from furlong.functions.race import (
    CONDITION_PATTERNS,
    parse_clock_seconds,
    parse_race_condition,
    parse_sectional_metres,
    parse_sectional_seconds,
)
from furlong.schemas import RACE_DETAILS, RACES, Table, build_schema
from furlong.sources.store import Store, TableWrite, replace

CLEAN_RACES = Table(
    "clean_races",
    build_schema(
        """race_id, meeting_id, slug, event_number, name, distance int, event_class, group_type, track_type,
        start_time timestamp, end_time timestamp, track_condition_overall, track_condition_rating,
        is_abandoned boolean, place_winners int, total_prize double, first_prize double, second_prize double,
        third_prize double, winning_time double, sectional_time double, track_rail_info,
        sectional_distance int""",
        *CONDITION_PATTERNS,
    ),
    RACES.key,
)

CONDITION_FREQUENCIES = Table(
    "race_condition_frequencies",
    build_schema("field, value, race_count bigint, position int"),
    ["field", "value"],
)

_LOWERCASE_COLUMNS = ["name", "group_type", "track_type", "track_rail_info"]
_PRIZE_COLUMNS = ["total_prize", "first_prize", "second_prize", "third_prize"]


def join_race_details(races_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Left-join races to their raw details and convert blanks to null."""
    return blanks_to_null(races_df.join(details_df, "race_id", "left"))


def get_race_preview(
    races_df: DataFrame, details_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return a deterministic preview of the races with the lowest IDs, applying the limit before the join."""
    preview_df = races_df.orderBy("race_id").limit(limit)
    preview_details_df = details_df.join(
        broadcast(preview_df.select("race_id")), "race_id", "left_semi"
    )
    return join_race_details(preview_df, preview_details_df).orderBy("race_id")


def with_conditions(races_df: DataFrame) -> DataFrame:
    """Add the age restriction, sex restriction, race type and class parsed from ``event_class``."""
    return races_df.withColumns(
        {name: parse_race_condition("event_class", name) for name in CONDITION_PATTERNS}
    )


def clean_races(races_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return one typed row per race. The surface column is dropped because it duplicates ``track_type``."""
    typed_df = join_race_details(races_df, details_df).withColumns(
        {
            **{name: lower(name) for name in _LOWERCASE_COLUMNS},
            **{name: parse_dollars(name) for name in _PRIZE_COLUMNS},
            "start_time": parse_iso_timestamp("start_time"),
            "end_time": parse_iso_timestamp("end_time"),
            "track_condition_overall": nullif("track_condition_overall", lit("N/A")),
            "winning_time": parse_clock_seconds("winning_time"),
            "sectional_time": parse_sectional_seconds("sectional_time"),
            "sectional_distance": parse_sectional_metres("sectional_time"),
        }
    )
    return with_conditions(typed_df).to(CLEAN_RACES.schema)


def compute_condition_frequencies(races_df: DataFrame) -> DataFrame:
    """Count the races for each value of each condition, ranked by descending frequency.

    Each distinct ``event_class`` is parsed once. The ranking window is bounded by the tokens the patterns can produce.
    """
    class_counts_df = races_df.groupBy("event_class").count()
    frequency_window = Window.partitionBy("field").orderBy(desc("race_count"), "value")
    return (
        with_conditions(class_counts_df)
        .unpivot("count", list(CONDITION_PATTERNS), "field", "value")
        .groupBy("field", "value")
        .agg(F.sum("count").alias("race_count"))
        .withColumn("position", row_number().over(frequency_window))
    )


def prepare_race_writes(raw_store: Store) -> list[TableWrite]:
    """Return uncommitted writes for the clean races table and the condition frequency report."""
    races_df = raw_store.read(RACES)
    return [
        replace(CLEAN_RACES, clean_races(races_df, raw_store.read(RACE_DETAILS))),
        replace(CONDITION_FREQUENCIES, compute_condition_frequencies(races_df)),
    ]


def publish_races(raw_store: Store, clean_store: Store) -> DataFrame:
    """Overwrite the clean races table and the condition frequency report, and return the clean races."""
    clean_store.commit(*prepare_race_writes(raw_store))
    return clean_store.read(CLEAN_RACES)
