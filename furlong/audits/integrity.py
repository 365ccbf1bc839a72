"""Referential integrity and consistency checks for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower

from furlong.analytics.facts import (
    compute_place_counts,
    starts,
    start_and_win_aggregates,
)
from furlong.functions.dates import parse_iso_date
from furlong.functions.numbers import parse_dollars
from furlong.functions.runner import running_number
from furlong.functions.text import null_to_empty, strip
from furlong.operators.balance import skew_join
from furlong.operators.reshape import union_all
from furlong.schemas import RAW_TABLES

# Prize totals that differ by less than half a cent are treated as equal.
_PRIZE_TOLERANCE = 0.005


def orphan_audit(
    meetings: DataFrame,
    races: DataFrame,
    race_details: DataFrame,
    horse_results: DataFrame,
) -> DataFrame:
    """Find orphaned foreign keys per relationship, and races whose runners reference a different meeting.

    Child rows are aggregated by key before joining so that hot keys do not cause skew.
    """
    dfs_by_table = {
        "meetings": meetings,
        "races": races,
        "race_details": race_details,
        "horse_results": horse_results,
    }
    violations = [
        dfs_by_table[table.name]
        .groupBy(foreign_key)
        .count()
        .join(dfs_by_table[parent_table], foreign_key, "left_anti")
        .selectExpr(
            f"'{table.name}.{foreign_key}' AS link",
            f"{foreign_key} AS offending_id",
            "count",
        )
        for table in RAW_TABLES
        for foreign_key, parent_table in table.refers_to.items()
    ]
    runner_meetings = horse_results.groupBy(
        "race_id", col("meeting_id").alias("claimed")
    ).count()
    mismatches = skew_join(
        runner_meetings, races.select("race_id", "meeting_id"), "race_id"
    ).filter("NOT claimed <=> meeting_id")
    violations.append(
        mismatches.selectExpr(
            "'runner_meeting_mismatch' AS link", "race_id AS offending_id", "count"
        )
    )
    return (
        union_all(violations)
        .groupBy("link", null_to_empty("offending_id").alias("offending_id"))
        .agg(F.sum("count").alias("row_count"))
    )


def race_integrity_checks(horse_results: DataFrame, races: DataFrame) -> DataFrame:
    """Count the rows that fail an integrity check, per race and issue.

    The issues are ``no_winner``, ``place_gap``, ``shared_barrier``, ``shared_horse``, ``shared_number``,
    ``abandoned_with_runners`` and ``surface_mismatch``. A dead heat (1, 1, 3) does not count as a gap.
    """
    runners = starts(horse_results)
    race_level_issues = (
        runners.groupBy("race_id")
        .agg(*start_and_win_aggregates())
        .join(races, "race_id", "full")
        .selectExpr(
            "race_id",
            """stack(3,
                'no_winner', if(wins = 0, starts, 0),
                'abandoned_with_runners', if(is_abandoned, starts, 0),
                'surface_mismatch', bigint(coalesce(track_type, '') != coalesce(track_condition_surface, ''))
            ) AS (issue, offenders)""",
        )
    )
    unique_columns = [
        col("barrier").cast("string").alias("shared_barrier"),
        col("horse").alias("shared_horse"),
        running_number("raw_number").cast("string").alias("shared_number"),
    ]
    uniqueness_issues = (
        runners.unpivot("race_id", unique_columns, "issue", "value")
        .groupBy("race_id", "issue", "value")
        .agg(count("value").alias("offenders"))
        .filter("offenders > 1")
        .drop("value")
    )
    place_gaps = compute_place_counts(runners).filter("place != ahead + 1")
    return (
        union_all(
            [
                race_level_issues,
                uniqueness_issues,
                place_gaps.selectExpr(
                    "race_id", "'place_gap' AS issue", "tied AS offenders"
                ),
            ]
        )
        .filter("offenders > 0")
        .groupBy("race_id", "issue")
        .agg(F.sum("offenders").alias("offenders"))
    )


def prize_reconciliation(
    meetings: DataFrame, races: DataFrame, race_details: DataFrame
) -> DataFrame:
    """Reconcile each meeting's prize total from the feed with the sum of its race prizes from the pages."""
    prize_totals = (
        races.join(race_details, "race_id", "left")
        .select("meeting_id", parse_dollars("total_prize").alias("prize"))
        .groupBy("meeting_id")
        .agg(
            expr("count(*) AS races"),
            expr("count(prize) AS priced"),
            expr("sum(prize) AS race_total"),
        )
    )
    return meetings.join(prize_totals, "meeting_id", "left").selectExpr(
        "meeting_id",
        "meeting_total_prize AS declared_total",
        "coalesce(races, 0) AS race_count",
        "coalesce(priced, 0) AS priced_races",
        "race_total",
        f"""CASE WHEN coalesce(nanvl(meeting_total_prize, 0), 0) <= 0 THEN 'undeclared'
                 WHEN races IS NULL OR priced < races THEN 'incomplete'
                 WHEN abs(meeting_total_prize - race_total) < {_PRIZE_TOLERANCE} THEN 'match'
                 ELSE 'mismatch' END AS status""",
    )


def duplicate_meetings(meetings: DataFrame, horse_results: DataFrame) -> DataFrame:
    """Find meetings with the same venue and day. ``keep_id`` identifies the one with the most runners."""
    group_keys = ["venue_key", "day"]
    runner_counts = horse_results.groupBy("meeting_id").agg(
        count("*").alias("runner_count")
    )
    candidates = (
        meetings.select(
            "meeting_id",
            lower(strip("name")).alias("venue_key"),
            parse_iso_date("date_utc").alias("day"),
        )
        .filter("venue_key != '' AND day IS NOT NULL")
        .join(runner_counts, "meeting_id", "left")
        .fillna(0, subset=["runner_count"])
    )
    groups = candidates.groupBy(*group_keys).agg(
        expr("count(*) AS group_size"),
        expr("min_by(meeting_id, struct(-runner_count, meeting_id)) AS keep_id"),
    )
    duplicates = skew_join(candidates, groups.filter("group_size > 1"), group_keys)
    return duplicates.select(
        "meeting_id", *group_keys, "group_size", "runner_count", "keep_id"
    )
