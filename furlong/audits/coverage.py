"""Coverage audits that identify data not yet loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, row_number, unix_date

from furlong.analytics.facts import (
    START_ORDER,
    join_dated_meetings,
    with_meeting_columns,
    starts,
)
from furlong.functions.dates import parse_iso_date, month_of
from furlong.functions.runner import record_counts
from furlong.ingest.page_layouts import PAGE_KINDS
from furlong.ingest.pages import fetched_kinds
from furlong.operators.ordered import OrderedGroups
from furlong.period import FULL_HISTORY, Period


def calendar_gaps(
    meetings: DataFrame, landed_feed: DataFrame, period: Period = FULL_HISTORY
) -> DataFrame:
    """Find date ranges in ``period`` with no meetings, and count the days in each with a landed response."""
    meeting_days = meetings.select(parse_iso_date("date_utc").alias("day")).distinct()
    landed_days = landed_feed.selectExpr(
        "feed_date AS day", "true AS has_landed"
    ).distinct()
    missing_days = (
        period.days(meetings.sparkSession)
        .join(meeting_days, "day", "left_anti")
        .join(landed_days, "day", "left")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # The unpartitioned window is bounded by the number of days in the period.
    gap_id = unix_date("day") - row_number().over(Window.orderBy("day"))
    return (
        missing_days.withColumn("stretch", gap_id)
        .groupBy("stretch")
        .agg(
            expr("min(day) AS gap_start"),
            expr("max(day) AS gap_end"),
            expr("int(count(*)) AS gap_days"),
            expr("int(count(has_landed)) AS landed_days"),
        )
        .drop("stretch")
    )


def load_coverage(
    races: DataFrame,
    meetings: DataFrame,
    race_details: DataFrame,
    horse_results: DataFrame,
    landed_pages: DataFrame,
) -> DataFrame:
    """Count known races with details, with runners and still missing runners, per month and state."""
    flag_sources = {
        "has_details": race_details,
        "has_runners": horse_results,
        "has_pages": landed_pages.filter("status = 200"),
    }
    known_races = with_meeting_columns(
        races.select("race_id", "meeting_id", "is_abandoned"), meetings
    )
    for flag, source_df in flag_sources.items():
        known_races = known_races.join(
            source_df.select("race_id").distinct().withColumn(flag, lit(True)),
            "race_id",
            "left",
        )
    is_missing = "has_runners IS NULL AND is_abandoned IS NOT TRUE"
    return known_races.groupBy(
        month_of("day").alias("month"), expr("coalesce(state, 'unknown') AS state")
    ).agg(
        expr("count(*) AS race_count"),
        expr("count_if(is_abandoned) AS abandoned"),
        expr("count(has_details) AS with_details"),
        expr("count(has_runners) AS with_runners"),
        expr(f"count_if({is_missing}) AS missing"),
        expr(f"count_if({is_missing} AND has_pages) AS missing_with_pages"),
    )


def legacy_loader_races(horse_results: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Find races with rows from the legacy loader, and when their latest complete page run landed, if any.

    Legacy rows are identified by a null ``sire_all``, which that loader never stored. It also overwrote the
    runner's wet record with the sire's wet strike rate. Both can only be fixed by reloading the pages.
    """
    runner_counts = horse_results.groupBy("race_id").agg(
        expr("count(*) AS runners"),
        expr("count_if(sire_all IS NULL) AS legacy_runners"),
        expr("count_if(sire_all IS NULL AND contains(wet, '%')) AS wet_records_lost"),
    )
    complete_runs = fetched_kinds(landed_pages).dropna(
        subset=[f"{kind}_attempt" for kind in PAGE_KINDS]
    )
    reloadable_races = complete_runs.groupBy("race_id").agg(
        F.max("landed_at").alias("pages_landed_at")
    )
    return runner_counts.filter("legacy_runners > 0").join(
        reloadable_races, "race_id", "left"
    )


def career_record_gaps(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Find starts where a horse's reported career start count did not increase by exactly one.

    A larger increase indicates races missing from the store; a decrease suggests two horses share a name.
    """
    reported_starts = starts(horse_results, "career").withColumn(
        "printed_starts", get(record_counts("career"), 0)
    )
    dated_starts = join_dated_meetings(
        reported_starts.filter("horse IS NOT NULL AND printed_starts IS NOT NULL"),
        meetings,
    )
    return (
        OrderedGroups.by(
            dated_starts.select("horse", *START_ORDER, "printed_starts"),
            ["horse"],
            START_ORDER,
        )
        .with_neighbours("day", "printed_starts")
        .rows()
        .selectExpr(
            "race_id",
            "raw_number",
            "horse",
            "day",
            "previous.day AS previous_day",
            "printed_starts",
            "previous.printed_starts AS previous_starts",
            "printed_starts - previous.printed_starts - 1 AS unseen_starts",
        )
        .filter("unseen_starts != 0")
    )
