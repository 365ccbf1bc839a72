"""Cleaned runner table partitioned by month, refreshed incrementally by overwriting only changed partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from furlong.cleaning.runners import CLEAN_RUNNERS, clean_runners
from furlong.functions.dates import UNKNOWN_MONTH, parse_iso_date, month_of
from furlong.ingest.loads import get_latest_runner_loads
from furlong.operators.balance import semi_join, skew_join, materialize_distinct_keys
from furlong.operators.reshape import to_string_array
from furlong.schemas import HORSE_RESULTS, MEETINGS, RUNNER_LOADS, Table, build_schema
from furlong.sources.scratch import stage
from furlong.sources.store import Store, replace, upsert

MONTHLY_RUNNERS = Table(
    "clean_horse_results_by_month",
    build_schema(CLEAN_RUNNERS.schema, "month"),
    CLEAN_RUNNERS.key,
    partitioned_by="month",
)


def _with_month(df: DataFrame, meetings: DataFrame) -> DataFrame:
    meeting_months = meetings.select(
        "meeting_id", month_of(parse_iso_date("date_utc")).alias("month")
    )
    return skew_join(df, meeting_months, "meeting_id", "left").fillna(
        UNKNOWN_MONTH, subset=["month"]
    )


def _clean_by_month(raw_df: DataFrame) -> DataFrame:
    # Rebalance so that small partitions produce a single file and large ones are split across tasks.
    return clean_runners(raw_df.hint("rebalance", "month"))


def build_monthly_runners(store: Store) -> None:
    """Rebuild all partitions of the monthly runner table."""
    raw_df = _with_month(store.read(HORSE_RESULTS), store.read(MEETINGS))
    store.commit(replace(MONTHLY_RUNNERS, _clean_by_month(raw_df)))


def _get_changed_loads(existing: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each runner's latest load if new or changed, with the stored meeting ID as ``left_meeting_id``."""
    values = to_string_array(HORSE_RESULTS.value_columns)
    previous = semi_join(
        existing, materialize_distinct_keys(loads, HORSE_RESULTS.key)
    ).select(
        *HORSE_RESULTS.key,
        col("meeting_id").alias("left_meeting_id"),
        values.alias("before")
    )
    joined = get_latest_runner_loads(loads).join(previous, HORSE_RESULTS.key, "left")
    return joined.filter(~values.eqNullSafe(col("before"))).drop("before")


def _get_rows_for_months(
    existing: DataFrame, changes: DataFrame, meetings: DataFrame, months: list[str]
) -> DataFrame:
    """Return the raw rows for ``months`` with changes applied, filtering by meeting before any wide shuffle."""
    meeting_months = _with_month(existing.select("meeting_id").distinct(), meetings)
    affected = semi_join(
        existing,
        materialize_distinct_keys(
            meeting_months.filter(col("month").isin(months)), ["meeting_id"]
        ),
    )
    unchanged = affected.join(changes, HORSE_RESULTS.key, "left_anti")
    return _with_month(
        unchanged.unionByName(changes.to(HORSE_RESULTS.schema)), meetings
    )


def refresh_monthly_runners(store: Store, loads: DataFrame | None = None) -> list[str]:
    """Apply runner loads, overwrite the partitions whose raw rows changed, and return the affected months.

    The raw rows and monthly partitions are committed atomically, so an interrupted run leaves both unchanged
    and the next run detects the same changes. A runner that moves between months affects both partitions.
    """
    existing = store.read(HORSE_RESULTS)
    meetings = store.read(MEETINGS)
    changes = stage(
        _get_changed_loads(
            existing, store.read(RUNNER_LOADS) if loads is None else loads
        )
    )
    affected = changes.selectExpr(
        "explode(array_compact(array(meeting_id, left_meeting_id))) AS meeting_id"
    )
    # Safe to collect: at most one row per calendar month.
    months = sorted(
        row.month
        for row in _with_month(affected, meetings).select("month").distinct().collect()
    )
    if months:
        updated_df = _get_rows_for_months(existing, changes, meetings, months)
        store.commit(
            upsert(HORSE_RESULTS, changes),
            replace(MONTHLY_RUNNERS, _clean_by_month(updated_df), partitions=months),
        )
    return months


def build_refresh_report(
    before: DataFrame, after: DataFrame, rewritten_months: list[str]
) -> DataFrame:
    """Report each month's row counts before and after a refresh, its final win count, and whether it was rewritten."""
    combined = before.selectExpr("month", "false AS is_after", "false AS won").union(
        after.selectExpr("month", "true", "finish_position = 1")
    )
    return combined.groupBy("month").agg(
        count_if(~col("is_after")).alias("rows_before"),
        count_if("is_after").alias("rows_after"),
        count_if("won").alias("wins_after"),
        col("month").isin(rewritten_months).alias("rewritten"),
    )
