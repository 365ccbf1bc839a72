"""Monthly partitioning of ``races``, so that a work list for a short date range scans only the relevant months.

A race has no date of its own and is partitioned by its meeting's month. Orphaned races and rows written without
a month go to the default (null) partition. Reads for any period include that partition, so no race is missed.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, expr, isnull

from furlong.functions.dates import parse_iso_date
from furlong.operators.balance import skew_join
from furlong.operators.keys import KeyFilter
from furlong.operators.reshape import union_all
from furlong.period import Period
from furlong.schemas import MEETINGS, RACES
from furlong.sources.store import Store, upsert

# Spark's partition directory for a null month.
_DEFAULT_PARTITION_PATH = "/month=__HIVE_DEFAULT_PARTITION__/"


def _month() -> Column:
    return date_format(parse_iso_date("date_utc"), "yyyy-MM").alias("month")


def with_month_partition(races: DataFrame, *meeting_dfs: DataFrame) -> DataFrame:
    """Add the ``month`` partition column, derived from the existing and incoming meetings in ``meeting_dfs``.

    The month is null unless all versions of the meeting agree, so it is valid whichever version is kept.
    """
    meeting_months = (
        union_all(df.select("meeting_id", _month()) for df in meeting_dfs)
        .groupBy("meeting_id")
        .agg(
            expr(
                "if(min(month) = max(month) AND count(month) = count(*), min(month), NULL) AS month"
            )
        )
    )
    return skew_join(
        races, meeting_months.filter("meeting_id IS NOT NULL"), "meeting_id", "left"
    )


def read_race_partitions(store: Store, period: Period) -> DataFrame:
    """Read races from the period's monthly partitions and the default partition, pruning all others."""
    in_period = col("month").between(
        period.start.isoformat()[:7], period.end.isoformat()[:7]
    )
    return store.read(RACES, partitions=in_period | isnull("month"))


def default_partition_bytes(store: Store) -> int:
    """Return the total size of store-written files in the default race partition, without opening them."""
    files = (store.listing(RACES.name) or {}).get("files", {})
    return sum(
        size or 0 for path, size in files.items() if _DEFAULT_PARTITION_PATH in path
    )


def file_races(store: Store) -> None:
    """Move races from the default partition to their monthly partition if their meeting now has a date.

    Only those races and their meetings are shuffled. Already assigned races are not rewritten; orphans stay put.
    """
    unassigned_races = store.read(RACES, missing_ok=True, partitions=isnull("month"))
    meetings = store.lookup(MEETINGS, KeyFilter(unassigned_races, MEETINGS.key))
    store.commit(
        upsert(
            RACES,
            with_month_partition(unassigned_races, meetings).filter(
                "month IS NOT NULL"
            ),
        )
    )


def reset_changed_partitions(
    store: Store, old_meetings: DataFrame, new_meetings: DataFrame
) -> None:
    """Move races to the default partition if their meeting is about to change month or be deleted.

    Must be called before modifying stored meetings. It is idempotent, and safe even if the job stops afterwards.
    """
    changed_meetings = (
        old_meetings.select("meeting_id", _month())
        .exceptAll(new_meetings.select("meeting_id", _month()))
        .dropna()
    )
    if months := [
        month for month, in changed_meetings.select("month").distinct().collect()
    ]:
        races = store.read(RACES, missing_ok=True, partitions=col("month").isin(months))
        store.commit(
            upsert(RACES, races.join(changed_meetings, "meeting_id", "left_semi"))
        )


def partition_sizes(store: Store) -> DataFrame:
    """Return the race count and min/max race ID per ``month``. Run ``file_races`` if the null partition is large."""
    races = store.read(replace(RACES, schema=RACES.stored_schema))
    agg_exprs = (
        "count(*) AS races",
        "min(race_id) AS first_id",
        "max(race_id) AS last_id",
    )
    return races.groupBy("month").agg(*map(expr, agg_exprs))
