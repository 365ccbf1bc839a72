"""Request manifests for an external fetcher. This module makes no network calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    lit,
    printf,
    struct,
    to_json,
    when,
    zeroifnull,
)

from furlong.functions.dates import parse_iso_date
from furlong.operators.balance import skew_join
from furlong.period import FULL_HISTORY, Period
from furlong.schemas import LANDED_FEED, MEETINGS, Table, build_schema
from furlong.sources.months import read_race_partitions
from furlong.sources.store import Store

FEED_REQUESTS = Table(
    "feed_requests",
    build_schema(
        "feed_date date, operation_name, variables, extensions, landed_runs bigint"
    ),
    key=["feed_date"],
)
PAGE_REQUESTS = Table(
    "page_requests",
    build_schema("race_id, page_kind, meeting_id, day date, url"),
    key=["race_id", "page_kind"],
)

# Request parameters and URL paths required by the feed API and the website.
_OPERATION = "meetingsIndexByStartEndDate"
_MEETINGS_PER_REQUEST = 100
_PAGE_PATH_TEMPLATES = {
    "results": "/results/%s/%s",
    "overview": "/form-guide/%s/%s/overview",
    "form": "/form-guide/%s/%s/full-form",
}


def feed_requests(landed_feed: DataFrame, period: Period, query_hash: str) -> DataFrame:
    """Build one persisted-query request per day in the period, with the number of runs already landed."""
    run_counts = (
        landed_feed.filter(period.contains("feed_date"))
        .groupBy("feed_date")
        .agg(count_distinct("landed_at").alias("landed_runs"))
    )
    day = col("feed_date").cast("string")
    variables = struct(
        day.alias("startDate"),
        day.alias("endDate"),
        lit(_MEETINGS_PER_REQUEST).alias("limit"),
    )
    persisted_query = struct(
        lit(1).alias("version"), lit(query_hash).alias("sha256Hash")
    )
    days = period.days(landed_feed.sparkSession, "feed_date")
    return days.join(run_counts, "feed_date", "left").select(
        "feed_date",
        lit(_OPERATION).alias("operation_name"),
        to_json(variables).alias("variables"),
        to_json(struct(persisted_query.alias("persistedQuery"))).alias("extensions"),
        zeroifnull("landed_runs").alias("landed_runs"),
    )


def get_race_slugs(races: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return the date and the meeting and race URL slugs for each race with a matching meeting."""
    lookup = meetings.select(
        "meeting_id",
        parse_iso_date("date_utc").alias("day"),
        col("slug").alias("meeting_slug"),
    )
    return skew_join(
        races.selectExpr("race_id", "meeting_id", "slug AS race_slug"),
        lookup,
        "meeting_id",
    )


def build_race_worklist(
    races: DataFrame, meetings: DataFrame, period: Period = FULL_HISTORY
) -> DataFrame:
    """Return ``get_race_slugs`` for the period, including abandoned and already loaded races."""
    # ISO dates sort lexicographically, so the range filter can be pushed down to the Parquet scan.
    period_meetings = meetings.filter(
        col("date_utc").between(period.start.isoformat(), period.end.isoformat())
    )
    worklist = get_race_slugs(races, period_meetings).filter("day IS NOT NULL")
    return worklist.select("meeting_id", "race_id", "day", "meeting_slug", "race_slug")


def read_race_worklist(store: Store, period: Period = FULL_HISTORY) -> DataFrame:
    """Build the race worklist from a store, pruning ``races`` partitions to those relevant to the period."""
    return build_race_worklist(
        read_race_partitions(store, period), store.read(MEETINGS), period
    )


def page_requests(worklist: DataFrame, host: str, section: str) -> DataFrame:
    """Build the three page URLs for each race under a site ``section``. URLs are null if either slug is null."""
    slug = concat("meeting_slug", lit("/"), "race_slug")
    path_templates = create_map(
        *[lit(text) for entry in _PAGE_PATH_TEMPLATES.items() for text in entry]
    )
    url = when(slug.isNotNull(), concat(lit(host), printf("path", lit(section), slug)))
    pages = worklist.select("*", explode(path_templates).alias("page_kind", "path"))
    return pages.withColumn("url", url).select(*PAGE_REQUESTS.columns)


def write_feed_requests(store: Store, period: Period, query_hash: str) -> DataFrame:
    """Overwrite and return the store's ``feed_requests`` table."""
    landed_feed = store.read(LANDED_FEED, missing_ok=True)
    return store.publish(FEED_REQUESTS, feed_requests(landed_feed, period, query_hash))


def write_page_requests(
    store: Store, period: Period, host: str, section: str
) -> DataFrame:
    """Overwrite and return the store's ``page_requests`` table."""
    return store.publish(
        PAGE_REQUESTS, page_requests(read_race_worklist(store, period), host, section)
    )
