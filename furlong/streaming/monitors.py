"""Health and outage monitors for the page fetcher. Neither monitor reads any HTML."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    expr,
    isnull,
    sequence,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.balance import skew_join, materialize_distinct_keys
from furlong.operators.keys import KeyFilter
from furlong.schemas import LANDED_PAGES, Table, build_schema
from furlong.sources.scratch import checkpoint
from furlong.sources.store import Store, append, insert_if_absent, upsert
from furlong.streaming.runner import LandingFolder, Source, start

FETCH_HEALTH = Table(
    "fetch_health",
    build_schema(
        """hour_start timestamp, page_kind, attempts bigint, retries bigint, failures bigint, throttled bigint,
        failure_rate double"""
    ),
    ["hour_start", "page_kind"],
)

# The fetches underlying the hourly metrics, sorted by hour so that recomputing one hour skips the others.
COUNTED_FETCHES = Table(
    "counted_fetches",
    build_schema(
        "hour bigint, race_id, page_kind, landed_at timestamp, attempt int, status int"
    ),
    ["hour", *LANDED_PAGES.key],
)

FETCH_OUTAGES = Table(
    "fetch_outages",
    build_schema(
        "page_kind, first_at timestamp, last_at timestamp, failures bigint, races_hit bigint"
    ),
    ["page_kind", "first_at"],
)

FAILED_FETCHES = Table(
    "failed_fetches",
    build_schema("slot bigint, race_id, page_kind, landed_at timestamp, attempt int"),
    ["slot", *LANDED_PAGES.key],
)

# Session gap: failures further apart than this belong to different outages.
_GAP_MICROSECONDS = 10 * 60 * 1_000_000

_HOUR_MICROSECONDS = 60 * 60 * 1_000_000


def _time_bucket(timestamp_column: str, bucket_microseconds: int) -> Column:
    """Return the timestamp's bucket index: time since the Unix epoch, floor-divided by the bucket width."""
    return expr(
        f"(unix_micros({timestamp_column}) - pmod(unix_micros({timestamp_column}), {bucket_microseconds})) div {bucket_microseconds}"
    )


def aggregate_hourly_health(landed_pages: DataFrame) -> DataFrame:
    """Count attempts, retries, failures and throttling per UTC hour and page kind, for batch or streaming input."""
    return (
        landed_pages.select(*LANDED_PAGES.key, "status")
        .dropDuplicates(LANDED_PAGES.key)
        .groupBy(window("landed_at", "1 hour"), "page_kind")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(attempt > 1) AS retries"),
            expr("count_if(NOT status <=> 200) AS failures"),
            expr("count_if(status = 429) AS throttled"),
        )
        .selectExpr(
            "window.start AS hour_start",
            "* EXCEPT (window)",
            "failures / attempts AS failure_rate",
        )
    )


def apply_to_fetch_health(store: Store, fetches: DataFrame) -> None:
    """Store a micro-batch of fetches and recompute metrics for the affected hours only."""
    bucketed_df = fetches.select(
        *LANDED_PAGES.key,
        "status",
        _time_bucket("landed_at", _HOUR_MICROSECONDS).alias("hour"),
    )
    incoming_df = checkpoint(bucketed_df.dropDuplicates(LANDED_PAGES.key))
    existing_df = store.lookup(
        COUNTED_FETCHES, KeyFilter(incoming_df.select("hour").distinct(), ["hour"])
    )
    hourly_metrics = aggregate_hourly_health(existing_df.unionByName(incoming_df))
    store.commit(
        insert_if_absent(COUNTED_FETCHES, incoming_df),
        upsert(FETCH_HEALTH, hourly_metrics),
    )


def stream_fetch_health(
    store: Store, landed_pages: Source, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``fetch_health``, counting each fetch once despite duplicate or late delivery.

    For a streaming DataFrame, Spark's state store holds the deduplication and aggregation state. It cannot be used
    with a ``LandingFolder``, whose fetches are stored in ``counted_fetches`` instead.
    """
    if isinstance(landed_pages, LandingFolder):
        return start(
            landed_pages,
            store,
            "fetch_health",
            partial(apply_to_fetch_health, store),
            every,
        )

    def upsert_hourly_metrics(hourly_metrics: DataFrame) -> None:
        store.commit(upsert(FETCH_HEALTH, hourly_metrics))

    return start(
        aggregate_hourly_health(landed_pages),
        store,
        "fetch_health",
        upsert_hourly_metrics,
        every,
    )


def _gap_slot(timestamp_column: str) -> Column:
    """Bucket timestamps into slots one session gap wide. Failures in one slot always belong to the same outage."""
    return _time_bucket(timestamp_column, _GAP_MICROSECONDS)


def _merge_spans(outages: DataFrame, failures: DataFrame) -> DataFrame:
    """Sessionize stored outages and slots of new failures, labeling each with the bounds of its merged outage.

    Only outages with a new failure are returned. Window size is bounded by elapsed time: at most two rows per slot.
    """
    slots = failures.groupBy("page_kind", _gap_slot("landed_at")).agg(
        F.min("landed_at").alias("since"), F.max("landed_at").alias("until")
    )
    spans = outages.selectExpr(
        "page_kind", "first_at AS since", "last_at AS until", "false AS is_new"
    ).union(slots.selectExpr("page_kind", "since", "until", "true"))
    ordered_window = Window.partitionBy("page_kind").orderBy("since", "is_new")
    max_previous_end = F.max("until").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outage_window = Window.partitionBy("page_kind", "outage")
    return (
        spans.withColumn(
            "after_gap",
            unix_micros("since") - unix_micros(max_previous_end) > _GAP_MICROSECONDS,
        )
        .withColumn("outage", count_if("after_gap").over(ordered_window))
        .withColumns(
            {
                "first_at": F.min("since").over(outage_window),
                "last_at": F.max("until").over(outage_window),
                "changed": F.max("is_new").over(outage_window),
            }
        )
        .filter("changed")
    )


def apply_failures(store: Store, batch: DataFrame) -> None:
    """Create, extend or merge outages from a micro-batch of failures, recomputing only the affected outages."""
    incoming_df = checkpoint(batch.distinct())
    spans = checkpoint(
        _merge_spans(store.read(FETCH_OUTAGES, missing_ok=True), incoming_df)
    )
    outage_columns = ["page_kind", "first_at", "last_at"]
    exploded_slots = explode(sequence(_gap_slot("first_at"), _gap_slot("last_at")))
    slots = materialize_distinct_keys(
        spans.select(*outage_columns).distinct().withColumn("slot", exploded_slots),
        [*outage_columns, "slot"],
    )
    pruned_df = KeyFilter(slots, ["slot"]).near(
        store.read(FAILED_FETCHES, missing_ok=True)
    )
    existing_df = skew_join(pruned_df, slots, ["page_kind", "slot"])
    incoming_df = skew_join(
        incoming_df.withColumn("slot", _gap_slot("landed_at")),
        slots,
        ["page_kind", "slot"],
    )
    new_df = incoming_df.join(existing_df, FAILED_FETCHES.key, "left_anti")
    updated_outages = (
        existing_df.unionByName(new_df)
        .groupBy(*outage_columns)
        .agg(expr("count(*) AS failures"), expr("count(DISTINCT race_id) AS races_hit"))
    )
    superseded_outages = spans.filter("NOT is_new AND since != first_at").selectExpr(
        "page_kind", "since AS first_at"
    )
    outage_changes = updated_outages.unionByName(
        superseded_outages, allowMissingColumns=True
    )
    store.commit(
        append(FAILED_FETCHES, new_df),
        upsert(
            FETCH_OUTAGES,
            outage_changes.withColumn("absorbed", isnull("last_at")),
            withdrawn="absorbed",
        ),
    )


def stream_fetch_outages(
    store: Store, landed_pages: Source, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``fetch_outages``: sessions of failures at most ten minutes apart, per page kind.

    Spark's session windows would need a watermark, which drops late rows, and cannot count distinct races.
    """

    def filter_failures(fetches: DataFrame) -> DataFrame:
        return fetches.filter("NOT status <=> 200").select(*LANDED_PAGES.key)

    return start(
        landed_pages,
        store,
        "fetch_outages",
        partial(apply_failures, store),
        every,
        filter_failures,
    )
