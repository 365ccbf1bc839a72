"""Streaming feed ingestion that produces the same result as the batch load, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from furlong.ingest import feed
from furlong.ingest.rejects import FEED_REJECTS
from furlong.operators.balance import (
    skew_join,
    materialize_distinct_keys,
    repartition_small_scan,
)
from furlong.operators.keys import KeyFilter
from furlong.period import ONGOING, Period
from furlong.schemas import (
    LANDED_FEED,
    MAX_ATTEMPTS,
    MEETINGS,
    RACES,
    Table,
    build_schema,
)
from furlong.sources.months import with_month_partition, reset_changed_partitions
from furlong.sources.scratch import checkpoint, scratch_scope, stage
from furlong.sources.store import Store, TableWrite, append, upsert
from furlong.streaming.runner import Source, start
from furlong.streaming.supply import StreamTargetTable, build_replacement_write

# All responses received so far, stored decoded so that each body is parsed only once.
RESPONSES = Table("feed_responses", feed.RESPONSE_SCHEMA, LANDED_FEED.key)

# Runs dated outside the period. They are loaded when the stream starts with a period that includes them.
PENDING_RUNS = Table(
    "waiting_feed_runs", build_schema("feed_date date, landed_at timestamp"), feed.RUN
)

_LINEAGE_COLUMNS = "feed_date date, landed_at timestamp, attempt int"
STREAMED_MEETINGS = StreamTargetTable(MEETINGS, _LINEAGE_COLUMNS)
STREAMED_RACES = StreamTargetTable(RACES, _LINEAGE_COLUMNS)


def _offers(table: Table) -> Table:
    """Define the table of candidate rows per ID and loaded run, used to resolve IDs without rereading responses."""
    schema = build_schema(
        table.schema, _LINEAGE_COLUMNS, "meeting_position int, event_position int"
    )
    return Table(f"{table.name}_offers", schema, [*table.key, *feed.RUN])


def _resolve_candidates(
    store: Store,
    table: Table,
    affected_ids: KeyFilter,
    affected_runs: DataFrame,
    extracted_df: DataFrame,
) -> tuple[TableWrite, DataFrame]:
    """Return a write replacing the candidates of ``affected_runs``, and the earliest candidate per affected ID."""
    candidates_table = _offers(table)
    existing_df = store.lookup(candidates_table, affected_ids)
    new_df = checkpoint(
        feed.get_earliest_records(extracted_df, candidates_table).to(
            candidates_table.schema
        )
    )
    candidates_df = existing_df.join(affected_runs, feed.RUN, "left_anti").unionByName(
        new_df
    )
    return build_replacement_write(
        candidates_table, existing_df.join(affected_runs, feed.RUN, "left_semi"), new_df
    ), feed.get_earliest_records(candidates_df, table)


def _collect_listed_ids(df: DataFrame, table: Table) -> KeyFilter:
    """Build a filter on the distinct IDs in ``df``, staged so that each lookup does not re-explode all responses."""
    return KeyFilter(stage(df.select(*table.key).distinct()), table.key)


def _resolve_runs(
    store: Store, period: Period, runs: DataFrame, responses: DataFrame
) -> list[TableWrite]:
    """Build the writes that resolve ``runs`` from all their ``responses``, along with every ID in those responses."""
    responses = responses.filter(period.contains("feed_date"))
    affected_runs = runs.filter(period.contains("feed_date"))
    final_attempts = checkpoint(feed.select_final_attempts(responses))
    reject_keys = KeyFilter(
        affected_runs.withColumn("unit", col("feed_date").cast("string")),
        ["unit", "landed_at"],
    )
    meeting_ids = _collect_listed_ids(feed.extract_meeting_rows(responses), MEETINGS)
    race_ids = _collect_listed_ids(feed.extract_race_rows(responses), RACES)
    meeting_candidates_write, meetings = _resolve_candidates(
        store,
        MEETINGS,
        meeting_ids,
        affected_runs,
        feed.extract_meeting_rows(final_attempts),
    )
    race_candidates_write, races = _resolve_candidates(
        store, RACES, race_ids, affected_runs, feed.extract_race_rows(final_attempts)
    )

    meetings = checkpoint(meetings)
    stored_meetings = store.lookup(MEETINGS, meeting_ids)
    streamed_meetings = stored_meetings.join(
        store.lookup(STREAMED_MEETINGS.origins, meeting_ids), MEETINGS.key, "left_semi"
    )
    reset_changed_partitions(store, streamed_meetings, meetings)
    return [
        upsert(
            PENDING_RUNS,
            runs.withColumn("decided", period.contains("feed_date")),
            withdrawn="decided",
        ),
        build_replacement_write(
            FEED_REJECTS,
            store.lookup(FEED_REJECTS, reject_keys),
            feed.feed_rejects(final_attempts),
        ),
        meeting_candidates_write,
        race_candidates_write,
        *STREAMED_MEETINGS.writes(store, meeting_ids, meetings),
        *STREAMED_RACES.writes(
            store, race_ids, with_month_partition(races, stored_meetings, meetings)
        ),
    ]


def apply_responses(
    store: Store, period: Period, group: str, attempts: int, landed: DataFrame
) -> None:
    """Store a micro-batch of responses, regardless of feed date, and reprocess their runs."""
    decoded_df = feed.decode_responses(
        repartition_small_scan(landed, LANDED_FEED.key), None, group, attempts
    )
    incoming_df = stage(decoded_df.dropDuplicates(LANDED_FEED.key))
    runs = materialize_distinct_keys(incoming_df, feed.RUN)
    existing_df = store.lookup(RESPONSES, KeyFilter(runs, feed.RUN))
    store.commit(
        append(RESPONSES, incoming_df.join(existing_df, LANDED_FEED.key, "left_anti")),
        *_resolve_runs(store, period, runs, existing_df.unionByName(incoming_df)),
    )


def stream_feed(
    store: Store,
    landed_feed: Source,
    period: Period = ONGOING,
    group: str = feed.DEFAULT_GROUP,
    attempts: int = MAX_ATTEMPTS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``meetings``, ``races`` and ``feed_rejects``. Rows from other writers are never modified."""
    due_runs = store.read(PENDING_RUNS, missing_ok=True).filter(
        period.contains("feed_date")
    )
    if not due_runs.isEmpty():
        with scratch_scope():
            runs = materialize_distinct_keys(due_runs, feed.RUN)
            store.commit(
                *_resolve_runs(
                    store,
                    period,
                    runs,
                    store.lookup(RESPONSES, KeyFilter(runs, feed.RUN)),
                )
            )
    return start(
        landed_feed,
        store,
        "feed",
        partial(apply_responses, store, period, group, attempts),
        every,
    )


def read_streamed_races(store: Store) -> DataFrame:
    """Return the races added by the stream, with their lineage columns and meeting name."""
    meeting_names = store.read(MEETINGS).selectExpr(
        "meeting_id", "name AS meeting_name"
    )
    return skew_join(
        STREAMED_RACES.supplied_rows(store), meeting_names, "meeting_id", "left"
    )
