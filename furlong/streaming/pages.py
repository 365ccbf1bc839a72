"""Streaming page ingestion: a race is written as soon as all three pages from one run have landed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from furlong.ingest import pages
from furlong.ingest.manifests import build_race_worklist
from furlong.ingest.page_layouts import PAGE_CONTENT_SCHEMA, parse_html
from furlong.ingest.rejects import PAGE_REJECTS
from furlong.operators.balance import repartition_small_scan
from furlong.operators.keys import KeyFilter
from furlong.period import ONGOING, Period
from furlong.schemas import (
    HORSE_RESULTS,
    LANDED_PAGES,
    MAX_ATTEMPTS,
    MEETINGS,
    RACE_DETAILS,
    RACES,
    Table,
    build_schema,
)
from furlong.sources.scratch import checkpoint, scratch_scope, stage
from furlong.sources.store import Store, append
from furlong.streaming.runner import Source, start
from furlong.streaming.supply import StreamTargetTable, build_replacement_write
from furlong.streaming.waiting import PENDING_RACES, PendingRaces

# All fetch attempts so far, with parsed content for the successful ones. Incomplete runs are buffered here.
ATTEMPTS = Table(
    "page_attempts",
    build_schema(
        "race_id, page_kind, landed_at timestamp, attempt int, status int",
        PAGE_CONTENT_SCHEMA,
    ),
    LANDED_PAGES.key,
)

STREAMED_DETAILS = StreamTargetTable(RACE_DETAILS, "landed_at timestamp")
STREAMED_RUNNERS = StreamTargetTable(
    HORSE_RESULTS, "landed_at timestamp", overwrites_stored_rows=True
)


def _read_attempts(landed: DataFrame, attempts: int) -> DataFrame:
    eligible_df = repartition_small_scan(landed, LANDED_PAGES.key).filter(
        pages.within_attempts(attempts)
    )
    html_df = eligible_df.selectExpr(
        *LANDED_PAGES.key, "status", "if(status = 200, html, NULL) AS html"
    )
    return parse_html(html_df).dropDuplicates(LANDED_PAGES.key)


def apply_pages(store: Store, period: Period, attempts: int, landed: DataFrame) -> None:
    """Load the micro-batch's races, plus pending races that are now listed, from their full attempt history.

    Only the new HTML is parsed.
    """
    incoming_df = stage(_read_attempts(landed, attempts))
    pending_races = PendingRaces(store, period)
    candidate_ids = KeyFilter(
        checkpoint(
            pending_races.due.select("race_id")
            .union(incoming_df.select("race_id"))
            .distinct()
        ),
        RACES.key,
    )
    races = checkpoint(store.lookup(RACES, candidate_ids))
    worklist = checkpoint(
        build_race_worklist(
            races, store.lookup(MEETINGS, KeyFilter(races, MEETINGS.key)), period
        )
    )
    affected_ids = KeyFilter(worklist, RACES.key)
    existing_df = store.lookup(ATTEMPTS, candidate_ids)
    all_attempts = existing_df.unionByName(incoming_df)
    runs = stage(pages.judge_runs(all_attempts, worklist, attempts))
    loaded_runs = pages.loaded_runs(all_attempts.filter("status = 200"), runs)

    existing_rejects = store.lookup(
        PAGE_REJECTS, KeyFilter(worklist.withColumnRenamed("race_id", "item"), ["item"])
    )
    store.commit(
        append(ATTEMPTS, incoming_df.join(existing_df, ATTEMPTS.key, "left_anti")),
        *pending_races.writes(candidate_ids.rows, races, affected_ids),
        *STREAMED_DETAILS.writes(store, affected_ids, pages.detail_rows(loaded_runs)),
        *STREAMED_RUNNERS.writes(store, affected_ids, pages.runner_rows(loaded_runs)),
        build_replacement_write(
            PAGE_REJECTS, existing_rejects, pages.page_rejects(runs)
        ),
    )


def stream_pages(
    store: Store,
    landed_pages: Source,
    period: Period = ONGOING,
    attempts: int = MAX_ATTEMPTS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``race_details``, ``horse_results`` and ``page_rejects`` for the stored races."""
    apply_batch = partial(apply_pages, store, period, attempts)
    if store.has(PENDING_RACES) and not PendingRaces(store, period).due.isEmpty():
        with scratch_scope():
            apply_batch(store.spark.range(0).select().to(LANDED_PAGES.schema))
    return start(landed_pages, store, "pages", apply_batch, every)
