"""Run the streaming jobs as one-off queries: each processes the available data in a sandbox store, then stops."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furlong.period import FULL_HISTORY
from furlong.schemas import LANDED_FEED, LANDED_PAGES, RUNNER_LOADS, Table
from furlong.sources.store import Store
from furlong.streaming import feed, monitors, pages, runners
from furlong.streaming.runner import landed_files

_LIVE_RUNNER_COLUMNS = (
    """race_id raw_number load_id name trainer finish_position running_number
    is_emergency_runner adjusted_weight margin sp rating prize win_percent has_t career_starts career_wins
    last10_wavg_pos""".split()
)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Callable[[Store, DataFrame], StreamingQuery],
) -> Store:
    store = Store(spark, data_dir).sandbox()
    # Use a glob pattern so the path can be either a single file or a directory.
    job(
        store, landed_files(spark, table, f"{data_dir}/{{{table.name}.parquet}}")
    ).awaitTermination()
    return store


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed and return the races it adds."""
    return feed.read_streamed_races(
        _run_stream_to_completion(
            spark, data_dir, LANDED_FEED, partial(feed.stream_feed, period=FULL_HISTORY)
        )
    )


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages and return the runners loaded from them."""
    store = _run_stream_to_completion(
        spark, data_dir, LANDED_PAGES, partial(pages.stream_pages, period=FULL_HISTORY)
    )
    return pages.STREAMED_RUNNERS.supplied_rows(store)


def stream_clean_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the runner loads and return the main columns of the cleaned runner table."""
    store = _run_stream_to_completion(
        spark, data_dir, RUNNER_LOADS, runners.stream_clean_runners
    )
    return store.read(runners.LIVE_RUNNERS).select(*_LIVE_RUNNER_COLUMNS)


def stream_trainer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the runner loads and return each trainer's starts, wins and places."""
    return _run_stream_to_completion(
        spark, data_dir, RUNNER_LOADS, runners.stream_trainer_totals
    ).read(runners.TRAINER_TOTALS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch counts per hour and page kind, with retries, throttling and failure rate."""
    store = _run_stream_to_completion(
        spark, data_dir, LANDED_PAGES, monitors.stream_fetch_health
    )
    return store.read(monitors.FETCH_HEALTH, missing_ok=True)


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page source outage with its time range, failure count and number of affected races."""
    store = _run_stream_to_completion(
        spark, data_dir, LANDED_PAGES, monitors.stream_fetch_outages
    )
    return store.read(monitors.FETCH_OUTAGES, missing_ok=True)
