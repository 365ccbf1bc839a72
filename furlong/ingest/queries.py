"""Ingest jobs exposed as queries over a data directory. Jobs that write use a sandbox of that directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.ingest import error_log, feed, loads, manifests
from furlong.ingest.page_layouts import parse_distinct_pages
from furlong.ingest.rejects import read_all_rejects
from furlong.period import FULL_HISTORY
from furlong.schemas import (
    ERROR_LOG,
    HORSE_RESULTS,
    LANDED_PAGES,
    MEETINGS,
    RACE_DETAILS,
    RACES,
)
from furlong.sources.store import Store, read_tables

# Placeholder values for provider-specific settings.
EXAMPLE_HOST = "https://racing.example"
EXAMPLE_SECTION = "gallops"
EXAMPLE_QUERY_HASH = "0" * 64


def feed_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feed request per day for the full history."""
    return manifests.write_feed_requests(
        Store(spark, data_dir).sandbox(), FULL_HISTORY, EXAMPLE_QUERY_HASH
    )


def race_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races to fetch pages for across the full history, with their dates and slugs."""
    return manifests.read_race_worklist(Store(spark, data_dir))


def page_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three page URLs for every race in the full history."""
    return manifests.write_page_requests(
        Store(spark, data_dir).sandbox(), FULL_HISTORY, EXAMPLE_HOST, EXAMPLE_SECTION
    )


def validate_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid attempt or the failure reason for each feed run."""
    return feed.validate_feed(Store(spark, data_dir).sandbox())


def _build_store_with_feed(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, data_dir).sandbox()
    feed.load_feed(store)
    return store


def ingest_feed_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the meetings table."""
    return _build_store_with_feed(spark, data_dir).read(MEETINGS)


def ingest_feed_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the races table."""
    return _build_store_with_feed(spark, data_dir).read(RACES)


def _read_parsed_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return parse_distinct_pages(
        Store(spark, data_dir).read(LANDED_PAGES, spread=True), kind
    )


def insert_races_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending race loads and return the races table."""
    store = Store(spark, data_dir).sandbox()
    loads.apply_race_loads(store)
    return store.read(RACES)


def upsert_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending runner loads and return the runner table."""
    store = Store(spark, data_dir).sandbox()
    loads.apply_runner_loads(store)
    return store.read(HORSE_RESULTS)


def parse_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the error log into a typed table."""
    store = Store(spark, data_dir).sandbox()
    error_log.load_error_log(store)
    return store.read(error_log.LOGGED_FAILURES)


def rerun_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged failures that still need to be retried."""
    raw_log, *loaded_tables = read_tables(
        spark, data_dir, ERROR_LOG, MEETINGS, RACES, HORSE_RESULTS
    )
    return error_log.find_unresolved_failures(
        error_log.parse_failures(raw_log), *loaded_tables
    )
