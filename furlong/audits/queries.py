"""Query entry points that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.audits import (
    coverage,
    drift,
    integrity,
    profile,
    retries,
    revisions,
    stability,
)
from furlong.ingest.manifests import build_race_worklist
from furlong.schemas import (
    HORSE_RESULTS,
    LANDED_FEED,
    LANDED_PAGES,
    MEETINGS,
    RACE_DETAILS,
    RACE_LOADS,
    RACES,
    RAW_TABLES,
    RUNNER_LOADS,
)
from furlong.sources.store import Store, read_tables


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no stored meetings, for backfilling the feed."""
    return coverage.calendar_gaps(*read_tables(spark, data_dir, MEETINGS, LANDED_FEED))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page load progress per month and state."""
    tables = read_tables(
        spark, data_dir, RACES, MEETINGS, RACE_DETAILS, HORSE_RESULTS, LANDED_PAGES
    )
    return coverage.load_coverage(*tables)


def legacy_loader_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """List races corrupted by the legacy loader that need to be reloaded or refetched."""
    return coverage.legacy_loader_races(
        *read_tables(spark, data_dir, HORSE_RESULTS, LANDED_PAGES)
    )


def career_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in reported career records that indicate missing races or horses sharing a name."""
    return coverage.career_record_gaps(
        *read_tables(spark, data_dir, HORSE_RESULTS, MEETINGS)
    )


def ignored_race_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race updates discarded by the first-write-wins policy."""
    return revisions.ignored_race_updates(
        *read_tables(spark, data_dir, RACES, RACE_LOADS)
    )


def runner_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values overwritten when a runner is reloaded."""
    return revisions.runner_revisions(
        *read_tables(spark, data_dir, HORSE_RESULTS, RUNNER_LOADS)
    )


def feed_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key in the landed feed with its JSON types and date range."""
    return drift.feed_key_census(Store(spark, data_dir).read(LANDED_FEED, spread=True))


def page_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels on the landed pages and flag those that the loader reads."""
    return drift.count_page_labels(
        Store(spark, data_dir).read(LANDED_PAGES, spread=True)
    )


def unmatched_runner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finishers that lose their overview or form fields when pages are merged by runner name."""
    return drift.find_unmatched_runner_names(
        Store(spark, data_dir).read(LANDED_PAGES, spread=True)
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations across the four raw tables."""
    return integrity.orphan_audit(*read_tables(spark, data_dir, *RAW_TABLES))


def race_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find races whose stored rows are inconsistent."""
    return integrity.race_integrity_checks(
        *read_tables(spark, data_dir, HORSE_RESULTS, RACES)
    )


def prize_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meeting's declared prize total with the sum of its race prizes."""
    return integrity.prize_reconciliation(
        *read_tables(spark, data_dir, MEETINGS, RACES, RACE_DETAILS)
    )


def duplicate_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings stored under multiple ids and select the id to keep."""
    return integrity.duplicate_meetings(
        *read_tables(spark, data_dir, MEETINGS, HORSE_RESULTS)
    )


def runner_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw runner column."""
    return profile.profile_columns(
        Store(spark, data_dir).read(HORSE_RESULTS, spread=True)
    )


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw runner values that the cleaner converts to null or zero."""
    return profile.find_parse_losses(
        Store(spark, data_dir).read(HORSE_RESULTS, spread=True)
    )


def retry_limit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs that would load and the requests required under each attempt limit."""
    worklist = build_race_worklist(*read_tables(spark, data_dir, RACES, MEETINGS))
    return retries.retry_limit_outcomes(
        *read_tables(spark, data_dir, LANDED_FEED, LANDED_PAGES), worklist
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric runner feature's drift from the model training period, per season."""
    store = Store(spark, data_dir)
    return stability.compute_feature_drift(
        store.read(HORSE_RESULTS, spread=True), store.read(MEETINGS)
    )
