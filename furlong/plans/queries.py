"""Multi-step pipelines exposed as queries. Each runs in a sandbox of the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.ingest.loads import apply_race_loads, apply_runner_loads
from furlong.plans import monthly_refresh
from furlong.plans.backfill import backfill, build_race_summary
from furlong.schemas import RACE_LOADS, RUNNER_LOADS
from furlong.sources.raw_tables import copy_raw_tables
from furlong.sources.scratch import create_scratch_folder
from furlong.sources.store import Store
from furlong.sources.views import run_sql

_CARD_COLUMNS = """race_id position landed_at day venue field_size form_found name rating best_win form_letters
    last_race has_t has_d has_ht flucs sire_all career_starts career_wins career_seconds career_thirds prize avg_earn
    win_percent place_percent tj_win_percent roi last10_wavg_pos last10_last_pos last10_runs_since_spell""".split()

RACE_FIELDS_SQL = """
    SELECT race_id, date_utc, winning_time, zeroifnull(runners) AS runners,
           zeroifnull(with_sire_all) AS with_sire_all, zeroifnull(trainers) AS trainers, winner
    FROM races
    LEFT JOIN meetings USING (meeting_id)
    LEFT JOIN race_details USING (race_id)
    LEFT JOIN (
        SELECT race_id, count(*) AS runners, count(sire_all) AS with_sire_all, count(DISTINCT trainer) AS trainers,
               min(name) FILTER (WHERE finish_position = '1st') AS winner
        FROM horse_results
        GROUP BY race_id
    ) USING (race_id)"""


def backfill_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and pages, clean all tables, and return a summary of each race."""
    store = Store(spark, data_dir).sandbox()
    backfill(store)
    return build_race_summary(store)


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending runner loads and report their effect on each month of the cleaned runner table."""
    store = Store(spark, data_dir).sandbox()
    monthly_refresh.build_monthly_runners(store)
    before = store.read(monthly_refresh.MONTHLY_RUNNERS)
    rewritten_months = monthly_refresh.refresh_monthly_runners(store)
    return monthly_refresh.build_refresh_report(
        before, store.read(monthly_refresh.MONTHLY_RUNNERS), rewritten_months
    )


def sql_over_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``RACE_FIELDS_SQL`` on a copy of the raw tables, before and after applying pending loads."""
    source = Store(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "store"))
    copy_raw_tables(source, store)
    before = run_sql(store, RACE_FIELDS_SQL)
    apply_race_loads(store, source.read(RACE_LOADS))
    apply_runner_loads(store, source.read(RUNNER_LOADS))
    after = run_sql(store, RACE_FIELDS_SQL)
    return before.selectExpr("'before' AS moment", "*").union(
        after.selectExpr("'after'", "*")
    )
