"""End-to-end backfill: create the raw tables, load the feed and pages, and rebuild the clean tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from furlong.cleaning.meetings import CLEAN_MEETINGS, clean_meetings
from furlong.cleaning.price_gate import validate_prices
from furlong.cleaning.races import CLEAN_RACES, prepare_race_writes
from furlong.cleaning.runners import CLEAN_RUNNERS, clean_runners
from furlong.ingest.feed import load_feed
from furlong.ingest.pages import load_pages
from furlong.operators.balance import skew_join
from furlong.period import FULL_HISTORY, Period
from furlong.schemas import HORSE_RESULTS, MAX_ATTEMPTS, MEETINGS
from furlong.sources.raw_tables import create_if_absent
from furlong.sources.store import Store, replace


def publish_clean_tables(
    raw_store: Store, clean_store: Store, strict: bool = False
) -> None:
    """Rebuild the clean meetings, races and runners tables, and publish them in a single commit.

    If ``strict``, an unparseable starting price fails the job before any of them is written.
    """
    if strict:
        validate_prices(raw_store, clean_store)
    clean_store.commit(
        replace(CLEAN_MEETINGS, clean_meetings(raw_store.read(MEETINGS))),
        *prepare_race_writes(raw_store),
        replace(
            CLEAN_RUNNERS, clean_runners(raw_store.read(HORSE_RESULTS, spread=True))
        ),
    )


def backfill(
    store: Store, period: Period = FULL_HISTORY, attempts: int = MAX_ATTEMPTS
) -> None:
    """Load all landed data for the period and rebuild the clean tables.

    Each stage is a single idempotent commit, so an interrupted backfill can simply be rerun.
    Pages are loaded after the feed so that newly added races are included in the page load.
    """
    create_if_absent(store)
    load_feed(store, period, attempts=attempts)
    load_pages(store, period, attempts=attempts)
    publish_clean_tables(store, store)


def build_race_summary(clean_store: Store) -> DataFrame:
    """Return one row per clean race with its date, venue, class, prize, winning time and runner totals."""
    aggs = {
        "runners": count("*"),
        "winners": count_if(col("finish_position") == 1),
        "rated": count_if(col("rating") > 0),
        "career_starts": F.sum("career_starts"),
    }
    totals = (
        clean_store.read(CLEAN_RUNNERS)
        .groupBy("race_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    venues = clean_store.read(CLEAN_MEETINGS).selectExpr(
        "meeting_id", "date_utc", "name AS venue"
    )
    races = (
        clean_store.read(CLEAN_RACES)
        .join(totals, "race_id", "left")
        .fillna(0, subset=list(aggs))
    )
    with_venues = skew_join(
        races, venues.filter("meeting_id IS NOT NULL"), "meeting_id", "left"
    )
    return with_venues.select(
        "race_id",
        "date_utc",
        "venue",
        "race_class",
        "total_prize",
        "winning_time",
        *aggs,
    )
