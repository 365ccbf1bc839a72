"""Parse the plain-text error log of earlier runs and identify what still needs fetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    when,
)

from furlong.functions.dates import parse_iso_date
from furlong.functions.numbers import extract_number
from furlong.functions.text import after_first, before_first
from furlong.ingest.manifests import get_race_slugs
from furlong.schemas import ERROR_LOG, Table, build_schema
from furlong.sources.store import Store, insert_if_absent

LOGGED_FAILURES = Table(
    "logged_failures",
    build_schema(
        "line_id bigint, stage, unit, feed_date date, meeting_slug, race_slug, tries int, message"
    ),
    key=["line_id"],
)

_ERROR_LINE_PATTERN = r"(?Us)\AError on ([^\s:]+)(?: after ([0-9]+) tries)?: (.*)"


def parse_failures(error_log: DataFrame) -> DataFrame:
    """Parse each ``Error on UNIT[ after N tries]: MESSAGE`` line into a row, skipping headings and other lines.

    The stage is ``feed`` if the unit is a date, ``pages`` if it is a ``meeting/race`` slug pair, and otherwise ``unknown``.
    """
    has_slugs = col("unit").contains("/")
    stage = (
        when(isnotnull("feed_date"), "feed")
        .when(has_slugs, "pages")
        .otherwise("unknown")
    )
    return (
        error_log.filter(col("line_text").rlike(_ERROR_LINE_PATTERN))
        .withColumn("unit", regexp_extract("line_text", _ERROR_LINE_PATTERN, 1))
        .withColumn("feed_date", parse_iso_date("unit"))
        .withColumns(
            {
                "stage": stage,
                "meeting_slug": when(has_slugs, before_first("unit", "/")),
                "race_slug": after_first("unit", "/"),
                "tries": extract_number("line_text", _ERROR_LINE_PATTERN, 2, "int"),
                "message": regexp_extract("line_text", _ERROR_LINE_PATTERN, 3),
            }
        )
        .to(LOGGED_FAILURES.schema)
    )


def load_error_log(store: Store) -> None:
    """Insert the parsed log lines that are not already in ``logged_failures``."""
    store.commit(
        insert_if_absent(LOGGED_FAILURES, parse_failures(store.read(ERROR_LOG)))
    )


def find_unresolved_failures(
    failures: DataFrame, meetings: DataFrame, races: DataFrame, horse_results: DataFrame
) -> DataFrame:
    """Return the logged units still missing from the store, with their failure count and latest message.

    A date is unresolved if it has no meetings. A slug pair is unresolved if any matching race has no runners
    and was not abandoned.
    """
    failed_units = (
        failures.filter("stage != 'unknown'")
        .groupBy("stage", "unit", col("feed_date").alias("day"))
        .agg(
            count("*").alias("failures"),
            max_by("message", "line_id").alias("last_message"),
        )
    )
    loaded_dates = meetings.select(parse_iso_date("date_utc").alias("day")).distinct()
    unresolved_dates = failed_units.filter("stage = 'feed'").join(
        loaded_dates, "day", "left_anti"
    )

    races_with_runners = horse_results.select("race_id").distinct()
    pending_races = races.filter("is_abandoned IS NOT TRUE").join(
        races_with_runners, "race_id", "left_anti"
    )
    pending_slugs = (
        get_race_slugs(pending_races, meetings)
        .groupBy(concat("meeting_slug", lit("/"), "race_slug").alias("unit"))
        .agg(F.min("day").alias("day"), count("*").alias("open_races"))
    )
    unresolved_slugs = (
        failed_units.filter("stage = 'pages'").drop("day").join(pending_slugs, "unit")
    )
    unresolved = unresolved_slugs.unionByName(
        unresolved_dates, allowMissingColumns=True
    )
    return unresolved.select(
        "stage", "unit", "day", "open_races", "failures", "last_message"
    )
