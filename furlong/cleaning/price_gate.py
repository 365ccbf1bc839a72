"""The only strict validation in runner cleaning: a starting price must be a number, a dash or blank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from furlong.functions.numbers import number
from furlong.operators.balance import skew_join
from furlong.schemas import HORSE_RESULTS, Table
from furlong.sources.store import Store

QUARANTINED_RUNNERS = Table(
    "quarantined_runners", HORSE_RESULTS.schema, HORSE_RESULTS.key
)


class UnreadablePricesError(ValueError):
    """Raised when strict cleaning finds unparseable starting prices."""


def quarantine_prices(raw_store: Store, clean_store: Store) -> DataFrame:
    """Copy rows with an unparseable price to ``quarantined_runners`` unchanged, and return them."""
    invalid_runners = raw_store.read(HORSE_RESULTS).filter(
        ~col("sp").isin("", "-") & number("sp").isNull()
    )
    return clean_store.publish(QUARANTINED_RUNNERS, invalid_runners)


def build_invalid_price_report(
    invalid_runners: DataFrame, horse_results: DataFrame
) -> DataFrame:
    """Return each invalid row with the invalid and total runner counts for its race."""
    invalid_counts = invalid_runners.groupBy("race_id").agg(
        count("*").alias("race_offenders")
    )
    runner_counts = horse_results.groupBy("race_id").agg(
        count("*").alias("race_runners")
    )
    invalid_prices = invalid_runners.selectExpr(
        "race_id", "running_number AS raw_number", "name", "sp"
    )
    return skew_join(
        invalid_prices, invalid_counts.join(runner_counts, "race_id"), "race_id"
    )


def validate_prices(raw_store: Store, clean_store: Store) -> None:
    """Quarantine rows with an unparseable price and raise ``UnreadablePricesError`` if there are any."""
    invalid_count = quarantine_prices(raw_store, clean_store).count()
    if invalid_count:
        raise UnreadablePricesError(
            f"{invalid_count} unreadable starting prices; see {QUARANTINED_RUNNERS.name}"
        )
