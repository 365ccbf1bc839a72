"""Tables of rejected records. Each load writes to its own table, so loads can run concurrently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit

from furlong.schemas import Table, build_schema
from furlong.sources.store import Store

# ``unit`` is the fetcher's unit of retry: a date or a pair of slugs. ``item`` distinguishes rejects
# within a unit and run: a position in the response, or the specific race when several share a slug.
_REJECT_SCHEMA = build_schema(
    "stage, unit, landed_at timestamp, item, tries int, reason, message"
)

FEED_REJECTS = Table(
    "feed_rejects", _REJECT_SCHEMA, ["unit", "landed_at", "item", "stage"]
)
PAGE_REJECTS = Table(
    "page_rejects", _REJECT_SCHEMA, ["item", "landed_at", "unit", "stage"]
)


def read_all_rejects(store: Store) -> DataFrame:
    """Return the union of the feed and page rejects."""
    return store.read(FEED_REJECTS, missing_ok=True).union(
        store.read(PAGE_REJECTS, missing_ok=True)
    )


def as_rejects(
    failures: DataFrame, stage: str, *, unit: Column, item: Column, detail: Column
) -> DataFrame:
    """Convert rows with ``landed_at``, ``tries`` and ``reason`` to the reject schema.

    ``message`` uses the line format of the plain-text error log that ``error_log`` parses.
    """
    message = format_string("Error on %s after %d tries: %s", unit, "tries", detail)
    return failures.select(
        lit(stage).alias("stage"),
        unit.alias("unit"),
        "landed_at",
        item.alias("item"),
        "tries",
        "reason",
        message.alias("message"),
    )
