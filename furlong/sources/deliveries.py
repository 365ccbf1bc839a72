"""Merge overlapping SQLite deliveries into the raw tables and record each delivery's changes in a ledger.

A *delivery* is a folder of database files. ``base`` is processed first and the rest in name order, so name them
by date. Deduplication keeps the first row per key, except for runners, where it keeps the latest.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    substr,
    substring_index,
)

from furlong.operators.keys import KeyFilter
from furlong.operators.reshape import union_all
from furlong.schemas import HORSE_RESULTS, RAW_TABLES, Table, build_schema
from furlong.sources import sqlite
from furlong.sources.folders import Folder
from furlong.sources.raw_tables import build_raw_inserts
from furlong.sources.scratch import stage
from furlong.sources.store import Store, append, upsert

FIRST_DELIVERY = "base"

# ``new_rows`` counts rows with a new key, and ``differing_rows`` counts rows that conflict with the existing row.
# ``table_rows`` is the table's row count after the delivery.
DELIVERY_LEDGER = Table(
    "delivery_ledger",
    build_schema(
        "delivery, table_name, row_count bigint, new_rows bigint, differing_rows bigint, table_rows bigint"
    ),
    ["delivery", "table_name"],
)


def _compare_with_stored(store: Store, table: Table, incoming: DataFrame) -> DataFrame:
    """Compare each incoming row with the version current at its ``turn``. Expects about one row per key per file."""
    existing = store.lookup(table, KeyFilter(incoming, table.key))
    window = Window.partitionBy(*table.key).orderBy("turn", "file", "row_id")
    values = struct(*table.value_columns)
    existing_values = (lag(values) if table is HORSE_RESULTS else first(values)).over(
        window
    )
    is_new = row_number().over(window) == 1
    flags = {
        "is_new": is_new,
        "differs": ~is_new & ~values.eqNullSafe(existing_values),
        "is_last": isnull(lead("turn").over(window)),
    }
    versions = incoming.unionByName(existing, allowMissingColumns=True).withColumns(
        flags
    )
    return stage(versions.filter("turn IS NOT NULL"))


def _ledger(
    store: Store, merge_order: DataFrame, table: Table, comparison: DataFrame
) -> DataFrame:
    counts = comparison.groupBy("turn").agg(
        expr("count(*) AS row_count"),
        expr("count_if(is_new) AS new_rows"),
        expr("count_if(differs) AS differing_rows"),
    )
    cumulative_new_rows = F.sum("new_rows").over(
        Window.partitionBy("table_name").orderBy("turn")
    )
    entries = (
        merge_order.join(counts, "turn", "left")
        .fillna(0)
        .withColumn("table_name", lit(table.name))
    )
    return entries.withColumn(
        "table_rows", store.read(table, missing_ok=True).count() + cumulative_new_rows
    )


def merge_deliveries(store: Store, address: str) -> None:
    """Merge all deliveries under ``address`` that are not yet in the ledger, in a single pass and commit.

    ``address`` can be on any file system Spark can read. A delivery must be complete when it becomes visible;
    folders starting with ``_`` or ``.`` are ignored. Late-arriving deliveries are applied after those already merged.
    """
    folder = Folder(store.spark, address)
    ledger = store.read(DELIVERY_LEDGER, missing_ok=True)
    merged = {delivery for delivery, in ledger.select("delivery").distinct().collect()}
    pending = [
        name
        for name in folder.names()
        if name not in merged and not name.startswith(("_", "."))
    ]
    if not pending:
        return
    pending.sort(key=lambda name: name != FIRST_DELIVERY)
    merge_order = store.spark.createDataFrame(
        pa.table({"turn": range(len(pending)), "delivery": pending})
    )
    source_tables = sqlite.read_databases(
        store.spark, [(folder / name).location for name in pending]
    )
    delivery = substring_index(substr("file", lit(len(folder.qualified) + 2)), "/", 1)
    comparisons = {
        table.name: _compare_with_stored(
            store,
            table,
            source_tables[table.name].join(
                broadcast(merge_order), delivery == merge_order.delivery
            ),
        )
        for table in RAW_TABLES
    }
    entries = union_all(
        _ledger(store, merge_order, table, comparisons[table.name])
        for table in RAW_TABLES
    )
    runners = comparisons.pop(HORSE_RESULTS.name)
    store.commit(
        *build_raw_inserts(
            store, {name: df.filter("is_new") for name, df in comparisons.items()}
        ),
        upsert(HORSE_RESULTS, runners.filter("is_last")),
        append(DELIVERY_LEDGER, entries),
    )
