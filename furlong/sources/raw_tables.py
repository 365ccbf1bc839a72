"""Create, load, compact and profile the raw layer's tables."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    when,
    zeroifnull,
)

from furlong.operators.reshape import union_all, value_counts
from furlong.schemas import MEETINGS, RACES, RAW_TABLES, Table
from furlong.sources.months import with_month_partition
from furlong.sources.store import Store, TableWrite, insert_if_absent, replace


def create_if_absent(store: Store) -> None:
    """Create any missing raw tables as empty tables, leaving existing ones unchanged."""
    missing = [table for table in RAW_TABLES if not store.has(table)]
    store.commit(
        *[replace(table, store.read(table, missing_ok=True)) for table in missing]
    )


def build_raw_inserts(
    store: Store, table_dfs: Mapping[str, DataFrame]
) -> list[TableWrite]:
    """Build insert-if-absent writes for the given raw tables, partitioning races by their meeting's month."""
    races = with_month_partition(
        table_dfs[RACES.name],
        store.read(MEETINGS, missing_ok=True),
        table_dfs[MEETINGS.name],
    )
    table_dfs = {**table_dfs, RACES.name: races}
    return [
        insert_if_absent(table, table_dfs[table.name])
        for table in RAW_TABLES
        if table.name in table_dfs
    ]


def copy_raw_tables(source: Store, target: Store) -> None:
    """Copy raw rows from ``source`` whose keys are missing from ``target``."""
    target.commit(
        *build_raw_inserts(
            target, {table.name: source.read(table) for table in RAW_TABLES}
        )
    )


def compact(store: Store, tables: Sequence[Table] = RAW_TABLES) -> None:
    """Rewrite tables as sorted, non-overlapping files, moving races with a meeting date to their monthly partition."""
    writes = []
    for table in tables:
        df = (
            with_month_partition(store.read(RACES), store.read(MEETINGS))
            if table is RACES
            else store.read(table)
        )
        writes.append(replace(table, df.orderBy(*table.order)))
    store.commit(*writes)


def data_dictionary(store: Store) -> DataFrame:
    """Return one row per raw column with its position, type, key position, parent table and table row count."""
    return union_all(_describe_table(table, store.read(table)) for table in RAW_TABLES)


def _describe_table(table: Table, df: DataFrame) -> DataFrame:
    column_metadata = [
        {
            "column_name": field.name,
            "position": position,
            "data_type": field.dataType.simpleString(),
            "key_position": (
                table.key.index(field.name) + 1 if field.name in table.key else None
            ),
            "refers_to": table.refers_to.get(field.name),
        }
        for position, field in enumerate(df.schema, start=1)
    ]
    entry_schema = "column_name string, position int, data_type string, key_position int, refers_to string"
    entries = from_json(
        lit(json.dumps(column_metadata)), f"array<struct<{entry_schema}>>"
    )
    row_count_df = df.agg(count("*").alias("table_rows"))
    return row_count_df.select(
        lit(table.name).alias("table_name"), inline(entries), "table_rows"
    )


def column_totals(store: Store) -> DataFrame:
    """Compute control totals for every raw column, for reconciling a copy with its source.

    ``total`` is the sum of lengths for strings, the sum of values for numbers, and the true count for booleans.
    """
    return union_all(
        _table_control_totals(table, store.read(table)) for table in RAW_TABLES
    )


def _table_control_totals(table: Table, df: DataFrame) -> DataFrame:
    def has_type(type_name: str) -> Column:
        return col("column_name").isin(
            [name for name, data_type in df.dtypes if data_type == type_name]
        )

    numeric_value = (
        when(has_type("string"), length("text"))
        .when(has_type("boolean"), expr("int(text = 'true')"))
        .otherwise(expr("double(text)"))
    )
    return (
        value_counts(df, table.columns)
        .groupBy(lit(table.name).alias("table_name"), "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(text IS NULL, count, 0)) AS null_count"),
            expr("sum(if(text = '', count, 0)) AS empty_count"),
            expr("count(text) AS distinct_count"),
            zeroifnull(F.sum(col("count") * numeric_value)).alias("total"),
        )
    )
