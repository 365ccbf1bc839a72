"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, reverse


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _string_array_sql(values: Iterable[str]) -> str:
    escaped = [value.replace("\\", "\\\\").replace("'", "\\'") for value in values]
    return "array({})".format(", ".join(f"'{value}'" for value in escaped))


def pivot_cells(
    df: DataFrame, cells: Column | str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot an array of ``(label, value)`` cells, using ``columns`` to map labels to new column names.

    Null values are skipped, duplicate labels use the last value, and missing labels yield null. The pivot
    is computed within each row, so it needs no shuffle. All labels are looked up in a single expression
    because a lookup per column would generate a method too large for the JVM to compile.
    """
    lookup_sql = f"""transform(array(_cells.label), labels ->
        transform({_string_array_sql(columns)}, wanted -> get(_cells, int(array_position(labels, wanted)) - 1).value))[0]"""
    select_exprs = [
        f"_picked[{index}] AS `{name}`" for index, name in enumerate(columns.values())
    ]
    return (
        df.withColumn(
            "_cells", reverse(F.filter(cells, lambda cell: cell["value"].isNotNull()))
        )
        .withColumn("_picked", expr(lookup_sql))
        .selectExpr("* EXCEPT (_cells, _picked)", *select_exprs)
    )


def to_string_array(columns: Sequence[str]) -> Column:
    """Return the values of ``columns`` as a string array, for comparing versions of a row."""
    return expr("array({})".format(", ".join(f"string(`{name}`)" for name in columns)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct ``text`` value per ``column_name``, using a single scan.

    Every column gets a row for null, even with a count of 0, so all columns appear when ``df`` is empty.
    """
    stack_args = ", ".join(
        f"{index}, string(`{name}`)" for index, name in enumerate(columns)
    )
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (index, text)", "1 AS weight"
    )
    null_rows = df.sparkSession.range(0, len(columns), 1, numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    counts = (
        unpivoted.union(null_rows)
        .groupBy("index", "text")
        .agg(F.sum("weight").alias("count"))
    )
    return counts.selectExpr(
        f"{_string_array_sql(columns)}[index] AS column_name", "text", "count"
    )


def diff_columns(
    df: DataFrame, columns: Sequence[str], old: str, new: str
) -> DataFrame:
    """Return one row per ``column_name`` that differs between two ``to_string_array`` arrays (null-safe).

    The ``old`` and ``new`` arrays are replaced by that column's old and new values.
    """
    changes_sql = f"""
        filter(
            transform({_string_array_sql(columns)}, (name, i) -> struct(name, {old}[i] AS old, {new}[i] AS new)),
            change -> NOT change.old <=> change.new
        )"""
    return df.selectExpr(
        f"* EXCEPT ({old}, {new})",
        f"inline({changes_sql}) AS (column_name, {old}, {new})",
    )
