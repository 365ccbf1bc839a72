"""Deduplicate rows by key.

Spark also applies a ``row_number() = 1`` filter on the map side, so each task shuffles at most one
row per key, regardless of how many versions or duplicates the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Nulls sort first."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by ``order``. Non-null values take precedence over nulls."""
    return keep_first(rows, key, [desc(name) for name in order])
