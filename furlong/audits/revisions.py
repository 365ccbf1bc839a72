"""Audits of the two write policies: updates ignored by first-write-wins, and values overwritten by reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, struct

from furlong.operators.balance import semi_join, materialize_distinct_keys
from furlong.operators.ordered import OrderedGroups
from furlong.operators.reshape import to_string_array, diff_columns
from furlong.schemas import HORSE_RESULTS, RACES, WRITE_ORDER


def ignored_race_updates(races: DataFrame, race_loads: DataFrame) -> DataFrame:
    """Return the column values that differ between each race's latest load and its retained row.

    The retained row is the stored row if one exists, otherwise the earliest load.
    """
    values = to_string_array(RACES.value_columns)
    write_order = struct(*WRITE_ORDER)
    load_summary = (
        race_loads.filter("race_id != ''")
        .groupBy("race_id")
        .agg(
            min_by(values, write_order).alias("earliest"),
            max_by(values, write_order).alias("latest_value"),
            F.max("landed_at").alias("latest_landed_at"),
        )
    )
    comparison = load_summary.join(
        races.select("race_id", values.alias("stored")), "race_id", "left"
    ).selectExpr(
        "race_id",
        "coalesce(stored, earliest) AS kept_value",
        "latest_value",
        "latest_landed_at",
    )
    changes = diff_columns(
        comparison, RACES.value_columns, "kept_value", "latest_value"
    )
    return changes.select(
        "race_id", "column_name", "kept_value", "latest_value", "latest_landed_at"
    )


def runner_revisions(horse_results: DataFrame, runner_loads: DataFrame) -> DataFrame:
    """Return column-level changes between consecutive versions of each runner, starting from the stored row."""
    key_columns = HORSE_RESULTS.key
    values = to_string_array(HORSE_RESULTS.value_columns).alias("new_value")
    loads = runner_loads.select(*key_columns, *WRITE_ORDER, values).dropDuplicates(
        ["load_id"]
    )
    stored_versions = semi_join(
        horse_results, materialize_distinct_keys(runner_loads, key_columns)
    ).select(*key_columns, values)
    versions = (
        OrderedGroups.by(
            loads.unionByName(stored_versions, allowMissingColumns=True),
            key_columns,
            WRITE_ORDER,
        )
        .with_running_total("version", lit(1))
        .with_neighbours("new_value")
        .rows()
        .filter("previous IS NOT NULL")
        .selectExpr(
            "load_id",
            *key_columns,
            "landed_at",
            "int(version)",
            "previous.new_value AS old_value",
            "new_value"
        )
    )
    changes = diff_columns(
        versions, HORSE_RESULTS.value_columns, "old_value", "new_value"
    )
    return changes.select(
        "load_id",
        "column_name",
        *key_columns,
        "landed_at",
        "version",
        "old_value",
        "new_value"
    )
