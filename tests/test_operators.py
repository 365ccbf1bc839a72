"""Tests for the generic DataFrame operators, including groups that span multiple partitions."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct

from furlong.operators.balance import (
    skew_join,
    sparse_left_join,
    bloom_semi_join,
    repartition_small_scan,
)
from furlong.operators.components import connected_components
from furlong.operators.ordered import OrderedGroups, exact_median
from furlong.operators.precedence import keep_first, keep_last
from furlong.operators.reshape import (
    to_string_array,
    diff_columns,
    pivot_cells,
    value_counts,
)
from tests.support import assert_same_rows, executed_plan, group_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE string(id % 997) END AS key"
    return spark.range(0, 30_000, 1, 12).selectExpr(
        "id", key_expr, "double(hash(id) % 1000) AS value"
    )


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    totals_df = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.sum(expr("id * total")))
        for joined_df in (
            skewed.join(totals_df, "key"),
            skew_join(skewed, totals_df, "key"),
        )
    )
    assert "skew=true" not in executed_plan(plain_join_df)
    assert "skew=true" in executed_plan(skew_join_df)


def test_skew_join_matches_null_keys(skewed):
    assert skew_join(skewed, skewed.groupBy("key").count(), "key").count() == 30_000


def test_scan_is_repartitioned_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(0, 100, 1, cores)
    assert repartition_small_scan(parallel_df, ["id"]) is parallel_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1), ["id"]).rdd.getNumPartitions()
        == cores
    )


def test_ordered_groups_match_plain_window_when_hot_key_is_split(skewed, many_slices):
    ordered_groups = OrderedGroups.by(skewed, ["key"], ["id"])
    assert (
        ordered_groups.sliced.filter("key = 'hot'").select("_slice").distinct().count()
        > 1
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "previous": lag(struct("id")).over(window),
            "following": lead(struct("id")).over(window),
            "total": F.sum("value").over(window),
        }
    )
    actual_df = (
        ordered_groups.with_neighbours("id")
        .with_running_total("total", col("value"))
        .rows()
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_exact_median(skewed, many_slices):
    expected = [
        {
            "key": key,
            "observations": len(rows),
            "median": median(row["value"] for row in rows),
        }
        for (key,), rows in group_rows(collect_rows(skewed), "key").items()
    ]
    assert_same_rows(exact_median(skewed, ["key"], "value"), expected)


def test_deduplication_applies_partial_group_limit_before_shuffle(skewed):
    first_df, last_df = (
        deduplicate(skewed, ["key"], ["id"]) for deduplicate in (keep_first, keep_last)
    )
    assert [df.filter("key = 'hot'").first().id for df in (first_df, last_df)] == [
        0,
        29_997,
    ]
    assert "row_number(), 1, Partial" in executed_plan(first_df)


@pytest.mark.parametrize("edges_per_task", [20, 100_000])
def test_connected_components_of_long_chains(spark, many_slices, edges_per_task):
    nodes = Random(1).sample(range(10_000), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)],
        "a int, b int",
    )
    components = group_rows(
        collect_rows(connected_components(edges_df, edges_per_task)), "component"
    )
    assert sorted(
        sorted(row["node"] for row in rows) for rows in components.values()
    ) == sorted(map(sorted, chains))


def test_pivot_uses_last_non_null_value(spark):
    cells = [("it's", "1"), ("b", "2"), ("it's", "3"), ("it's", None)]
    df = spark.createDataFrame(
        [(cells,), (None,)], "cells array<struct<label: string, value: string>>"
    )
    pivoted_df = pivot_cells(df, "cells", {"it's": "first", "c": "absent"})
    assert list(map(tuple, pivoted_df.select("first", "absent").collect())) == [
        ("3", None),
        (None, None),
    ]


def test_diff_columns_distinguishes_null_from_empty_string(spark):
    df = spark.createDataFrame(
        [(None, "", 1, 1)], "a string, new_a string, b int, new_b int"
    )
    versions_df = df.select(
        to_string_array(["a", "b"]).alias("old"),
        to_string_array(["new_a", "new_b"]).alias("new"),
    )
    assert collect_rows(diff_columns(versions_df, ["a", "b"], "old", "new")) == [
        {"column_name": "a", "old": None, "new": ""}
    ]


def test_value_counts_list_every_column_of_an_empty_table(spark):
    counts_df = value_counts(
        spark.range(0).selectExpr("id AS a", "id AS b"), ["a", "b"]
    )
    assert sorted(map(tuple, counts_df.collect())) == [("a", None, 0), ("b", None, 0)]


def test_sparse_left_join_matches_plain_join_and_bloom_filter_prunes_most_rows(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(6000).selectExpr(
        "id", "nullif(id % 3000, 7) AS key", "'mine' AS _word", "1 AS _bits"
    )
    lookup_df = spark.range(0, 3000, 50).selectExpr(
        "nullif(id, 50) AS key", "explode(array(1, 2)) AS value"
    )
    assert_same_rows(
        sparse_left_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )
    assert (
        sparse_left_join(df, lookup_df.limit(0), "key").filter("value IS NULL").count()
        == 6000
    )
    assert bloom_semi_join(df, lookup_df.select("key"), lookup_df.count()).count() < 200
