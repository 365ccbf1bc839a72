"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling every distinct value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from furlong.analytics.facts import join_dated_meetings, starts
from furlong.schemas import HORSE_RESULTS, MEETINGS, Table, build_schema
from furlong.sources.store import Store

STABLE_SKETCHES = Table(
    "stable_sketches",
    build_schema("trainer, season int, starts bigint, horses binary"),
    ["trainer", "season"],
)

# 2^13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 1.2%.
_REGISTER_BITS = 13
# Bounds the quantile rank error at 1/1000 of the group size.
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = (10, 50, 90, 99)
# A frequent-items sketch overcounts by at most 3.5 / counters of the total, here 10% of the minimum share.
_COUNTER_CAPACITY_FACTOR = 35
_MERGE_BRANCHES = 1_000


def publish_stable_sketches(store: Store) -> DataFrame:
    """Overwrite and return the table of HyperLogLog sketches of horses per trainer and season."""
    sketches = (
        join_dated_meetings(starts(store.read(HORSE_RESULTS)), store.read(MEETINGS))
        .filter("trainer IS NOT NULL AND horse IS NOT NULL")
        .groupBy("trainer", "season")
        .agg(
            count("*").alias("starts"),
            hll_sketch_agg("horse", _REGISTER_BITS).alias("horses"),
        )
    )
    return store.publish(STABLE_SKETCHES, sketches)


def estimate_distinct_horses(sketches: DataFrame) -> DataFrame:
    """Estimate each trainer's distinct horse count from the sketches, per season and overall (``all``)."""
    season_sketches = sketches.selectExpr(
        "trainer", "string(season) AS period", "starts", "horses"
    )
    career_sketches = sketches.groupBy("trainer", lit("all").alias("period")).agg(
        F.sum("starts").alias("starts"), hll_union_agg("horses").alias("horses")
    )
    return season_sketches.unionByName(career_sketches).withColumn(
        "horses", hll_sketch_estimate("horses")
    )


def estimate_price_quantiles(
    horse_results: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Estimate starting price quantiles per state and season, for all runners and for winners."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        join_dated_meetings(starts(horse_results).filter("price IS NOT NULL"), meetings)
        .fillna("unknown", subset=["state"])
        .withColumn(
            "cohort", expr("explode(if(won, array('all', 'winners'), array('all')))")
        )
        .groupBy("state", "season", "cohort")
        .agg(
            count("*").alias("starts"),
            percentile_approx("price", quantiles, _QUANTILE_ACCURACY).alias("cuts"),
        )
        .selectExpr(
            "* EXCEPT (cuts)",
            *[
                f"cuts[{i}] AS p{percentile}"
                for i, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def find_frequent_connections(
    horse_results: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all trainers, jockeys and sires with at least ``min_share`` of the starts.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    sketch_sql = f"approx_top_k_accumulate(name, {math.ceil(_COUNTER_CAPACITY_FACTOR / min_share)})"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / min_share)})"
    return (
        starts(horse_results)
        .unpivot([], ["trainer", "jockey", "sire"], "role", "name")
        .filter("name IS NOT NULL")
        # Merge in two stages so that no single task receives a sketch from every scan task.
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("role", "branch")
        .agg(expr(f"{sketch_sql} AS sketch"), expr("count(*) AS starts"))
        .groupBy("role")
        .agg(expr(f"{top_k_sql} AS leaders"), expr("sum(starts) AS role_starts"))
        .selectExpr(
            "role", "inline(leaders) AS (name, estimated_starts)", "role_starts"
        )
        .filter(col("estimated_starts") >= 0.75 * min_share * col("role_starts"))
    )
