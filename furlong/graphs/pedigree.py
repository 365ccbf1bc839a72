"""Trace ancestry through sires and dams that have race results of their own."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from furlong.analytics.facts import starts
from furlong.operators.balance import skew_join
from furlong.operators.reshape import union_all
from furlong.sources.scratch import stage, stage_with_metrics

# Compact generations into one table at this interval to keep the query plan small for deep pedigrees.
_GENERATIONS_PER_COMPACTION = 8


def _deduplicate_ancestors(paths: DataFrame, generation: int) -> DataFrame:
    return (
        paths.filter("horse != ancestor")
        .groupBy("horse", "ancestor")
        .agg(
            lit(generation).alias("generation"),
            expr("if(min(side) = max(side), min(side), 'both') AS side"),
        )
    )


def resolve_parents(horse_results: DataFrame) -> DataFrame:
    """Return each horse's most frequently reported sire and dam, breaking ties alphabetically."""
    reported_parents = (
        starts(horse_results).unpivot("horse", ["sire", "dam"], "side", "name").dropna()
    )
    most_frequent_parents = (
        reported_parents.groupBy("horse", "side", "name")
        .count()
        .groupBy("horse", "side")
        .agg(expr("min_by(name, struct(-count, name)) AS ancestor"))
    )
    return _deduplicate_ancestors(most_frequent_parents, generation=1)


def find_ancestors(horse_results: DataFrame) -> DataFrame:
    """Find each horse's ancestors, with the length of the shortest paths and the ``side`` on which they start.

    The breadth-first search extends only paths to newly discovered ancestors, so it needs no depth
    limit and terminates even when reused names form a cycle.
    """
    frontier = stage(resolve_parents(horse_results))
    parent_edges = frontier.selectExpr("horse AS ancestor", "ancestor AS parent")
    visited = [frontier]
    for generation in count(2):
        paths = skew_join(frontier, parent_edges, "ancestor").selectExpr(
            "horse", "parent AS ancestor", "side"
        )
        unvisited = _deduplicate_ancestors(paths, generation).join(
            union_all(visited), ["horse", "ancestor"], "left_anti"
        )
        frontier, metrics = stage_with_metrics(unvisited, new=F.count("*"))
        if not metrics["new"]:
            break
        visited.append(frontier)
        if len(visited) > _GENERATIONS_PER_COMPACTION:
            visited = [stage(union_all(visited).hint("rebalance"))]
    return union_all(visited)
