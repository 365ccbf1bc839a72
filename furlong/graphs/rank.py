"""PageRank over the graph of who beat whom, without materialising its edges.

Each defeat is an outgoing edge, and a horse splits its score equally among them. A horse's incoming contribution
from a race is therefore the sum of the shares of the horses behind it: a running total over the field.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from furlong.analytics.facts import starts
from furlong.graphs.beaten import horses_beaten
from furlong.graphs.fields import FIELD_SIZE_SKEW_THRESHOLD, placings
from furlong.operators.balance import skew_join
from furlong.operators.ordered import with_group_totals
from furlong.sources.scratch import stage_with_metrics

_DAMPING = 0.85


def _with_incoming_contributions(
    entries: DataFrame, max_field_size: int, ordinary_field: int
) -> DataFrame:
    """Add ``received``, the total ``share`` of the horses placed behind each entry in its race."""
    if max_field_size <= ordinary_field:
        behind_window = (
            Window.partitionBy("race_id")
            .orderBy(desc("place"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return entries.withColumn("received", F.sum("share").over(behind_window))
    place_totals = entries.groupBy("race_id", "place").agg(
        expr("zeroifnull(sum(share)) AS share")
    )
    running_totals = with_group_totals(
        place_totals.withColumn("from_last", -col("place")),
        ["race_id"],
        "from_last",
        ["share"],
        max_field_size,
    )
    return skew_join(
        entries,
        running_totals.selectExpr("race_id", "place", "through - share AS received"),
        ["race_id", "place"],
    )


def _scores(
    race_placings: DataFrame, iterations: int, max_field_size: int, ordinary_field: int
) -> DataFrame:
    """Run the PageRank iterations. Intermediate scores are scaled by the horse count N, so they start at 1 before N is known."""
    entries = race_placings.select("race_id", "horse", "place", "ahead")
    defeats = F.sum("ahead").alias("defeats")
    metric_exprs = {
        "horses": count("*"),
        "unspent": expr("avg(if(defeats = 0, score, 0))"),
    }
    scores = entries.groupBy("horse").agg(defeats, lit(1.0).alias("score"))
    num_horses = 0
    for _ in range(iterations):
        scores, metrics = stage_with_metrics(scores, **metric_exprs)
        contributions = scores.selectExpr(
            "horse", "try_divide(score, defeats) AS share"
        )
        num_horses = metrics["horses"]
        base_score = 1 - _DAMPING + _DAMPING * (metrics["unspent"] or 0)
        with_incoming = _with_incoming_contributions(
            skew_join(entries, contributions, "horse"), max_field_size, ordinary_field
        )
        score = expr(
            f"{base_score!r}D + {_DAMPING}D * coalesce(sum(received), 0) AS score"
        )
        scores = with_incoming.groupBy("horse").agg(defeats, score)
    return scores.select("horse", (col("score") / num_horses).alias("score"))


def compute_beaten_pagerank(
    horse_results: DataFrame,
    iterations: int = 20,
    ordinary_field: int = FIELD_SIZE_SKEW_THRESHOLD,
) -> DataFrame:
    """Compute each placed horse's PageRank ``score`` and ``horses_beaten``. Beating high-scoring horses counts for more.

    Unbeaten horses are dangling nodes whose score is redistributed evenly, so the scores sum to 1.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    race_placings, metrics = stage_with_metrics(
        placings(starts(horse_results)), largest=F.max("field_size")
    )
    scores = _scores(race_placings, iterations, metrics["largest"] or 0, ordinary_field)
    return scores.join(horses_beaten(race_placings), "horse")
