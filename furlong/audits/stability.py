"""Per-season drift of numeric runner features relative to the model training data.

Drift is measured by the population stability index (PSI) over the exact deciles of the training period. As a rule
of thumb, a PSI below 0.1 indicates no change, and one above 0.25 warrants retraining or checking the parser.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    split,
)

from furlong.analytics.facts import join_dated_meetings
from furlong.cleaning.runners import clean_runners
from furlong.models.training import CUTOFF
from furlong.operators.balance import skew_join
from furlong.operators.ordered import OrderedGroups
from furlong.sources.scratch import stage

_NUM_QUANTILES = 10


def _compute_bin_edges(value_counts: DataFrame) -> DataFrame:
    """Return the distinct baseline decile boundaries (10% to 90%) for each feature with baseline values."""
    baseline = value_counts.filter("is_baseline AND value IS NOT NULL")
    ordered_counts = OrderedGroups.by(
        baseline.groupBy("index", "value").agg(F.sum("count").alias("count")),
        ["index"],
        ["value"],
    )
    baseline_sizes = (
        ordered_counts.rows().groupBy("index").agg(F.sum("count").alias("size"))
    )
    cumulative_counts = skew_join(
        ordered_counts.with_running_total("through", col("count")).rows(),
        baseline_sizes,
        "index",
    )
    is_bin_edge = f"least({_NUM_QUANTILES} * through div size, {_NUM_QUANTILES - 1}) > {_NUM_QUANTILES} * (through - count) div size"
    return (
        cumulative_counts.filter(is_bin_edge)
        .groupBy("index")
        .agg(collect_list("value").alias("cuts"))
    )


def compute_population_stability(
    df: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Compute the PSI per feature and value of the ``period`` column, relative to the ``is_baseline`` rows.

    Nulls have their own bin, and each bin count is smoothed by adding 0.5. The PSI is null if there is no
    baseline. The input is scanned once; all later steps operate on value counts.
    """
    feature_values_sql = ", ".join(f"double({name})" for name in features)
    unpivoted = df.selectExpr(
        period,
        "is_baseline",
        f"posexplode(array({feature_values_sql})) AS (index, value)",
    )
    value_counts = stage(
        unpivoted.groupBy("index", period, "is_baseline", "value").count()
    )
    counts_with_edges = value_counts.join(
        broadcast(_compute_bin_edges(value_counts)), "index", "left"
    ).withColumn("cuts", coalesce("cuts", array()))
    binned = counts_with_edges.selectExpr(
        "*",
        "size(cuts) + 2 AS bins",
        "if(value IS NULL, 0, size(filter(cuts, cut -> cut < value)) + 1) AS bin",
    )

    def build_histogram_sql(condition: str) -> str:
        bin_sums = (
            f"sum(if(bin = {bin_index} AND {condition}, count, 0))"
            for bin_index in range(_NUM_QUANTILES + 1)
        )
        return f"array({', '.join(bin_sums)})"

    def build_proportions_sql(counts_column: str) -> str:
        total_sql = f"aggregate({counts_column}, 0L, (total, n) -> total + n)"
        return f"transform(slice({counts_column}, 1, bins), n -> (n + 0.5D) / ({total_sql} + 0.5D * bins))"

    period_histograms = binned.groupBy("index", period, "bins").agg(
        F.sum("count").alias("starts"),
        expr(f"{build_histogram_sql('true')} AS own"),
        expr(f"{build_histogram_sql('is_baseline')} AS part"),
    )
    baseline_counts = [
        F.sum(col("part")[bin_index]).over(Window.partitionBy("index"))
        for bin_index in range(_NUM_QUANTILES + 1)
    ]
    psi_terms_sql = f"zip_with({build_proportions_sql('own')}, {build_proportions_sql('baseline')}, (s, b) -> (s - b) * ln(s / b))"
    return period_histograms.withColumn("baseline", array(*baseline_counts)).select(
        get(split(lit(" ".join(features)), " "), "index").alias("feature"),
        period,
        "starts",
        col("own")[0].alias("null_count"),
        "bins",
        expr(
            f"if(array_max(baseline) > 0, aggregate({psi_terms_sql}, 0D, (a, b) -> a + b), NULL) AS stability_index"
        ),
    )


def compute_feature_drift(
    horse_results: DataFrame, meetings: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the per-season PSI of each cleaned int and double runner column, relative to starts before ``cutoff``."""
    cleaned = clean_runners(horse_results)
    features = [
        name for name, data_type in cleaned.dtypes if data_type in ("int", "double")
    ]
    return compute_population_stability(
        join_dated_meetings(cleaned, meetings).withColumn(
            "is_baseline", col("day") < cutoff
        ),
        features,
        "season",
    )
