"""Cluster horses into running styles by their positions at the 800 m mark, the 400 m mark and the finish."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, expr, lit

from furlong.analytics.facts import starts, with_field_size
from furlong.sources.scratch import stage_with_metrics

_STAGES = {"early": "pos_800", "turn": "pos_400", "finish": "place"}

_MIN_STARTS = 3
_MAX_RESTARTS = 20


def mean_positions(horse_results: DataFrame) -> DataFrame:
    """Return the mean position per stage, relative to field size, for horses with enough fully recorded starts."""
    has_valid_positions = " AND ".join(
        f"{position} BETWEEN 1 AND field_size" for position in _STAGES.values()
    )
    means = [
        expr(f"avg({position} / field_size) AS {name}")
        for name, position in _STAGES.items()
    ]
    return (
        with_field_size(starts(horse_results))
        .filter(f"horse IS NOT NULL AND {has_valid_positions}")
        .groupBy("horse")
        .agg(count("*").alias("starts"), *means)
        .filter(col("starts") >= _MIN_STARTS)
    )


def _fit_clusters(
    points: DataFrame, num_styles: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return the points with a cluster ``prediction``, and the non-empty cluster IDs sorted by mean early position."""
    clustered = (
        KMeans(k=num_styles, seed=seed, maxIter=200, tol=1e-3)
        .fit(points)
        .transform(points)
    )
    cluster_means = (
        clustered.groupBy("prediction").agg(avg("early").alias("early")).collect()
    )
    return clustered, [
        cluster.prediction
        for cluster in sorted(cluster_means, key=lambda cluster: cluster.early)
    ]


def running_styles(horse_results: DataFrame, num_styles: int = 4) -> DataFrame:
    """Return ``mean_positions`` with a k-means ``style`` label, numbered with front runners first."""
    horses, metrics = stage_with_metrics(
        mean_positions(horse_results), horses=count("*")
    )
    if not metrics["horses"]:
        return horses.withColumn("style", lit(None).cast("int"))
    points = horses.withColumn("features", array_to_vector(array(*_STAGES)))
    # A poor initialisation can leave a cluster empty even when there are enough distinct points.
    for seed in range(_MAX_RESTARTS):
        clustered, cluster_ids = _fit_clusters(points, num_styles, seed)
        if (
            len(cluster_ids) == num_styles
            or len(cluster_ids) == horses.select(*_STAGES).distinct().count()
        ):
            break
    else:
        raise RuntimeError(
            f"K-means left a cluster empty in all of {_MAX_RESTARTS} starts"
        )
    style = array_position(lit(cluster_ids), col("prediction")).cast("int")
    return clustered.select(*horses.columns, style.alias("style"))
