"""Tests for Orchard's search and centroid clustering against a brute-force reference using Python integers."""

import hashlib
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from furlong.llm import queries
from furlong.llm.centroid_clustering import cluster_vectors
from furlong.llm.orchard import OrchardIndex, to_exact_integers
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def as_long(value: int) -> int | None:
    return value if value < 2**63 else None


def brute_force_clusters(
    rows: list[tuple],
    dimensions: int,
    clusters: int,
    iterations: int = 10,
    seed: int = 0,
) -> list[dict]:
    def sampling_key(row: tuple) -> tuple:
        return (
            "z"
            if row[0] is None
            else hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [
        vector for _, vector in sorted(valid_rows, key=sampling_key)[:clusters]
    ]
    for _ in range(iterations):
        members_by_cluster = {}
        for _, vector in valid_rows:
            members_by_cluster.setdefault(nearest(vector, centroids)[1], []).append(
                vector
            )
        for cluster_id, members in members_by_cluster.items():
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    assignments = [nearest(vector, centroids) for _, vector in valid_rows]
    inertias = [
        sum(
            distance
            for distance, assigned_id in assignments
            if assigned_id == cluster_id
        )
        for cluster_id in range(clusters)
    ]
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster_id,
            "distance": as_long(distance),
            "cluster_inertia": as_long(inertias[cluster_id]),
            "inertia": as_long(sum(inertias)),
            "centroid": ",".join(map(str, centroids[cluster_id])),
        }
        for (vec_id, _), (distance, cluster_id) in zip(
            valid_rows, assignments, strict=True
        )
    ]


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def assert_clusters_match_reference(spark, rows: list[tuple], *options) -> None:
    actual_df = (
        cluster_vectors(table(spark, rows), *options).described().drop("embedding")
    )
    assert_same_rows(actual_df, brute_force_clusters(rows, *options))


@pytest.mark.parametrize(
    ("dimensions", "reach", "unit"), [(1, 9, 1), (2, 3, 1), (3, 2, 1e30), (16, 500, 1)]
)
def test_search_returns_first_nearest_centroid_with_ties_and_duplicates(
    dimensions, reach, unit
):
    points = to_exact_integers(
        np.random.default_rng(1).integers(-reach, reach + 1, (330, dimensions)) * unit
    )
    actual = OrchardIndex(points[:30]).nearest(points)
    expected = [nearest(point, points[:30].tolist()) for point in points.tolist()]
    assert list(zip(actual.distances.tolist(), actual.clusters.tolist())) == expected


def test_search_does_not_prune_tie_at_exactly_twice_the_distance():
    assert OrchardIndex(np.array([[-5], [5]])).nearest(
        np.array([[0]])
    ).clusters.tolist() == [0]


def test_search_prunes_most_centroids():
    points = np.random.default_rng(2).integers(0, 10_000, (2500, 2))
    assert OrchardIndex(points[:500]).nearest(points[500:]).visits.mean() < 30


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_clusters(rows, dimensions=64, clusters=8, seed=3)
    for row in expected:
        row["centroid_sha256"] = hashlib.sha256(
            row.pop("centroid").encode()
        ).hexdigest()
    assert_same_rows(queries.centroid_clusters(spark, sample_dir), expected)


def test_handles_invalid_vectors_null_ids_and_empty_clusters_from_skew(spark):
    rng = Random(3)
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [0.0, math.inf],
        [-math.inf, 0.0],
    ]
    vectors = [
        *invalid_vectors,
        *[[-0.0, -1e-9]] * 90,
        *([rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(60)),
    ]
    rows = [
        *enumerate(vectors),
        (None, [1.0, 1.0]),
        (100, [2.0, 2.0]),
        (100, [2.0, 2.0]),
    ]
    assert_clusters_match_reference(spark, rows, 2, 6, 3)


def test_large_components_stay_exact_and_long_overflow_returns_null(spark):
    vectors = [
        [3e38, -3e38],
        [2e38, -1e38],
        [-1e9, 5.0],
        [0.5, 0.25],
        [0.75, -0.25],
        [1e300, 0.0],
        [0.0, 0.0],
    ]
    assert_clusters_match_reference(spark, list(enumerate(vectors)), 2, 4, 3)


def test_preserves_extra_columns_with_fewer_vectors_than_clusters(spark):
    vectors_df = with_conflicting_columns(
        table(spark, [(1, [1.0]), (2, [3.0])])
    ).withColumn("number", lit(None))
    clustering = cluster_vectors(
        vectors_df.withColumns({"CLUSTER": lit("mine"), "inertia": lit("mine")}), 1, 8
    )
    assert (sorted(clustering.centroids), clustering.sizes, clustering.inertias) == (
        [[1024], [3072]],
        [1, 1],
        [0, 0],
    )
    rows = collect_sorted(clustering.described(), "vec_id")
    assert list(rows[0]) == [
        *vectors_df.columns,
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid",
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_empty_result_without_valid_vectors(spark, rows):
    assert (
        cluster_vectors(table(spark, rows), 2, 3)
        .described()
        .select("distance", "centroid")
        .collect()
        == []
    )
