"""K-means on embeddings using exact integer arithmetic, so results are independent of partitioning and retries.

Vectors are never shuffled. In each iteration, every task assigns its vectors with Orchard's algorithm and computes
partial sums per cluster. Spark aggregates these, and only the per-cluster totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    expr,
    forall,
    lit,
    sha2,
    struct,
)

from furlong.llm.batches import map_chunks
from furlong.llm.frames import (
    materialize,
    cast_void_columns,
    unique_column_name,
    with_struct_fields,
)
from furlong.llm.orchard import OrchardIndex, to_exact_integers

# The neighbour lists are sent to every task and grow quadratically with the cluster count: 200 MB at this limit.
MAX_CLUSTERS = 4096

# Totals are split into digits of this many bits so that Spark can sum them without overflow.
_DIGIT_BITS = 62

_LONG_LIMIT = 1 << 63


def _as_long(number: int) -> int | None:
    return number if number < _LONG_LIMIT else None


def _quantise(embeddings: pa.Array, scale: float) -> np.ndarray:
    components = embeddings.flatten().to_numpy().astype(np.float64)
    return to_exact_integers(np.floor(components * scale).reshape(len(embeddings), -1))


def _split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero digits of arbitrary-precision integers, each with the sign of its integer."""
    signs = np.sign(totals).astype(np.int64)
    magnitudes = np.abs(totals)
    for place in range(int(magnitudes.max()).bit_length() // _DIGIT_BITS + 1):
        digits = signs * (
            magnitudes >> place * _DIGIT_BITS & (1 << _DIGIT_BITS) - 1
        ).astype(np.int64)
        cells = np.flatnonzero(digits)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), place), "digit": digits[cells]}
        )


def _compute_cluster_totals(
    vectors: DataFrame, orchard: OrchardIndex, scale: float
) -> np.ndarray:
    """Return each cluster's vector count, sum of squared distances and component-wise sum."""
    num_clusters, dimensions = orchard.centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros((num_clusters, dimensions + 2), dtype=object)
        for batch in filter(len, batches):
            points = _quantise(batch["embedding"], scale)
            labels, distances, _ = orchard.nearest(points)
            order = np.argsort(labels)
            cluster_ids, group_starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            partial_totals[cluster_ids, 0] += sizes
            partial_totals[cluster_ids, 1] += np.add.reduceat(
                distances[order].astype(object), group_starts
            )
            partial_totals[cluster_ids, 2:] += np.add.reduceat(
                points[order], group_starts
            )
        yield from _split_into_digits(partial_totals.ravel())

    digits = vectors.select("embedding").mapInArrow(
        aggregate_partition, "cell long, place long, digit long"
    )
    digit_sums = digits.groupBy("cell", "place").agg(
        F.sum(col("digit").cast("decimal(38)"))
    )
    totals = np.zeros(num_clusters * (dimensions + 2), dtype=object)
    for cell, place, digit_sum in digit_sums.collect():
        totals[cell] += int(digit_sum) << place * _DIGIT_BITS
    return totals.reshape(num_clusters, -1)


def _is_valid_embedding(dimensions: int, scale: float) -> Column:
    """Check length and finiteness. Spark orders NaN above infinity, so one comparison rejects both."""
    is_finite = forall(
        "embedding",
        lambda component: F.abs(component.cast("double") * scale) < float("inf"),
    )
    return (array_size("embedding") == dimensions) & is_finite


def _init_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> pa.Array:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        vectors.select(id_hash.alias("lot"), "embedding")
        .orderBy(asc_nulls_last("lot"), "embedding")
        .limit(num_clusters)
    )
    return pa.array(
        [row.embedding for row in sample.select("embedding").toLocalIterator()],
        pa.list_(pa.float64()),
    )


def _assign_clusters(
    embeddings: pa.Array, orchard: OrchardIndex, scale: float
) -> tuple:
    labels, distances, _ = orchard.nearest(_quantise(embeddings, scale))
    return labels, (
        list(map(_as_long, distances)) if distances.dtype == object else distances
    )


@dataclass(frozen=True)
class Clustering:
    """The ``assigned`` vectors, with each cluster's centroid, size and inertia (sum of squared distances)."""

    assigned: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]

    def described(self) -> DataFrame:
        """Return ``assigned`` with ``cluster_inertia``, the total ``inertia`` and a comma-separated ``centroid``.

        Inertia values that overflow a long are null.
        """
        temp_col = unique_column_name(self.assigned, "cluster")
        total_inertia = _as_long(sum(self.inertias))
        cluster_stats = self.assigned.sparkSession.createDataFrame(
            pa.table(
                {
                    "number": pa.array(range(len(self.centroids)), pa.int32()),
                    "cluster_inertia": pa.array(
                        map(_as_long, self.inertias), pa.int64()
                    ),
                    "inertia": pa.array(
                        [total_inertia] * len(self.centroids), pa.int64()
                    ),
                    "centroid": pa.array(
                        [",".join(map(str, centroid)) for centroid in self.centroids],
                        pa.string(),
                    ),
                }
            )
        )
        stats_lookup = broadcast(cluster_stats.select(struct("*").alias(temp_col)))
        joined = self.assigned.join(
            stats_lookup, col("cluster") == col(temp_col)["number"], "left"
        )
        return with_struct_fields(joined, col(temp_col).dropFields("number")).drop(
            temp_col
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    scale: float = 1024,
    seed: int = 0,
) -> Clustering:
    """Run k-means on ``vectors (vec_id, embedding)``, quantising each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``; null ids sort last. Each
    iteration assigns every vector to the nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the floor of its vectors' mean. Empty clusters keep their centroid. A final assignment adds
    ``cluster`` and the squared ``distance``, which is null if it overflows a long.

    Rows are dropped if the embedding is null, has the wrong length, or has a null or non-finite component. With fewer
    vectors than ``clusters`` there are fewer centroids, and with none the result is empty. Duplicate rows are counted
    separately, and other columns pass through.
    """
    if dimensions < 1 or not 1 <= clusters <= MAX_CLUSTERS:
        raise ValueError(
            f"There must be at least one dimension, and from 1 to {MAX_CLUSTERS} clusters"
        )
    valid_vectors = materialize(
        cast_void_columns(vectors.filter(_is_valid_embedding(dimensions, scale)))
    )
    initial_centroids = _init_centroids(valid_vectors, clusters, seed)
    if not len(initial_centroids):
        return Clustering(
            with_struct_fields(
                valid_vectors, expr("struct(0 AS cluster, 0L AS distance)")
            ),
            [],
            [],
            [],
        )

    orchard = OrchardIndex(_quantise(initial_centroids, scale))
    totals = _compute_cluster_totals(valid_vectors, orchard, scale)
    for _ in range(rounds):
        sizes, sums = totals[:, :1], totals[:, 2:]
        new_centroids = to_exact_integers(
            np.where(sizes > 0, sums // np.maximum(sizes, 1), orchard.centroids)
        )
        if np.array_equal(new_centroids, orchard.centroids):
            break
        orchard = OrchardIndex(new_centroids)
        totals = _compute_cluster_totals(valid_vectors, orchard, scale)

    assignment = map_chunks(
        partial(_assign_clusters, orchard=orchard, scale=scale),
        "cluster int, distance long",
        col("embedding"),
    )
    return Clustering(
        with_struct_fields(valid_vectors, assignment),
        orchard.centroids.tolist(),
        *totals[:, :2].T.tolist(),
    )
