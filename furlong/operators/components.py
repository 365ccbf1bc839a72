"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The graph shrinks by
a constant factor each time, so the iteration count is logarithmic in its size, regardless of its diameter.
Before each iteration, every task applies path compression to its local edges, much like a map-side combine.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from furlong.operators.balance import skew_join
from furlong.sources.scratch import stage, stage_with_metrics

# Number of Arrow batches a task holds in memory at once: a million edges by default.
_BATCHES_PER_CHUNK = 100

# Use fewer tasks as the graph shrinks, since a task with only a few disconnected edges has no paths to compress.
_EDGES_PER_TASK = 100_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return equivalent edges that link each node directly to the lowest-hash node of its component in ``edges``."""
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    hash_order = np.argsort(np.concatenate([edges["hash_a"], edges["hash_b"]]))
    encoded = endpoints.take(hash_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[hash_order] = encoded.indices
    a, b = np.split(node_indices, 2)
    root = np.arange(len(encoded.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {"a": encoded.dictionary, "b": encoded.dictionary.take(root)}
    )


def _orient_edges_by_hash(
    edges: DataFrame, seed: int, max_tasks: int | None
) -> DataFrame:
    """Return edges with the same connectivity in which ``b`` has the lower hash, using at most ``max_tasks`` tasks."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            yield _to_star_edges(pa.Table.from_batches(chunk))

    deduped = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    hashed = deduped.selectExpr(
        "*", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    return (
        (hashed.coalesce(max_tasks) if max_tasks else hashed)
        .mapInArrow(compress_paths, deduped.schema)
        .filter("a != b")
    )


def _relabel(edges: DataFrame, merges: DataFrame, node_col: str) -> DataFrame:
    joined = skew_join(edges, merges.toDF(node_col, "merged_into"), node_col, "left")
    return joined.withColumn(node_col, coalesce("merged_into", node_col)).drop(
        "merged_into"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(a, b)``, label each non-isolated ``node`` with a representative member of its ``component``."""
    merge_history, max_tasks = [], None
    for seed in count():
        edges, metrics = stage_with_metrics(
            _orient_edges_by_hash(edges, seed, max_tasks), remaining=F.count("*")
        )
        if not metrics["remaining"]:
            break
        max_tasks = metrics["remaining"] // edges_per_task + 1
        candidates = edges.selectExpr("explode(array(a, b)) AS node", "b")
        representatives = candidates.groupBy("node").agg(
            expr(f"min_by(b, xxhash64({seed}, b)) AS component")
        )
        merges = stage(representatives.coalesce(max_tasks))
        edges = _relabel(_relabel(edges, merges, "a"), merges, "b")
        merge_history.append(merges)

    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merges in reversed(merge_history):
        labels = _relabel(merges, labels, "component")
    return labels
