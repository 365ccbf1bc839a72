"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to fixed reference fingerprints, the *pivots*. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the distance
between them, so a pair is pruned if the largest difference exceeds the radius. Only the remaining candidate pairs are
compared bitwise.

The table also provides the blocking keys for candidate generation. Pivots are grouped into families, each differing
from a base pivot only within its own subset of the bits. A differing bit therefore changes the distances of just one
family relative to the base, so a pair within the radius matches exactly on at least two of ``radius + 2`` families.
Each fingerprint is assigned to one bucket, or *cell*, per pair of families. Oversized cells are split using a new
table that partitions the bits differently, without losing any matching pairs.
"""

import random
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, xxhash64

from furlong.llm.batches import (
    lengths_to_offsets,
    map_chunks,
    concat_ranges,
    join_with_spaces,
    split_words,
)
from furlong.llm.frames import (
    materialize_with_row_ids,
    materialize,
    materialize_steps,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from furlong.operators.balance import skew_join
from furlong.operators.components import connected_components

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_PIVOTS_PER_FAMILY = 10
_CHUNK_BYTES = 256 << 10


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, bounds = split_words(texts, lower=True)
    data, offsets = join_with_spaces(words)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, np.repeat(bounds[1:], shingle_counts))
    shingles = map(
        data.__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, _FINGERPRINT_BITS
    )
    bit_counts = np.array(
        [
            doc_bits.sum(axis=0, dtype=np.int32)
            for doc_bits in np.split(bits, lengths_to_offsets(shingle_counts)[1:-1])
        ]
    )
    return np.packbits(
        bit_counts > shingle_counts[:, None] // 2, bitorder="little"
    ).view("<i8")


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits that are set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Text shorter than a shingle is treated as one
    shingle. Text that is null or has no words gets fingerprint 0.
    """
    return map_chunks(
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "bits long",
        text_bytes(),
        limit=_CHUNK_BYTES,
    ).getField("bits")


def _build_pivots(num_families: int, depth: int) -> list[int]:
    """Return the base pivot followed by the pivots of each family.

    A bit's family is given by digit ``depth`` of its index in base ``num_families``.
    """
    rng = random.Random(depth)
    base = rng.getrandbits(_FINGERPRINT_BITS)
    pivots = [base]
    for family in range(num_families):
        mask = sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if bit // num_families**depth % num_families == family
        )
        pivots += [
            base ^ (rng.getrandbits(_FINGERPRINT_BITS) & mask)
            for _ in range(_PIVOTS_PER_FAMILY)
        ]
    return np.array(pivots, np.uint64).view(np.int64).tolist()


def _pivot_distances(pivots: list[int]) -> Column:
    return expr(
        f"array({', '.join(f'tinyint(bit_count(fingerprint ^ {pivot}L))' for pivot in pivots)})"
    )


def _cells(num_families: int) -> Column:
    """Explode a row of the distance table into subcells of its current cell, one per pair of families."""
    relative_distances = [
        ", ".join(
            f"distances[{1 + family * _PIVOTS_PER_FAMILY + k}] - distances[0]"
            for k in range(_PIVOTS_PER_FAMILY)
        )
        for family in range(num_families)
    ]
    keys = (
        f"xxhash64(cell, {a}, {b}, {relative_distances[a]}, {relative_distances[b]})"
        for a, b in combinations(range(num_families), 2)
    )
    return expr(f"explode(array({', '.join(keys)}))")


def _find_pairs_within_cells(
    cells: DataFrame, num_pivots: int, radius: int
) -> DataFrame:
    differences = ", ".join(
        f"abs(a.distances[{k}] - b.distances[{k}])" for k in range(num_pivots)
    )
    join_condition = expr(
        f"a.cell = b.cell AND a.fingerprint < b.fingerprint AND greatest({differences}) <= {radius}"
    )
    candidates = (
        cells.alias("a")
        .join(cells.alias("b"), join_condition)
        .selectExpr("a.fingerprint AS a", "b.fingerprint AS b")
    )
    return candidates.filter(f"bit_count(a ^ b) <= {radius}")


def find_similar_pairs(
    fingerprints: DataFrame, radius: int = 2, cell_size: int = 48
) -> DataFrame:
    """Return all unique pairs ``(a, b)`` of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Cells with more than ``cell_size`` fingerprints are split further; this setting does not affect the result.
    """
    if radius < 0:
        raise ValueError("The radius must not be negative")
    num_families = radius + 2
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", lit(0).cast("long"))
    )
    pair_dfs = []
    for depth in count():
        pivots = _build_pivots(num_families, depth)
        with_distances = pending.withColumn("distances", _pivot_distances(pivots))
        assignments = with_distances.select(
            "fingerprint", _cells(num_families).alias("cell")
        )
        cell_counts = assignments.groupBy("cell").count().filter("count > 1")
        # Once the families have separated all bit positions, only a few bits can vary within a cell, so it is small.
        can_split = radius > 0 and num_families ** (depth + 1) < _FINGERPRINT_BITS
        should_split = (col("count") > cell_size) & lit(can_split)
        distance_table = materialize(
            skew_join(assignments, cell_counts, "cell").withColumn(
                "distances", _pivot_distances(pivots)
            )
        )
        pair_dfs.append(
            _find_pairs_within_cells(
                distance_table.filter(~should_split), len(pivots), radius
            )
        )
        pending = distance_table.filter(should_split).select("fingerprint", "cell")
        if pending.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()


def _min_per_component(values: DataFrame, radius: int) -> DataFrame:
    """Return each ``fingerprint`` with the minimum ``value`` in its connected component."""

    def compute_minima() -> DataFrame:
        fingerprint_minima = materialize(
            values.groupBy("fingerprint").agg(F.min("value").alias("value"))
        )
        components = connected_components(
            find_similar_pairs(fingerprint_minima, radius)
        ).toDF("fingerprint", "group")
        labelled = materialize(
            fingerprint_minima.join(components, "fingerprint", "left")
        )
        members = labelled.filter("group IS NOT NULL")
        component_minima = members.groupBy("group").agg(F.min("value").alias("value"))
        return (
            labelled.filter("group IS NULL")
            .unionByName(skew_join(members.drop("value"), component_minima, "group"))
            .drop("group")
        )

    return materialize_steps(values.sparkSession, compute_minima)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in the document's group.

    A group is a connected component of documents whose fingerprints differ in at most ``radius`` bits. Exact
    duplicates share a fingerprint and are never compared pairwise. Texts without words form one group.
    ``component_id`` is null only if every ID in the group is null. Rows with duplicate IDs are each grouped by
    their own text.
    """
    fingerprinted, row_id_col = materialize_with_row_ids(
        documents.withColumn("fingerprint", fingerprint(shingle_words)).drop(
            "text", "component_id"
        )
    )
    component_ids = _min_per_component(
        fingerprinted.select("fingerprint", col("doc_id").alias("value")), radius
    )
    joined = fingerprinted.join(
        component_ids.toDF("fingerprint", "component_id"), "fingerprint"
    )
    return with_struct_fields(joined, struct("fingerprint", "component_id")).drop(
        row_id_col
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text and
    then by row ID, so identical rows are also deduplicated.
    """
    fingerprint_col = unique_column_name(documents, "fingerprint")
    tie_break_col = unique_column_name(documents, "tie_break")
    fingerprinted, row_id_col = materialize_with_row_ids(
        documents.withColumns(
            {
                fingerprint_col: fingerprint(shingle_words),
                tie_break_col: xxhash64(text_bytes()),
            }
        )
    )
    sort_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", tie_break_col, row_id_col
    )
    min_keys = _min_per_component(
        fingerprinted.select(
            col(fingerprint_col).alias("fingerprint"), sort_key.alias("value")
        ),
        radius,
    )
    return fingerprinted.join(
        min_keys.select(f"value.{row_id_col}").distinct(), row_id_col, "left_semi"
    ).drop(row_id_col, fingerprint_col, tie_break_col)
