"""Join and partitioning helpers that balance load across tasks."""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    concat_ws,
    expr,
    octet_length,
    rand,
    xxhash64,
    zeroifnull,
)

from furlong.sources.scratch import checkpoint, observe_metrics

# Broadcast threshold for a key set, whose size is estimated as each key's string length plus a fixed overhead.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_KEY = 48

# The Bloom filter uses one 64-bit word for every few keys, capped at the broadcast threshold.
_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = BROADCAST_BYTES // 8

# Each range scan decodes an unsorted file in full, so use few ranges, each large enough to justify a task.
_MAX_RANGES = 8
_LEAST_RANGE_BYTES = 1 << 20
_SAMPLES_PER_RANGE = 50


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` with null-safe equality, using a plan that lets Spark split skewed keys.

    Adaptive query execution broadcasts ``lookup`` if its runtime size allows, and otherwise splits skewed
    partitions of ``df``. It only splits when both join inputs come directly from a shuffle and no downstream
    operator relies on the partitioning. Joining rows to their own aggregates, or joining twice on the same key,
    breaks that condition and would leave the hot key in one task. Adding the key's hash to the join keys forces
    dedicated shuffles and provides a numeric sort key, which is faster to sort than a string.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_col = {"_key_hash": xxhash64(*join_keys)}
    lookup_aliases = {name: f"_lookup_{name}" for name in [*hash_col, *join_keys]}
    condition = expr(
        " AND ".join(
            f"`{name}` <=> `{alias}`" for name, alias in lookup_aliases.items()
        )
    )
    renamed = lookup.withColumns(hash_col).withColumnsRenamed(lookup_aliases)
    return (
        df.withColumns(hash_col)
        .join(renamed, condition, how)
        .drop(*hash_col, *lookup_aliases.values())
    )


def estimate_key_bytes(key: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the broadcast size of the keys in bytes."""
    return zeroifnull(F.sum(octet_length(concat_ws("", *key)) + _BYTES_PER_KEY))


def materialize_distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Checkpoint the distinct keys of ``df``, adding a broadcast hint if they are small enough.

    A small batch can then filter a large table with ``semi_join`` without shuffling that table.
    """
    keys, observation = observe_metrics(
        df.select(*key).distinct(), bytes=estimate_key_bytes(key)
    )
    keys = checkpoint(keys)
    return broadcast(keys) if observation.get["bytes"] <= BROADCAST_BYTES else keys


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left-semi join ``df`` to ``keys`` on all columns of ``keys``."""
    return df.join(keys, keys.columns, "left_semi")


def _bloom_filter_join(
    df: DataFrame, keys: DataFrame, count: int, how: str
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(
        f"pmod({hash_sql} >> 24, {min(count // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)})"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom,
        (word_index == bloom["_word"]) & (mask.bitwiseAND(bloom["_bits"]) == mask),
        how,
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Approximate a ``semi_join`` against ``count`` keys without shuffling ``df``, regardless of the key count.

    Broadcasts a size-bounded Bloom filter that sets four bits of one word per key. The false positive rate is
    about 0.5% and rises gradually beyond 30 million keys.
    """
    return _bloom_filter_join(df, keys, count, "left_semi")


def sparse_left_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left-join a stored ``lookup`` that matches few rows of ``df``, shuffling only the candidate matches.

    The remaining rows bypass the join, at the cost of scanning ``df`` twice. Null keys never match.
    """
    keys, count = lookup.select(on), lookup.count()
    joined = bloom_semi_join(df, keys, count).join(lookup, on, "left")
    return _bloom_filter_join(df, keys, count, "left_anti").unionByName(
        joined, allowMissingColumns=True
    )


def repartition_small_scan(scan: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores, ahead of expensive per-row work.

    A scan with enough partitions is returned unchanged, so large inputs incur no extra shuffle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = scan.select().rdd.getNumPartitions()
    return scan.repartition(parallelism, *key) if num_partitions < parallelism else scan


def split_into_ranges(
    scan: DataFrame, column: str, file_sizes: Collection[int]
) -> list[DataFrame]:
    """Split a scan of too few files into roughly equal ranges of ``column``, to run in parallel without a shuffle.

    Each row is in exactly one range, and nulls are in the first. Scans of many files or tiny files are not split.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        parallelism, _MAX_RANGES, -(-sum(file_sizes) // _LEAST_RANGE_BYTES)
    )
    if num_ranges <= len(file_sizes):
        return [scan]
    sample = (
        scan.select(column)
        .dropna()
        .orderBy(rand(0))
        .take(num_ranges * _SAMPLES_PER_RANGE)
    )
    values = sorted(row[0] for row in sample)
    col = F.col(column)
    if not values:
        return [scan]
    bounds = sorted(
        {values[len(values) * index // num_ranges] for index in range(1, num_ranges)}
    )
    inner_ranges = [(col >= low) & (col < high) for low, high in pairwise(bounds)]
    return [
        scan.filter(predicate)
        for predicate in (
            col.isNull() | (col < bounds[0]),
            *inner_ranges,
            col >= bounds[-1],
        )
    ]
