"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from furlong.llm.frames import materialize

_HASH_SPACE_SIZE = 1 << 64

# The first filter targets this multiple of the sample size, and each retry widens the hash range by the same factor.
_OVERSAMPLING_FACTOR = 4


def sample_by_hash(
    df: DataFrame, key_col: str, sample_size: int, at_most: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hashes of the unique ``key_col``, or all rows if fewer.

    A plain ``orderBy().limit()`` would send ``sample_size`` rows from every partition to one task. Instead, a hash
    filter leaves a small multiple of ``sample_size`` in total, and Spark pushes it down below the shuffles that
    produce ``df``. The filter is widened until enough rows pass, so ``at_most``, a cheap upper estimate of the
    input row count, does not affect the result.
    """
    key_hash = xxhash64(key_col)
    hash_range = _HASH_SPACE_SIZE * sample_size // max(at_most, 1)
    while True:
        hash_range = min(hash_range * _OVERSAMPLING_FACTOR + 1, _HASH_SPACE_SIZE)
        candidates = materialize(
            df.filter(key_hash <= hash_range - 1 - _HASH_SPACE_SIZE // 2)
        )
        if hash_range == _HASH_SPACE_SIZE or candidates.count() >= sample_size:
            return candidates.orderBy(key_hash, key_col).limit(sample_size)
