"""Look up a batch's keys in a large sorted table, at a cost proportional to the batch size."""

from collections.abc import Sequence
from itertools import groupby, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, explode, expr, lit

from furlong.operators.balance import (
    BROADCAST_BYTES,
    estimate_key_bytes,
    bloom_semi_join,
)

_MAX_RANGES = 32

# IDs are sequential, so nearby IDs share a prefix. Values that are equal after dropping this many trailing
# characters share a range. The shortest truncation that yields at most ``_MAX_RANGES`` ranges is used.
_TRUNCATION_LENGTHS = (0, 2, 4, 6, 2**31 - 1)


class KeyFilter:
    """Filter rows by the key ``columns`` of a DataFrame, which should be cheap to recompute. Null keys never match.

    A single pass estimates the size of the keys and covers the first column's values with a few ranges. The range
    predicates are pushed down to Parquet, which uses its statistics to skip row groups and pages.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.rows = df.select(*columns)
        self.columns = list(columns)
        first_col, data_type = self.rows.dtypes[0]
        prefix_stats = (
            self.rows.withColumn("_cut", explode(lit(list(_TRUNCATION_LENGTHS))))
            .groupBy(
                "_cut",
                expr(f"left(string({first_col}), length(string({first_col})) - _cut)"),
            )
            .agg(
                expr(f"hex(string(min({first_col}))) AS low"),
                expr(f"hex(string(max({first_col}))) AS high"),
                count("*").alias("keys"),
                estimate_key_bytes(columns).alias("bytes"),
            )
        )
        coarsest_groups = prefix_stats.orderBy(desc("_cut")).take(
            len(_TRUNCATION_LENGTHS) * _MAX_RANGES + 1
        )
        candidates = [
            list(groups)
            for _, groups in groupby(coarsest_groups, lambda group: group["_cut"])
        ]
        # Stop at the first candidate with too many ranges: later ones may look small only due to the ``take`` limit.
        selected_groups = max(
            takewhile(lambda groups: len(groups) <= _MAX_RANGES, candidates),
            key=len,
            default=[],
        )
        self.count = sum(group["keys"] for group in selected_groups)
        self._is_small = (
            sum(group["bytes"] for group in selected_groups) <= BROADCAST_BYTES
        )
        template = f"{first_col} BETWEEN cast(string(X'{{}}') AS {data_type}) AND cast(string(X'{{}}') AS {data_type})"
        predicates = [
            template.format(group.low, group.high)
            for group in selected_groups
            if group.low is not None
        ]
        self._in_ranges = " OR ".join(predicates) or "false"

    def near(self, df: DataFrame) -> DataFrame:
        """Return rows within the key ranges: all matching rows, plus some with nearby keys."""
        return df.filter(self._in_ranges)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows that match a key, shuffling only if the key set is too large to broadcast."""
        return self._join(self.near(df), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows that do not match any key."""
        return self._join(df, "left_anti")

    def screened(self, df: DataFrame) -> DataFrame:
        """Return ``matching`` rows without a shuffle. Large key sets use a Bloom filter, allowing false positives."""
        return (
            self.matching(df)
            if self._is_small
            else bloom_semi_join(self.near(df), self.rows, self.count)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self.rows) if self._is_small else self.rows.distinct()
        return df.join(keys, self.columns, how).select(*df.columns)
