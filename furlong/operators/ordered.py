"""Window calculations over groups that may be too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned evenly instead, so
a large group spans many partitions (slices). Each partition is windowed independently, and results are combined
across boundaries using a table with one row per partition, which is therefore safe to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from furlong.operators.balance import skew_join
from furlong.sources.scratch import checkpoint

# Maximum group size for which ``with_group_totals`` uses a standard window.
_MAX_WINDOW_ROWS = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups. Build one with ``by``, chain calculations, and get the result with ``rows``."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by(cls, df: DataFrame, group: Sequence[str], order: Sequence[str]) -> Self:
        """Sort each ``group`` by ``order``, ascending. The sort key must be unique within a group."""
        partitioned = df.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
        # Range bounds are sampled, so checkpoint to give both downstream branches the same partitioning.
        return cls(checkpoint(partitioned), group, order)

    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_neighbours(self, *columns: str) -> Self:
        """Add ``previous`` and ``following`` structs with the lag and lead of ``columns`` within the group."""
        value = struct(*columns)
        sortable_row = struct(
            struct(*self.group).alias("group"), *self.order, value.alias("value")
        )
        bounds = self.sliced.groupBy("_slice").agg(
            F.min(sortable_row).alias("head"), F.max(sortable_row).alias("tail")
        )
        slice_order = Window.orderBy("_slice")
        boundary_rows = bounds.select(
            "_slice",
            lag("tail").over(slice_order).alias("_before"),
            lead("head").over(slice_order).alias("_after"),
        )

        def get_boundary_value(boundary_col: str) -> Column:
            return when(
                col(f"{boundary_col}.group") == struct(*self.group),
                col(f"{boundary_col}.value"),
            )

        local_window = self._inside_slice()
        joined = (
            self.sliced.withColumns(
                {
                    "previous": lag(value).over(local_window),
                    "following": lead(value).over(local_window),
                }
            )
            .join(broadcast(boundary_rows), "_slice")
            .withColumn("previous", coalesce("previous", get_boundary_value("_before")))
            .withColumn(
                "following", coalesce("following", get_boundary_value("_after"))
            )
        )
        return replace(self, sliced=joined.drop("_before", "_after"))

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add column ``name`` with the group's running total of ``amount``, including the current row."""
        running_window = self._inside_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_slices = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only the first group in a partition can have started in an earlier partition.
        offsets = (
            self.sliced.groupBy("_slice", *self.group)
            .agg(F.sum(amount).alias("_subtotal"))
            .select(
                "_slice",
                *self.group,
                F.sum("_subtotal").over(preceding_slices).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        local_totals = self.sliced.withColumn(name, F.sum(amount).over(running_window))
        joined = skew_join(
            local_totals, broadcast(offsets), ["_slice", *self.group], "left"
        )
        total = zeroifnull(name) + zeroifnull("_carried")
        return replace(self, sliced=joined.withColumn(name, total).drop("_carried"))

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy(*self.order)


def max_group_size(df: DataFrame, group: Sequence[str]) -> int:
    """Return the largest group's row count. Only the grouping columns are read, and only counts are shuffled."""
    return df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def with_group_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    amounts: Sequence[str],
    max_group_rows: int,
) -> DataFrame:
    """Add a group total ``all_<name>`` for each of ``amounts``, and a running total ``through`` for the first.

    ``order`` is sorted ascending and must be unique within a group; amounts must be non-null. ``max_group_rows`` is an
    upper bound on group size that selects a standard window or range partitioning. Both give the same result.
    """
    if max_group_rows <= _MAX_WINDOW_ROWS:
        window = Window.partitionBy(*group).orderBy(order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {f"all_{name}": F.sum(name).over(full_window) for name in amounts}
        return df.withColumns(
            {"through": F.sum(amounts[0]).over(running_window), **totals}
        )
    ordered = OrderedGroups.by(df, group, [order])
    totals = (
        ordered.rows()
        .groupBy(*group)
        .agg(*[F.sum(name).alias(f"all_{name}") for name in amounts])
    )
    return skew_join(
        ordered.with_running_total("through", col(amounts[0])).rows(), totals, group
    )


def exact_median(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and number of ``observations`` for each group with non-null values.

    The median of an even count is the mean of the middle two values. Unlike Spark's ``median``, this never
    collects a group's values in one task.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group, value_col)
        .agg(count("*").alias("_copies"))
    )
    ordered = OrderedGroups.by(value_counts, group, [value_col])
    group_sizes = (
        ordered.rows().groupBy(*group).agg(F.sum("_copies").alias("observations"))
    )
    cumulative_counts = ordered.with_running_total("_through", col("_copies")).rows()
    middle_values = skew_join(cumulative_counts, group_sizes, group).filter(
        "2 * _through >= observations AND 2 * (_through - _copies) <= observations"
    )
    return middle_values.groupBy(*group, "observations").agg(
        avg(value_col).alias("median")
    )
