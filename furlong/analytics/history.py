"""Lookback window expressions over daily aggregates."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, unix_date, when, zeroifnull


class DailyHistory:
    """Window expressions over the strictly earlier days of a group that has one row per ``day``.

    Partition size is bounded by the number of days, regardless of the number of starts. All frames are
    cumulative, so the cost per row is independent of the lookback length.
    """

    def __init__(self, *group: str):
        self._by_day = Window.partitionBy(*group).orderBy(unix_date("day"))

    def _until(self, days_ago: int) -> WindowSpec:
        return self._by_day.rangeBetween(Window.unboundedPreceding, -days_ago)

    def total(self, column: str, until_days_ago: int = 1) -> Column:
        """Return the cumulative sum up to and including ``until_days_ago`` days ago, or 0 if there are no such rows."""
        return zeroifnull(F.sum(column).over(self._until(until_days_ago)))

    def recent(self, column: str, days: int) -> Column:
        """Return the rolling sum over the previous ``days`` days, excluding the current day."""
        return self.total(column) - self.total(column, days + 1)

    def days_since(self, column: str) -> Column:
        """Return the number of days since the last earlier day with ``column`` > 0, or null if there is none."""
        return datediff(
            "day", F.max(when(col(column) > 0, col("day"))).over(self._until(1))
        )
