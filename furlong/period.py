"""The range of race days that a job covers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``; empty if ``start`` is after ``end``."""

    start: date
    end: date

    def contains(self, date_col: str) -> Column:
        """Return a predicate that checks whether ``date_col`` falls within the period."""
        return col(date_col).between(self.start, self.end)

    def days(self, spark: SparkSession, name: str = "day") -> DataFrame:
        """Return a DataFrame with one row per day in the period."""
        num_days = max((self.end - self.start).days + 1, 0)
        offsets = spark.range(0, num_days, 1, numPartitions=1)
        return offsets.select(
            date_add(lit(self.start), col("id").cast("int")).alias(name)
        )


FULL_HISTORY = Period(date(2015, 1, 1), date(2025, 6, 30))

# Open-ended period for live jobs: the full history and all later dates.
ONGOING = Period(FULL_HISTORY.start, date.max)
