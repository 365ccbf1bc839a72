"""Limit Python worker memory use for large rows, such as whole pages, responses or file chunks."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from furlong.session import overridden

BATCH_BYTES = 1 << 20


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES`` plus one row for actions run in this context.

    By default a batch grows to tens of megabytes, and its Python objects use several times as much memory.
    """
    return overridden(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
