"""Spark session configuration tuned for these jobs, which also run unchanged on any caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Late data is never dropped, so streaming state is unbounded; keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Listing monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Streaming and iterative jobs reuse their plans; size the codegen cache to hold all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use the JVM's Unicode case mappings to avoid the seconds it takes to load ICU on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("furlong").config(
        map={**DEFAULT_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a session config value for actions run inside the ``with`` block."""
    original = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        # When concurrent threads apply the same override, only the first sees the original value and restores it.
        if original != str(value):
            spark.conf.set(setting, original)
