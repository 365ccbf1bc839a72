"""Store maintenance operations exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from furlong.schemas import RACES
from furlong.sources.months import partition_sizes
from furlong.sources.raw_tables import (
    compact,
    copy_raw_tables,
    create_if_absent,
    data_dictionary,
)
from furlong.sources.scratch import create_scratch_folder
from furlong.sources.store import Store


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the raw tables in a new store, rerun table creation, and return the data dictionary."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    create_if_absent(store)
    copy_raw_tables(Store(spark, data_dir), store)
    create_if_absent(store)
    return data_dictionary(store)


def race_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``races`` in a sandbox and return statistics for each monthly partition."""
    store = Store(spark, data_dir).sandbox()
    compact(store, [RACES])
    return partition_sizes(store)
