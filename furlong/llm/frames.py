"""DataFrame helpers for the corpus operators. None of them run Python on executors."""

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    transform,
)

from furlong.sources.scratch import create_scratch_folder, scratch_scope

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Dictionary encoding is disabled because texts, hashes and positions have high cardinality.
_FAST_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{stem}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    field_names = with_struct.schema[struct_col].dataType.names
    return (
        with_struct.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build_df`` to shared scratch storage, then clean up intermediate tables and shuffle files.

    The output survives executor loss, so a long job only needs disk space for one step at a time.
    """
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with scratch_scope():
        df = build_df()
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**_FAST_PARQUET_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    return materialize_steps(df.sparkSession, lambda: df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def materialize_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Materialize ``df`` as a bucketed table. Neither the write nor grouping or joining on ``bucket_col`` shuffles it."""
    spark = df.sparkSession
    table_name = f"furlong_{uuid.uuid4().hex}"
    num_buckets = min(
        2 * get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.options(**_FAST_PARQUET_OPTIONS).bucketBy(num_buckets, bucket_col)
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark, 'corpus')}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it only removes the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")


def cast_void_columns(df: DataFrame) -> DataFrame:
    """Cast void (untyped null) columns to string, since Parquet cannot store them."""
    return df.withColumns(
        {
            column: lit(None).cast("string")
            for column, dtype in df.dtypes
            if dtype == "void"
        }
    )


def materialize_with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Return ``df`` materialized with unique row IDs, and the ID column name. Source IDs may be null or duplicated."""
    row_id_col = unique_column_name(df, "row")
    return (
        materialize(
            cast_void_columns(df).withColumn(row_id_col, monotonically_increasing_id())
        ),
        row_id_col,
    )


def assign_fold(doc_id: Column, num_folds: int = 5) -> Column:
    """Assign a document to a train/holdout fold based only on its ID. Returns null for a null ID."""
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def with_quality_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows of ``df`` with ``quality`` (0 to 1), the mean of the non-null labels per ``doc_id``."""
    non_null_labels = labels.filter(col("quality").isNotNull())
    mean_quality = non_null_labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("quality")
    )
    return df.drop("quality").join(mean_quality, "doc_id")
