"""Ingest a landing folder that contains one file per response.

Spark's file sources skip empty files, but an empty response still counts as an attempt. Files found by
``discovery`` that are not yet in the table are therefore range-partitioned by key and read with Arrow.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_to_timestamp

from furlong.operators.arrow import BATCH_BYTES, limit_batch_size
from furlong.operators.keys import KeyFilter
from furlong.operators.precedence import keep_first
from furlong.schemas import Table, build_schema
from furlong.sources.discovery import PendingFiles
from furlong.sources.scratch import stage
from furlong.sources.store import Store, append, replace

# Matches the landing timestamp in a file name, e.g. 20250902T000220.578000Z.
LANDING_TIME_PATTERN = r"[0-9]{8}T[0-9]{6}\.[0-9]{6}Z"

_FILES_PER_TASK = 20_000


def parse_landing_time(timestamp_str: Column) -> Column:
    return try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmss.SSSSSSX"))


def skipped_files_table(name: str) -> Table:
    """Define the table of files that a landing job skipped and will retry."""
    return Table(name, build_schema("path, problem"), key=["path"])


def _with_content(files: DataFrame, file_system: fs.FileSystem) -> DataFrame:
    """Read each file into a ``content`` column, recording any read error in ``problem``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, errors, buffered_bytes = [], [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                try:
                    with file_system.open_input_stream(
                        path, compression=None
                    ) as stream:
                        content, error = stream.read(), None
                except OSError as exc:
                    content, error = b"", str(exc)
                contents.append(content)
                errors.append(error)
                buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES or files_read == len(batch):
                    chunk = batch[
                        files_read - len(contents) : files_read
                    ].append_column("content", pa.array(contents, pa.binary()))
                    yield chunk.append_column("problem", pa.array(errors, pa.string()))
                    contents, errors, buffered_bytes = [], [], 0

    return files.mapInArrow(
        read_files, build_schema(files.schema, "content binary, problem")
    )


def ingest_files(
    store: Store,
    folder: str,
    table: Table,
    skipped_table: Table,
    path_columns: Mapping[str, Column],
    decode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append a row to ``table`` for each file with a new key, and return those rows. No other files are opened.

    ``path_columns`` derives the key from a file's ``path``, and ``decode`` derives the rest from its ``content``.
    Files that are unreadable or have an unexpected name are tracked in ``skipped_table`` until resolved.
    Only subfolders modified since the last run are listed.
    """
    pending = PendingFiles(store, table.name, folder)
    previously_skipped = store.read(skipped_table, missing_ok=True)
    is_under_root = col("path").startswith(f"{pending.root}/")
    retry_files = pending.unlisted(previously_skipped.filter(is_under_root))
    candidates = (
        pending.files.select("path")
        .union(retry_files.select("path"))
        .withColumns(path_columns)
    )
    has_valid_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in table.key))
    key_filter = KeyFilter(candidates.filter(has_valid_key), table.key)
    new_files = candidates.filter(has_valid_key).join(
        key_filter.near(store.read(table, missing_ok=True)), table.key, "left_anti"
    )
    num_partitions = max(
        key_filter.count // _FILES_PER_TASK, store.spark.sparkContext.defaultParallelism
    )
    repartitioned = keep_first(new_files, table.key, ["path"]).repartitionByRange(
        num_partitions, *table.key
    )
    with limit_batch_size(store.spark):
        files = stage(
            decode(_with_content(repartitioned, pending.file_system)).drop("content")
        )
    misnamed = candidates.filter(~has_valid_key).selectExpr(
        "path", "'unexpected name' AS problem"
    )
    ingested = files.filter("problem IS NULL")
    unreadable = files.filter("problem IS NOT NULL").select("path", "problem")
    skipped_files = (
        previously_skipped.filter(~is_under_root).union(misnamed).union(unreadable)
    )
    store.commit(
        append(table, ingested),
        replace(skipped_table, skipped_files),
        pending.progress(),
    )
    return ingested.drop("problem")
