"""Streaming sources for landing folders, and a helper to start streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import StreamingQuery

from furlong.operators.keys import KeyFilter
from furlong.schemas import Table, build_schema
from furlong.sources.discovery import PendingFiles
from furlong.sources.scratch import checkpoint, scratch_scope
from furlong.sources.store import Store, append, upsert

# Matches Spark and Hadoop marker files and files that are still being written.
_INCOMPLETE_FILE_PATTERN = r"/[_.]|\._COPYING_\z"

# By default, Spark skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def landed_files(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern using the table's schema.

    Files are read regardless of modification time, so backfills are not skipped. This requires the driver to
    track every file, so use ``LandingFolder`` instead for jobs expected to run for years.
    """
    reader = spark.readStream.schema(table.schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


@dataclass(frozen=True)
class LandingFolder:
    """A source that incrementally ingests a table's Parquet files from a folder and its subfolders.

    Progress is tracked in two sorted tables in the store, not on the driver or in the checkpoint. Each trigger lists
    only the subfolders that ``PendingFiles`` reports as changed and looks up only their files. File entries for sealed
    folders are deleted. Files must appear atomically; prefix their names with ``_`` or ``.`` while writing them.
    """

    table: Table
    location: str
    files_per_batch: int = 1000

    def drain(
        self, store: Store, name: str, apply_batch: Callable[[DataFrame], None]
    ) -> None:
        """Process new files with ``apply_batch``. Progress is committed after each batch (at-least-once)."""
        pending = PendingFiles(store, f"{name}_stream", self.location)
        if not pending.listed_folders:
            return
        file_log = Table(f"{name}_stream_files", build_schema("path"), ["path"])
        files = checkpoint(
            pending.files.filter(
                ~substr("path", lit(len(pending.root) + 1)).rlike(
                    _INCOMPLETE_FILE_PATTERN
                )
            )
        )
        new_files = files.join(
            KeyFilter(files, file_log.key).near(store.read(file_log, missing_ok=True)),
            file_log.key,
            "left_anti",
        )
        for paths in batched(
            (file.path for file in new_files.orderBy("path").toLocalIterator()),
            self.files_per_batch,
        ):
            locations = [
                self.location + path.removeprefix(pending.root) for path in paths
            ]
            apply_batch(store.spark.read.schema(self.table.schema).parquet(*locations))
            store.commit(
                append(
                    file_log,
                    store.spark.createDataFrame(pa.table({"path": paths})).coalesce(1),
                )
            )
        store.commit(
            pending.progress(),
            upsert(file_log, files.filter("closing"), withdrawn="closing"),
        )


# A job's input: a landing folder or any streaming DataFrame.
type Source = LandingFolder | DataFrame


def start(
    source: Source,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame], None],
    every: str | None,
    prune_input: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start or resume the streaming job ``name``, checkpointing it in the store alongside its output tables.

    With an interval such as ``"1 minute"``, the job keeps running; otherwise it processes available data and stops.
    ``prune_input`` applies projections or filters before the data is read.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        with scratch_scope():
            apply_batch(batch_df)

    def poll_folder(_trigger_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            source.drain(store, name, lambda df: process_batch(prune_input(df)))

    if isinstance(source, LandingFolder):
        trigger_stream = store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        writer = trigger_stream.writeStream.foreachBatch(poll_folder)
        checkpoint_path = f"_streams/{name}_triggers"
    else:
        writer = prune_input(source).writeStream.foreachBatch(process_batch)
        checkpoint_path = f"_streams/{name}"
    return (
        writer.outputMode("update")
        .option("checkpointLocation", store.path(checkpoint_path))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
