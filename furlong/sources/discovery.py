"""Incremental file discovery for landing folders, avoiding a full recursive listing.

The store tracks each subfolder's modification time (mtime), which changes whenever an entry is added, regardless
of the entry's own mtime. Tasks compare mtimes and list only new or modified folders. Folders without an mtime,
such as those in object storage, are always treated as modified.

A producer can also *seal* a folder by writing a ``_SEALED`` marker file, guaranteeing that nothing more will be
added to it or its subfolders. It is scanned one last time, then excluded from both listing and mtime checks.
"""

import time
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema

from furlong.operators.precedence import keep_last
from furlong.operators.reshape import union_all
from furlong.schemas import Table, build_schema
from furlong.sources.folders import Folder
from furlong.sources.scratch import stage_with_metrics
from furlong.sources.store import Store, TableWrite, upsert

SEAL_MARKER = "_SEALED"

# ``kind`` is ``file`` or ``subfolder`` for child entries, and ``listed``, ``sealed`` or ``gone`` for visited folders.
# ``closing`` is true if an ancestor folder is sealed.
_ENTRY_SCHEMA = build_schema("path, kind, modified bigint, closing boolean")
_ENTRIES_PER_BATCH = 10_000

# Assumed mtime resolution in seconds, with and without sub-second precision respectively.
_FINE_TICK, _COARSE_TICK = 0.02, 2


def _entries(file_system: fs.FileSystem, folders: list[dict]) -> Iterator[tuple]:
    infos = zip(
        folders,
        file_system.get_file_info([folder["path"] for folder in folders]),
        strict=True,
    )
    changed = [
        (folder, info)
        for folder, info in infos
        if not info.mtime_ns or info.mtime_ns != folder["modified"]
    ]
    # Wait one mtime tick so that any file the listing misses is guaranteed to change its folder's mtime.
    if mtimes := [info.mtime_ns for _, info in changed if info.mtime_ns]:
        time.sleep(
            _FINE_TICK if any(mtime_ns % 10**9 for mtime_ns in mtimes) else _COARSE_TICK
        )
    for folder, info in changed:
        if info.type != fs.FileType.Directory:
            yield folder["path"], "gone", None, folder["closing"]
            continue
        children = file_system.get_file_info(
            fs.FileSelector(folder["path"], allow_not_found=True)
        )
        if is_sealed := any(entry.base_name == SEAL_MARKER for entry in children):
            # List again: the first listing may have seen the marker but missed a file written just before it.
            children = file_system.get_file_info(fs.FileSelector(folder["path"]))
        yield folder["path"], (
            "sealed" if is_sealed else "listed"
        ), info.mtime_ns, folder["closing"]
        for entry in children:
            if entry.base_name != SEAL_MARKER:
                kind = "subfolder" if entry.type == fs.FileType.Directory else "file"
                yield entry.path, kind, None, folder["closing"] or is_sealed


class PendingFiles:
    """Candidate files in a landing folder for the job ``name``. A task holds at most one folder listing at a time.

    ``files`` contains the ``path`` on ``file_system`` of every file in a modified folder, and a ``closing`` flag
    for files that will not be listed again. The job must determine which files are new, then commit ``progress``.
    """

    def __init__(self, store: Store, name: str, folder: str):
        if not Folder(store.spark, folder).exists():
            raise FileNotFoundError(f"No landing folder {folder}")
        self.file_system, self.root = Folder(store.spark, folder).for_tasks()
        self._ledger = Table(
            f"{name}_folders",
            build_schema("path, modified bigint, sealed boolean"),
            ["path"],
        )
        is_under_root = (col("path") == self.root) | col("path").startswith(
            f"{self.root}/"
        )
        tracked = store.read(self._ledger, missing_ok=True).where(is_under_root)
        root_df = store.spark.range(1, numPartitions=1).select(
            lit(self.root).alias("path")
        )
        folders = root_df.join(tracked, "path", "left_anti").unionByName(
            tracked.where("NOT sealed"), allowMissingColumns=True
        )
        folders = folders.withColumn("closing", lit(False))
        entries_by_level = []
        self.listed_folders = 0
        while True:
            entries, metrics = stage_with_metrics(
                self._list(folders),
                listed=count_if(col("kind").isin("listed", "sealed")),
                subfolders=count_if(col("kind") == "subfolder"),
            )
            entries_by_level.append(entries)
            self.listed_folders += metrics["listed"]
            if not metrics["subfolders"]:
                break
            subfolders = entries.where("kind = 'subfolder'").join(
                tracked.select("path", "sealed"), "path", "left"
            )
            folders = subfolders.where("sealed IS NULL OR (closing AND NOT sealed)")
        self._entries = union_all(entries_by_level)
        self.files = (
            self._entries.where("kind = 'file'")
            .groupBy("path")
            .agg(bool_or("closing").alias("closing"))
        )

    def _list(self, folders: DataFrame) -> DataFrame:
        file_system = self.file_system
        entry_type = pa.struct(to_arrow_schema(_ENTRY_SCHEMA))

        def list_changed_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entries in batched(
                    _entries(file_system, batch.to_pylist()), _ENTRIES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(entries, entry_type)
                    )

        repartitioned = folders.repartition(
            folders.sparkSession.sparkContext.defaultParallelism, "path"
        )
        return repartitioned.select("path", "modified", "closing").mapInArrow(
            list_changed_folders, _ENTRY_SCHEMA
        )

    def _visited(self) -> DataFrame:
        return self._entries.where("kind IN ('listed', 'sealed', 'gone')")

    def unlisted(self, previous_files: DataFrame) -> DataFrame:
        """Return the ``previous_files`` whose parent folder is unchanged, and which therefore must still exist."""
        visited = self._visited().selectExpr("path AS folder")
        return previous_files.join(
            visited,
            regexp_replace("path", r"/[^/]*\z", "") == col("folder"),
            "left_anti",
        )

    def progress(self) -> TableWrite:
        """Build an upsert that marks listed folders as processed and removes unsealed ones under a sealed folder."""
        folders = keep_last(self._visited(), ["path"], ["closing"])
        flags = {
            "sealed": expr("kind = 'sealed'"),
            "forgotten": expr("closing OR kind = 'gone'"),
        }
        return upsert(self._ledger, folders.withColumns(flags), withdrawn="forgotten")
