"""Keyed Parquet tables with atomic commits.

A table is defined by a manifest of Parquet files and read with a plain scan. A write adds data files and a new
manifest, which becomes visible once its commit marker exists. All tables in a commit therefore change atomically,
and nothing is ever deleted::

    meetings.parquet                       externally written plain Parquet, used as a table's initial data
    races/write=<commit>/month=2020-01/    data files from one write
    races/_files/7                         the table's manifest after its seventh write
    _commits/<commit>

Keyed writes sort their rows so that key lookups can skip data using Parquet statistics. Upserts are copy-on-write,
like Spark's dynamic partition overwrite at file level: only files containing the upserted keys are rewritten.
Writers to different tables do not conflict. Each table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furlong.operators import balance
from furlong.operators.keys import KeyFilter
from furlong.operators.reshape import union_all
from furlong.schemas import Table, build_schema
from furlong.session import overridden
from furlong.sources.folders import Folder, location_of
from furlong.sources.scratch import checkpoint, create_scratch_folder

# Parquet stores min/max statistics per page, so a lookup reads about this many rows for each key range.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

# A row group is read by a single task, so files need several row groups to split evenly across tasks.
_PARQUET_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}

# The JVM does not JIT-compile larger methods. Codegen for wide rows exceeds this unless Spark is told to split it.
_MAX_CODEGEN_METHOD_BYTES = 8000

_SMALL_FILE_BYTES = 8 << 20
_SINGLE_FILE_MAX_ROWS = 100_000


@dataclass(frozen=True)
class TableWrite:
    """A write to one table within a commit. The rows must be unique by the table's key."""

    kind: str
    table: Table
    rows: DataFrame
    partitions: Collection[str] | None = None


def replace(
    table: Table, rows: DataFrame, partitions: Collection[str] | None = None
) -> TableWrite:
    """Overwrite the table, or only the given ``partitions``, with ``rows``, preserving their order."""
    return TableWrite("replace", table, rows.to(table.stored_schema), partitions)


def append(table: Table, rows: DataFrame) -> TableWrite:
    """Append rows without a shuffle. The caller must ensure their keys are new."""
    return TableWrite("append", table, rows.to(table.stored_schema))


def insert_if_absent(table: Table, rows: DataFrame) -> TableWrite:
    """Insert rows whose key is not in the table yet. Existing rows are never updated."""
    return TableWrite("insert", table, rows.to(table.stored_schema))


def upsert(table: Table, rows: DataFrame, withdrawn: str | None = None) -> TableWrite:
    """Insert or fully replace rows by key. Delete keys where the boolean column named by ``withdrawn`` is true."""
    flagged_df = rows.withColumn(
        "_withdrawn", col(withdrawn) if withdrawn else lit(False)
    )
    return TableWrite(
        "upsert",
        table,
        flagged_df.to(build_schema(table.stored_schema, "_withdrawn boolean")),
    )


class Store:
    """A collection of tables under one root location."""

    # A write compacts a partition's small files when there are more than this many.
    max_small_files = 24

    def __init__(self, spark: SparkSession, location: str, base: Self | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.base = base

    def sandbox(self) -> Self:
        """Create a temporary zero-copy clone of this store. Writes to the clone do not affect the original."""
        return type(self)(
            self.spark, create_scratch_folder(self.spark, "store"), base=self
        )

    def path(self, name: str) -> str:
        """Return the location of a non-table artifact, such as a model or a streaming checkpoint."""
        return (self.folder / name).location

    def listing(self, name: str) -> dict | None:
        """Return a table's latest committed manifest: its ``files`` with their sizes, and its ``layout``.

        Sizes and layout are ``None`` for plain Parquet.
        """
        manifest_dir = self.folder / name / "_files"
        for version in range(manifest_dir.last_number(), 0, -1):
            commit_id, _, manifest = (
                (manifest_dir / str(version)).read_text().partition("\n")
            )
            if manifest and (self.folder / "_commits" / commit_id).exists():
                return json.loads(manifest.replace('"./', self._root))
        if (plain_parquet := self.folder / f"{name}.parquet").exists():
            return {"files": {plain_parquet.qualified: None}, "layout": None}
        return self.base.listing(name) if self.base else None

    def has(self, table: Table) -> bool:
        return self.listing(table.name) is not None

    def read(
        self,
        table: Table,
        *,
        missing_ok: bool = False,
        spread: bool = False,
        partitions: Column | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot with its declared schema; later commits do not affect the result.

        Set ``spread`` to repartition a small table across all cores before expensive per-row work. ``partitions``
        is a predicate on the table's partition column.
        """
        manifest = self.listing(table.name)
        if not (manifest or missing_ok):
            raise FileNotFoundError(f"No table {table.name} in {self.folder.location}")
        df = self._scan(table, manifest["files"] if manifest else [])
        if table.partitioned_by:
            df = (df if partitions is None else df.filter(partitions)).to(table.schema)
        return balance.repartition_small_scan(df, table.key) if spread else df

    def lookup(self, table: Table, key_filter: KeyFilter) -> DataFrame:
        """Return any stored rows matching ``key_filter``, whose leading columns should match the table key's."""
        return key_filter.matching(self.read(table, missing_ok=True))

    def commit(self, *writes: TableWrite) -> None:
        """Run the writes concurrently and publish them atomically once all have succeeded."""
        if len({write.table.name for write in writes}) < len(writes):
            raise ValueError("A commit can write each table only once")
        if not writes:
            return
        commit_id = str(uuid.uuid4())
        inherit_job_group = inheritable_thread_target(self.spark)
        codegen_override = overridden(
            self.spark, "spark.sql.codegen.hugeMethodLimit", _MAX_CODEGEN_METHOD_BYTES
        )
        with codegen_override, ThreadPoolExecutor(len(writes)) as pool:
            for future in [
                pool.submit(inherit_job_group(self._write), commit_id, write)
                for write in writes
            ]:
                future.result()
        (self.folder / "_commits").create_file(commit_id)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return the committed snapshot."""
        self.commit(replace(table, rows))
        return self.read(table)

    def superseded(self, table: Table) -> list[str]:
        """List files not in the current snapshot, for a retention policy to expire while no writer is active."""
        all_files = (self.folder / table.name / "write=*").parquet_files()
        return sorted(all_files.keys() - self.listing(table.name)["files"].keys())

    @property
    def _root(self) -> str:
        """The JSON-encoded prefix of this store's paths. Manifests are relative to it so the store can be moved."""
        return json.dumps(f"{self.folder.qualified}/")[:-1]

    def _scan(
        self, table: Table, files: Collection[str], *extra_columns: str
    ) -> DataFrame:
        scans = []
        for base_path, paths in (
            groupby(sorted(files), lambda file: file.rpartition("/write=")[0])
            if files
            else [("", [])]
        ):
            options = (
                {"basePath": base_path} if base_path and table.partitioned_by else {}
            )
            scans.append(
                self.spark.read.schema(table.stored_schema)
                .options(**options)
                .parquet(*paths)
            )
        if extra_columns or table.partitioned_by:
            scans = [
                scan.selectExpr("*", *extra_columns).drop("write") for scan in scans
            ]
        return union_all(scans)

    def _write(self, commit_id: str, write: TableWrite) -> None:
        table = write.table
        df = write.rows
        key_filter = None
        rewritten_dfs = []
        files = (self.listing(table.name) or {}).get("files", {})
        if write.kind == "replace":
            replaced_partitions = (
                set(map(_parse_partition_value, files))
                if write.partitions is None
                else write.partitions
            )
            self._save(
                commit_id,
                table,
                df,
                {
                    file: files[file]
                    for file in files
                    if _parse_partition_value(file) not in replaced_partitions
                },
            )
            return
        if write.kind == "insert" and files:
            key_filter = KeyFilter(df, table.key)
            df = df.join(
                key_filter.near(self._scan(table, files)), table.key, "left_anti"
            )
        elif write.kind == "upsert" and files:
            df = checkpoint(df)
            existing_df = self._scan(
                table, files, "_metadata.file_path", "_metadata.file_size"
            )
            key_filter = KeyFilter(df, table.key)
            if (
                matched_files := key_filter.count
                and key_filter.matching(existing_df)
                .select("file_path", "file_size")
                .distinct()
                .collect()
            ):
                matched_files = {location_of(uri): size for uri, size in matched_files}
                rewritten_dfs += self._remainders(
                    table,
                    matched_files,
                    key_filter,
                    plain=not all(map(files.get, matched_files)),
                )
                files = {
                    file: files.get(file)
                    for file in map(location_of, existing_df.inputFiles())
                    if file not in matched_files
                }
        if key_filter and not key_filter.count:
            return
        if write.kind == "upsert":
            df = df.filter("NOT _withdrawn").drop("_withdrawn")
        if files_to_compact := _find_files_to_compact(files, self.max_small_files):
            rewritten_dfs.append(
                self._scan(table, files_to_compact).orderBy(*table.order)
            )
        new_df = (
            df
            if write.kind == "append"
            else _repartition_for_write(table, df, key_filter)
        ).sortWithinPartitions(*table.order)
        retained_files = {
            file: size for file, size in files.items() if file not in files_to_compact
        }
        self._save(
            commit_id, table, union_all([*rewritten_dfs, new_df]), retained_files
        )

    def _remainders(
        self, table: Table, files: Mapping[str, int], key_filter: KeyFilter, plain: bool
    ) -> list[DataFrame]:
        """Return the rows in ``files`` that do not match ``key_filter``.

        Plain Parquet is sorted on this first rewrite to speed up later lookups.
        """
        scan = self._scan(table, files)
        if not plain:
            return [key_filter.others(scan)]
        range_dfs = balance.split_into_ranges(scan, table.key[0], files.values())
        return [
            key_filter.others(df).sortWithinPartitions(*table.order) for df in range_dfs
        ]

    def _save(
        self,
        commit_id: str,
        table: Table,
        rows: DataFrame,
        retained_files: Mapping[str, int | None],
    ) -> None:
        data_dir = self.folder / table.name / f"write={commit_id}"
        manifest_dir = self.folder / table.name / "_files"
        rows.write.options(
            **_PARQUET_PAGE_OPTIONS, **_PARQUET_ROW_GROUP_OPTIONS
        ).parquet(data_dir.location, partitionBy=table.partitioned_by)
        manifest = json.dumps(
            {
                "files": {**retained_files, **data_dir.parquet_files()},
                "layout": table.layout(),
            }
        )
        manifest_dir.create_file(
            str(manifest_dir.last_number() + 1),
            f"{commit_id}\n" + manifest.replace(self._root, '"./'),
        )


def _repartition_for_write(
    table: Table, rows: DataFrame, key_filter: KeyFilter | None
) -> DataFrame:
    """Range-partition by the table's sort order, or produce one file per table partition for known-small writes."""
    if not key_filter or key_filter.count > _SINGLE_FILE_MAX_ROWS:
        return rows.repartitionByRange(*table.order)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, table.partitioned_by)
        if table.partitioned_by
        else rows.repartition(1)
    )


def _parse_partition_value(file: str) -> str:
    """Return the value in ``write=<commit>/<column>=<value>/<file>``, or an empty string if unpartitioned."""
    return file.rpartition("/write=")[2].partition("=")[2].partition("/")[0]


def _find_files_to_compact(
    files: Mapping[str, int | None], max_small_files: int
) -> set[str]:
    """Return the small files of each partition that has more than ``max_small_files`` of them."""
    small_files = [
        file
        for file, size in files.items()
        if size is not None and size < _SMALL_FILE_BYTES
    ]
    counts_by_partition = Counter(map(_parse_partition_value, small_files))
    return {
        file
        for file in small_files
        if counts_by_partition[_parse_partition_value(file)] > max_small_files
    }


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read ``tables`` from the store at ``location``, in the order given."""
    store = Store(spark, location)
    return [store.read(table) for table in tables]
