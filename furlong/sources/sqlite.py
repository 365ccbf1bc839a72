"""Import raw tables from SQLite database files.

SQLite needs random access. Files in a folder mounted on every executor are opened in place in immutable mode, and
each table is split into row ID ranges so that many tasks can read one large file in parallel. On any other file
system Spark supports, such as object storage or HDFS, a task streams the file to a local temporary copy and opens
that. File size is therefore limited by executor disk space rather than memory.
"""

import re
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import batched, groupby
from math import gcd
from operator import itemgetter
from pathlib import Path
from tempfile import NamedTemporaryFile

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from furlong.functions.numbers import to_exact_int
from furlong.operators.arrow import BATCH_BYTES, limit_batch_size
from furlong.operators.precedence import keep_first
from furlong.schemas import RAW_TABLES, Table, override_types, build_schema
from furlong.sources.folders import Folder
from furlong.sources.raw_tables import build_raw_inserts
from furlong.sources.scratch import checkpoint, stage
from furlong.sources.store import Store

_FILE_PATTERN = "*.{db,sqlite,sqlite3}"
_ROWS_PER_RANGE = 200_000
_ROWS_PER_BATCH = 2_000

# Files up to this size are read whole, several per task. Opening each larger file costs a separate Spark job.
_WHOLE_FILE_BYTES = 16 << 20

_TABLES = {table.name: table for table in RAW_TABLES}
_RANGE_SCHEMA = build_schema("file, table_name, first_id bigint, last_id bigint")


def _open_read_only(file: str) -> closing[sqlite3.Connection]:
    return closing(
        sqlite3.connect(
            f"{Path(file.removeprefix('file:')).as_uri()}?mode=ro&immutable=1", uri=True
        )
    )


@contextmanager
def _open_temp_database(pieces: Iterable[pa.Buffer]) -> Iterator[sqlite3.Connection]:
    """Write the chunks to a temporary database file and yield a connection. The file is deleted on exit."""
    with NamedTemporaryFile(suffix=".db") as temp_file:
        temp_file.writelines(pieces)
        temp_file.flush()
        with _open_read_only(temp_file.name) as conn:
            yield conn


def _iter_row_id_ranges(
    conn: sqlite3.Connection, rows_per_range: int
) -> Iterator[tuple[str, int, int]]:
    """Yield inclusive row ID ranges covering each raw table. Each range costs one index lookup."""
    existing_tables = {
        name
        for (name,) in conn.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    }
    for name in sorted(existing_tables & _TABLES.keys()):
        (first_id,) = conn.execute(f"SELECT min(rowid) FROM {name}").fetchone()
        while first_id is not None:
            last_id = first_id + rows_per_range - 1
            yield name, first_id, last_id
            (first_id,) = conn.execute(
                f"SELECT min(rowid) FROM {name} WHERE rowid > ?", [last_id]
            ).fetchone()


def _load_database_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.load(
        list(folders),
        "binaryFile",
        pathGlobFilter=_FILE_PATTERN,
        recursiveFileLookup=True,
    )


def _stream_file_chunks(spark: SparkSession, file: str, file_size: int) -> RDD:
    """Read a file into one partition of (path, bytes) chunks of ``BATCH_BYTES``. ``binaryFile`` cannot split files."""
    record_bytes = gcd(file_size, BATCH_BYTES)
    # Hadoop parses the path as a comma-separated list of globs, so escape both glob characters and commas.
    pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
    records = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={
            "mapreduce.input.fileinputformat.inputdir": re.sub(
                r"[\\,]", r"\\\g<0>", pattern
            ),
            "mapreduce.input.fileinputformat.split.minsize": str(file_size),
            "fixedlengthinputformat.record.length": str(record_bytes),
        },
    )

    def concat_records(
        partition: Iterable[tuple[int, bytes]],
    ) -> Iterator[tuple[str, bytes]]:
        for chunk in batched(
            map(itemgetter(1), partition), BATCH_BYTES // record_bytes
        ):
            yield file, b"".join(chunk)

    return records.mapPartitions(concat_records)


def _read_file_chunks(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each file as size-limited (``path``, ``content``) chunks, consecutive within a single partition."""
    files_df = _load_database_files(spark, folders)
    is_large = col("length") > _WHOLE_FILE_BYTES
    small_files_df = files_df.where(~is_large).select("path", "content")
    if large_file_rdds := [
        _stream_file_chunks(spark, *file)
        for file in files_df.where(is_large).select("path", "length").collect()
    ]:
        return spark.createDataFrame(
            spark.sparkContext.union(large_file_rdds), small_files_df.schema
        ).union(small_files_df)
    return small_files_df


def find_row_id_ranges(
    spark: SparkSession, folders: Sequence[str], rows_per_range: int = _ROWS_PER_RANGE
) -> DataFrame:
    """Return the input splits for databases in mounted folders: one row per file, raw table and row ID range."""
    range_type = pa.struct(to_arrow_schema(_RANGE_SCHEMA))

    def list_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            with _open_read_only(file) as conn:
                splits = [
                    (file, *id_range)
                    for id_range in _iter_row_id_ranges(conn, rows_per_range)
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(splits, range_type))

    return checkpoint(
        _load_database_files(spark, folders)
        .select("path")
        .mapInArrow(list_splits, _RANGE_SCHEMA)
    )


def _source_column_sql(column: StructField, existing_columns: set[str]) -> str:
    """Build the SQL expression that reads a column as TEXT, REAL or NULL.

    SQLite allows any type in any column, and legacy loaders stored missing numbers as ``''``.
    """
    if column.name not in existing_columns:
        return "NULL"
    if column.dataType == StringType():
        return f'CAST("{column.name}" AS TEXT)'
    return f"""iif(typeof("{column.name}") IN ('integer', 'real'), CAST("{column.name}" AS REAL), NULL)"""


def _cast_to_declared_type(column: StructField) -> Column:
    value = col(column.name)
    return (
        to_exact_int(value)
        if column.dataType == IntegerType()
        else value.cast(column.dataType)
    )


def _build_transfer_schema(table: Table) -> StructType:
    """Build the schema of extracted rows: ``row_id``, then the table's columns with non-string types as doubles."""
    numeric_overrides = [
        f"{column.name} double"
        for column in table.schema
        if column.dataType != StringType()
    ]
    return build_schema(
        "row_id bigint", override_types(table.schema, *numeric_overrides)
    )


def _read_range(
    conn: sqlite3.Connection,
    layout: pa.Schema,
    file: str,
    table_name: str,
    first_id: int,
    last_id: int,
) -> Iterator[pa.RecordBatch]:
    """Read a row ID range as Arrow batches. ``layout`` has a column per raw table; only this table's is populated."""
    existing_columns = {
        name for _, name, *_ in conn.execute(f"PRAGMA table_info({table_name})")
    }
    select_list = ", ".join(
        _source_column_sql(column, existing_columns)
        for column in _TABLES[table_name].schema
    )
    cursor = conn.execute(
        f"SELECT rowid, {select_list} FROM {table_name} WHERE rowid BETWEEN {first_id} AND {last_id}"
    )
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        column_values = {
            "file": [file] * len(rows),
            "table_name": [table_name] * len(rows),
            table_name: rows,
        }
        yield pa.record_batch(
            {
                name: column_values.get(name, [None] * len(rows))
                for name in layout.names
            },
            layout,
        )


def read_databases(
    spark: SparkSession, folders: Sequence[str], rows_per_range: int = _ROWS_PER_RANGE
) -> dict[str, DataFrame]:
    """Read each raw table from all files, adding ``file`` and ``row_id``. Columns missing from a file are null."""
    schema = build_schema(
        "file, table_name",
        **{table.name: _build_transfer_schema(table) for table in RAW_TABLES},
    )
    arrow_schema = to_arrow_schema(schema)

    def read_mounted_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open_read_only(split["file"]) as conn:
                yield from _read_range(conn, arrow_schema, **split)

    def read_remote_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"], strict=True)
        )
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            with _open_temp_database(
                content.as_buffer() for _, content in file_chunks
            ) as conn:
                for id_range in _iter_row_id_ranges(conn, rows_per_range):
                    yield from _read_range(conn, arrow_schema, file, *id_range)

    if all(Folder(spark, folder).qualified.startswith("file:") for folder in folders):
        splits_df = find_row_id_ranges(spark, folders, rows_per_range)
        extracted_df = splits_df.repartition(max(splits_df.count(), 1)).mapInArrow(
            read_mounted_files, schema
        )
    else:
        extracted_df = _read_file_chunks(spark, folders).mapInArrow(
            read_remote_files, schema
        )
    with limit_batch_size(spark):
        staged_df = stage(extracted_df, partitioned_by="table_name")
    return {
        table.name: staged_df.where(col("table_name") == table.name)
        .select("file", f"{table.name}.*")
        .withColumns(
            {column.name: _cast_to_declared_type(column) for column in table.schema}
        )
        for table in RAW_TABLES
    }


def import_databases(
    store: Store, folder: str, rows_per_range: int = _ROWS_PER_RANGE
) -> None:
    """Insert rows with new keys from every database in ``folder`` into the raw tables, in one commit.

    Existing rows are never updated. If a key appears in several files, the first file by name takes precedence.
    """
    source_dfs = read_databases(store.spark, [folder], rows_per_range)
    deduplicated_dfs = {
        name: keep_first(df, _TABLES[name].key, ["file", "row_id"])
        for name, df in source_dfs.items()
    }
    store.commit(*build_raw_inserts(store, deduplicated_dfs))
