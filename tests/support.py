"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from furlong import schemas
from furlong.expected import get_expected_sql, prepend_ctes
from furlong.ingest.queries import race_worklist
from furlong.schemas import Table

INPUT_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}


def at(minutes: float) -> datetime:
    """Return a landing timestamp ``minutes`` after an arbitrary fixed midnight."""
    return datetime(2025, 9, 2, tzinfo=UTC) + timedelta(minutes=minutes)


def as_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as one Parquet file, empty unless its rows are given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            as_arrow(table, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_key(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return "" if isinstance(value, float) else repr(value)


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs hold the same rows in any order. Rows must differ in some non-float column."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows),
            key=lambda row: [_sort_key(row[name]) for name in sorted(row)],
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert got.keys() == want.keys()
        mismatches = {
            name: (got[name], want[name])
            for name in got
            if not _values_equal(got[name], want[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(found, expected) of {len(actual_rows)} and {len(expected_rows)} rows: {mismatches}"
    assert len(actual_rows) == len(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield stage metrics, populated on exit: ``rows_read`` from files, ``rows_shuffled`` and ``bytes_shuffled``."""
    context = spark._jsc.sc()
    metrics = SimpleNamespace(rows_read=0, rows_shuffled=0, bytes_shuffled=0)
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # In a long-running session, skipped stages are evicted from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()


def record_batch_sizes(spark: SparkSession, monkeypatch) -> list[int]:
    """Patch ``mapInArrow`` and return a list that accumulates the size in bytes of each input batch."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def record_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes.add([batch.nbytes])
        return batch

    def map_in_arrow_spy(df: DataFrame, function, schema) -> DataFrame:
        return map_in_arrow(
            df, lambda batches: function(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_in_arrow_spy)
    return sizes.value


def make_hadoop_only_uri(spark: SparkSession, folder: Path) -> str:
    """Return a ViewFS URI for the folder that only Hadoop readers can open, simulating a cluster file system."""
    cluster = f"cluster{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./data", folder.parent.as_uri()
    )
    return f"viewfs://{cluster}/data/{folder.name}"


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def listed_races(data_dir: str) -> dict[str, str]:
    """Map each race ID in the page worklist to its meeting ID."""
    return {
        row["race_id"]: row["meeting_id"]
        for row in run_sql(data_dir, get_expected_sql(race_worklist))
    }


def all_starts(data_dir: str, where: str = "true") -> list[dict]:
    """Return the starts matching the ``where`` predicate, with columns cast by DuckDB."""
    return run_sql(data_dir, prepend_ctes(f"SELECT * FROM starts WHERE {where}"))


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups
