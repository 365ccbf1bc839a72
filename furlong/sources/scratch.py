"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from furlong.sources.folders import Folder, TemporaryFolder

_CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_CONFIG, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_fallback_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _local_fallback_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_CONFIG} to a folder that every executor can reach"
        )
    return TemporaryFolder(Folder(spark, tempfile.gettempdir()), "furlong").location


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is removed when the ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(Folder(spark, _get_checkpoint_dir(spark)), purpose)
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit so they do not accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Cheaper than ``stage``, but unsuitable for iterative state.

    A checkpoint inherits its plan's size estimate. An iterative self-join would square that estimate on every
    iteration, until computing plan statistics dominated the runtime.
    """
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partitioned_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet so downstream steps get pruning and accurate size statistics."""
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(location, partitionBy=partitioned_by)
    return spark.read.schema(df.schema).parquet(location)


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` during the next action, avoiding a second pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metric_columns), observation


def stage_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and compute ``aggregates`` over it in the same pass."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return stage(observed_df), observation.get
