"""Scratch storage for intermediate tables, in a directory shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from signalyard.filesystem import Folder
from signalyard.functions import named_columns
from signalyard.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(context.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="signalyard-"))
    return context.getCheckpointDir()


@lru_cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    folder = Folder(SparkSession.active(), shared)
    name = folder.reserve(f"signalyard-{context.applicationId}-")
    folder.remove_on_exit(name)
    return f"{folder.location}/{name}"


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing scope or the application ends."""
    parent_dir = _scope.get() or _get_application_dir(
        spark.sparkContext, get_checkpoint_dir(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in streaming jobs."""
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = folder.reserve("signalyard-batch-")
    token = _scope.set(f"{folder.location}/{name}")
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove(name)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table to truncate lineage and survive executor loss.

    Unlike a checkpoint, the table is columnar and has accurate size statistics, so Spark can
    prune columns and choose suitable join strategies downstream.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def materialize_and_measure(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *named_columns(**aggregates))),
        observation.get,
    )
