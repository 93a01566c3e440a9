"""Manage scratch folders on storage shared by all executors.

Intermediate results are written as Parquet instead of being cached on executors, so jobs
tolerate executor loss. The location is configured with ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelstitch.session import get_shuffle_partitions
from reelstitch.sources.filesystem import resolve_hadoop_path

MIN_BYTES_PER_TASK = 16 * 1024

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


@cache
def _get_local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelstitch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_scratch_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def _coalesce_small_table(table: DataFrame) -> DataFrame:
    """Coalesce a table whose estimated input size is too small for the shuffle partition count."""
    spark = table.sparkSession
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )
    return (
        table.coalesce(n_partitions)
        if n_partitions < get_shuffle_partitions(spark)
        else table
    )


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder as Parquet and read it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    Small tables, such as those in an algorithm's last iterations, are coalesced to avoid
    writing many small files.
    """
    spark = table.sparkSession
    folder = new_scratch_path(spark, "scratch")
    _coalesce_small_table(table).write.parquet(folder)
    materialized_df = spark.read.schema(table.schema).parquet(folder)
    _scratch_folders[materialized_df] = folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. They must not be read again.

    Other tables are ignored, so only folders created by this run are deleted.
    """
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            filesystem, path = resolve_hadoop_path(table.sparkSession, folder)
            filesystem.delete(path, True)


def materialize_and_release(table: DataFrame, *inputs: DataFrame) -> DataFrame:
    """Materialize a table and release the scratch tables that it replaces."""
    materialized_df = materialize(table)
    release(*inputs)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized inside the block on exit, even if it raises."""
    scratch_tables: list[DataFrame] = []
    token = _scope.set(scratch_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*scratch_tables)
