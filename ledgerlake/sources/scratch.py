"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import Folder

Output = str | os.PathLike | None

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: Output) -> str:
    """Return the output path, defaulting to a new temporary folder that is deleted on application exit."""
    return (
        f"{_get_application_folder(spark)}/ledger-{uuid4().hex}"
        if output is None
        else os.fspath(output)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    with Folder(spark, get_checkpoint_folder(spark)).temporary() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    if spark.sparkContext not in _application_folders:
        _application_folders[spark.sparkContext] = Folder(
            spark, get_checkpoint_folder(spark)
        ).temporary_until_exit()
    return _application_folders[spark.sparkContext]


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the current ``scratch_scope`` or otherwise on application exit."""
    return f"{_get_scratch_folder(spark)}/{uuid4().hex}"


def _stored(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives later steps accurate size statistics, column pruning and filter pushdown.
    Outside a ``scratch_scope`` the table is retained until the application exits.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession), *partition_by)


@contextmanager
def keeping_result(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` and yield a function that materializes a DataFrame in the enclosing scope."""
    outer_folder = _get_scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda rows: _stored(rows, f"{outer_folder}/{uuid4().hex}")


class IterationCheckpoint:
    """Checkpoint a DataFrame between loop iterations. Each checkpoint is deleted once the next is written."""

    def __init__(self) -> None:
        self._remove_previous: Callable[[], None] = lambda: None

    def advance(self, rows: DataFrame) -> DataFrame:
        folder, cleanup = Folder(
            rows.sparkSession, _get_scratch_folder(rows.sparkSession)
        ).removable()
        checkpointed = _stored(rows, f"{folder}/rows")
        self._remove_previous()
        self._remove_previous = cleanup
        return checkpointed
