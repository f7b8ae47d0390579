"""Utilities for small files and intermediate tables on shared cluster storage."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def validate_output_path(spark: SparkSession, output: str, *others: str | None) -> None:
    """Raise if ``output`` equals or contains any of ``others``, which an overwrite would delete."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for path in filter(None, others):
        if qualify_path(path).startswith(qualify_path(output)):
            raise ValueError(f"writing to {output} would overwrite {path}")


def folder_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each directory matching a glob pattern, keyed by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    folders = (match.getPath() for match in fs.globStatus(hadoop_path) or ())
    return {
        folder.getName(): fs.getContentSummary(folder).getLength() for folder in folders
    }


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def read_text(spark: SparkSession, pattern: str) -> str:
    """Read a small text file. The path or glob pattern must match exactly one file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    if len(matches) != 1:
        raise FileNotFoundError(f"expected one file at {pattern}, found {len(matches)}")
    stream = fs.open(matches[0].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"could not create {path}; is another writer running?")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = "file://" + tempfile.mkdtemp(prefix="hemline-")
        _remove_at_exit(spark, folder)
        sc.setCheckpointDir(folder)
    elif folder.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(f"{folder} must be mounted on every executor", stacklevel=1)
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so MLlib can truncate lineage in iterative fits."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


@lru_cache(maxsize=16)
def _create_app_folder(spark: SparkSession, parent: str) -> str:
    """Create an application-specific directory that is deleted on exit."""
    folder = f"{parent.rstrip('/')}/hemline-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    _remove_at_exit(spark, folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for this application's temporary data."""
    parent = _scoped_folder.get() or _create_app_folder(
        spark, get_checkpoint_folder(spark)
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block on block exit instead of application exit.

    Intended for long-running applications. DataFrames built in the block are invalid after it.
    """
    scope_folder = scratch_path(spark, "scope")
    token = _scoped_folder.set(scope_folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, hadoop_path = _resolve_hadoop_path(spark, scope_folder)
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query within the block.

    Otherwise the files remain until driver garbage collection and pile up over materialised steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialise(table: DataFrame, label: str = "table") -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    The copy survives executor loss. Parquet also enables column pruning downstream and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = table.sparkSession
    path = scratch_path(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialise_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of one loop iteration and delete the scratch data it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        result = step()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
