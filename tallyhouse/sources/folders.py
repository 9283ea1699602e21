"""Hadoop file system utilities and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically in every application."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_file(spark: SparkSession, folder: str, name: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, path = _resolve(spark, f"{folder}/{name}")
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, folder: str, name: str, contents: bytes) -> None:
    """Write or overwrite a small file by renaming a temporary file, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = _resolve(spark, f"{folder}/{name}")
    temp_path = hadoop.Path(f"{folder}/_{name}")
    stream = file_system.create(temp_path)
    try:
        stream.write(contents)
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, target_path, rename_options)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible to every node in the cluster.

    It is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(_get_local_temp_folder().name).as_uri()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage, deleted on scratch scope exit or, if unscoped, on application exit."""
    location = f"{get_shared_folder(spark)}/tallyhouse-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    if (scratch_folders := _scoped_scratch_folders.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scratch_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs.

    DataFrames built inside the block must not be used after it exits.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scratch_folders:
            file_system, path = _resolve(spark, location)
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream reads benefit from
    column pruning, and Spark uses the table's actual size when planning joins.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
