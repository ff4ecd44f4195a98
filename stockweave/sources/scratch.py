"""Scratch storage for intermediate results, shared by all executors and resilient to executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stockweave.session import is_single_machine
from stockweave.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_process_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for data that a returned DataFrame reads lazily."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a folder under the shared folder and deletes it on exit."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, prefix)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``folder`` and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stockweave-", ignore_cleanup_errors=True)
