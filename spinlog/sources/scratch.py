"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spinlog.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Save = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    path = f"{_shared_folder(spark).rstrip('/')}/spinlog-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table on shared storage and read it back.

    The result has no lineage, has a known size, and is stable across task retries. The table is
    deleted when the application exits.
    """
    return _materialize(scratch_folder(rows.sparkSession, "step"), rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a `materialize` function whose tables are deleted on block exit, for recurring jobs."""
    path = scratch_folder(spark, "work")
    try:
        yield partial(_materialize, path)
    finally:
        file_system, hadoop_path = files.get_filesystem_and_path(spark, path)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def _materialize(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )
