"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in `folder` matching a glob, or [] if the folder doesn't exist."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def find_recursive(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively find the paths under `folder` whose names match a glob pattern."""
    matches, depth_prefix = [], ""
    while _glob_status(spark, folder, f"{depth_prefix}*"):
        matches += find(spark, folder, depth_prefix + pattern)
        depth_prefix += "*/"
    return matches


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if it already exists."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, which resolves identically in every session."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, glob_path = get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return file_system.globStatus(glob_path) or ()
