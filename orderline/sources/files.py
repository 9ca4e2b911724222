"""Path and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def find_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of zero-byte files that match a glob pattern."""
    return [
        status.getPath().toString()
        for status in _glob_statuses(spark, pattern)
        if not status.getLen()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directory if needed."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a marker file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by `write_marker`, or None if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []
