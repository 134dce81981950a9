"""Hadoop file system helpers for operations that Spark's readers and writers don't cover.

This is the only module that accesses the session's JVM directly.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across jobs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in every session."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden and marker files; empty if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, which must contain at least one wildcard."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file in a single write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically; raise ``FileExistsError`` if it already exists."""
    parent_dir, _, _ = path.rpartition("/")
    file_system, target_hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = f"{parent_dir}/{unique_name('_draft')}"
    write_text(spark, temp_path, text)
    _, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if file_system.exists(target_hadoop_path) or not file_system.rename(
        temp_hadoop_path, target_hadoop_path
    ):
        raise FileExistsError(
            f"{path} exists already; is another job writing to the same folder?"
        )


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory that this application has just written for deletion when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
