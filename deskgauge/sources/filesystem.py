"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the session can access.
"""

import functools
import uuid

from pyspark.sql import SparkSession


@functools.cache
def _path_class(jvm):
    # Cached because each attribute lookup is a round trip to the JVM.
    return jvm.org.apache.hadoop.fs.Path


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system."""
    return _resolve_filesystem(spark, path)[0].getUri().getScheme() == "file"


def count_entries(spark: SparkSession, path: str) -> int:
    """Return the number of entries in a directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def hidden_sibling(path: str) -> str:
    """Return a unique hidden path next to ``path`` that Spark's readers ignore."""
    parent, name = path.rsplit("/", 1)
    return f"{parent}/.{name}-{uuid.uuid4().hex}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_filesystem(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_filesystem(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only on paths the caller created during this run."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    staging_path = hidden_sibling(path)
    fs, hadoop_path = _resolve_filesystem(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def get_or_create_marker(spark: SparkSession, path: str, choice: str) -> str:
    """Return a marker file's contents, first creating it with ``choice`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, choice)
    return read_text(spark, path)
