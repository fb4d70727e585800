"""Helpers for marker files and other small files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. Raises if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in Spark's file listings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_uri(spark: SparkSession, path: str) -> str:
    """Return the full URI of a path, as it appears in the `_metadata.file_path` column of a file scan."""
    return _resolve_hadoop_path(spark, qualified(spark, path))[1].toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of a directory's entries; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def matching(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `base_dir` that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(entry.getPath().toString().split("/")[-depth:])
        for entry in fs.globStatus(glob_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing a temporary file and renaming it. Fails if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def make_temporary_directory(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory under `parent` and return its path and a cleanup function.

    If the cleanup function is never called, the directory is deleted when the application exits.
    """
    path = f"{parent}/peerlens-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def make_checkpoint(spark: SparkSession, rdd: RDD) -> Callable[[], None]:
    """Eagerly checkpoint a new RDD and return a cleanup function that deletes only that RDD's checkpoint directory."""
    rdd.checkpoint()
    rdd.count()
    fs, hadoop_path = _resolve_hadoop_path(spark, rdd.getCheckpointFile())

    def cleanup() -> None:
        fs.delete(hadoop_path, True)

    return cleanup
