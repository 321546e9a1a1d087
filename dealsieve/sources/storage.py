"""Helpers for small files, such as pointers and reports, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dealsieve.session import get_shared_dir


def join(base_dir: str, *parts: str) -> str:
    """Join `parts` onto `base_dir`, which may be a plain path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory."""
    file_system, path = _resolve_path(spark, location)
    return file_system.isDirectory(path)


def is_same_path(spark: SparkSession, location: str, other_location: str) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    return _resolve_path(spark, location)[1] == _resolve_path(spark, other_location)[1]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file to a hidden temporary path and rename it, so readers never see a partial write."""
    file_system, path = _resolve_path(spark, location)
    _, temp_path = _resolve_path(
        spark, join(path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, path, options)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary directory under `parent` or the shared directory, deleted on success and kept on failure."""
    temp_dir = join(parent or get_shared_dir(spark), f"scratch-{uuid.uuid4().hex}")
    file_system, path = _resolve_path(spark, temp_dir)
    file_system.mkdirs(path)
    yield temp_dir
    file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
