"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

_made_in_this_run: set[str] = set()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any job."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def path_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its URI scheme or authority."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().getPath().rstrip("/")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(jvm_path) or ()]


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically; raise FileExistsError if it already exists."""
    fs, target = hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory; raise FileExistsError if the target already exists."""
    fs, jvm_path = hadoop_path(spark, target)
    fs.mkdirs(jvm_path.getParent())
    if fs.exists(jvm_path):
        raise FileExistsError(target)
    if not fs.rename(hadoop_path(spark, source)[1], jvm_path):
        raise OSError(f"Could not rename {source} to {target}")


def generate_unique_path(folder: str, prefix: str = "") -> str:
    """Generate a unique path in ``folder`` and mark it as owned for ``remove_owned_paths``."""
    path = f"{folder}/{prefix}{uuid4().hex}"
    _made_in_this_run.add(path)
    return path


def remove_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given paths that this run owns and return the rest.

    A path is owned if it or its direct parent came from ``generate_unique_path``. Paths created by
    other runs are never deleted, because they may still have readers.
    """
    skipped_paths = []
    for path in paths:
        if _made_in_this_run.isdisjoint([path, path.rpartition("/")[0]]):
            skipped_paths.append(path)
        else:
            fs, jvm_path = hadoop_path(spark, path)
            fs.delete(jvm_path, True)
    return skipped_paths


def relative_file_path(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> Column:
    """Return a column with each row's source file path, relative to ``folder``."""
    # Spark reports a percent-encoded URI in which "+" is literal, so it must not decode to a space.
    encoded_path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(path_without_scheme(spark, folder)) + 2))
