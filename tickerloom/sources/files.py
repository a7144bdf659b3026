"""Helpers built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files under ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a completed staging directory to its final path, which must not already exist."""
    fs, target = _get_fs_and_path(spark, final)
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, staged)[1], target):
        raise OSError(f"Could not publish {staged} as {final}")
