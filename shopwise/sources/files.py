"""Listing and publishing folders on any storage that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in folder ``path``; none if it does not exist."""
    files, target = _at(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Make the finished folder ``staged`` appear as ``path`` with one rename.

    Fails if ``path`` exists. On storage without atomic renames of folders, such
    as plain object stores, use a committer or file system layer that has them.
    """
    files, target = _at(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    files.mkdirs(target.getParent())
    if not files.rename(_at(spark, staged)[1], target):
        raise OSError(f"could not publish {path}")
