"""Questions about stored files, asked of whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none when it does not exist."""
    files, where = _located(spark, path)
    return [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    files, where = _located(spark, path)
    files.create(where).close()
