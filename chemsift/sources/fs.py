"""Listing and existence checks on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from the root."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes an intermediate table that the caller has written in the same run and needs no more."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
