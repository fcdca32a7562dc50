"""Readers for folders of raw files: SMILES lists as users hand them in, and JSON result files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemsift.functions.text import strip_unicode
from chemsift.sources import fs


def _path_below(spark: SparkSession, folder: str) -> Column:
    """The path of each row's file below ``folder``, as it is named there."""
    root = fs.qualified(spark, folder).rstrip("/").split(":", 1)[1].lstrip("/") + "/"
    # Spark escapes names in paths, but leaves a plus sign as it is.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(root, path) + len(root), F.char_length(path))


def read_smiles_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_number, smiles) for all lines of the list files in ``folder`` that aren't blank.

    Lines end at a line feed, a carriage return, or both.  ``line_number`` counts all lines of a file from 1, blank ones too, and ``smiles`` is the
    line without white space at its ends.  Large files are read in parts by many tasks: lines are numbered within each part, and the
    parts of a file are added up.
    """
    lines = spark.read.text(folder).select(_path_below(spark, folder).alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
                                           F.monotonically_increasing_id().alias("place"), "value")
    counts = lines.groupBy("source_file", "part").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("source_file", "part", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("start"))
    numbered = lines.withColumn("number", F.row_number().over(Window.partitionBy("source_file", "part").orderBy("place")))
    return (numbered.join(starts, ["source_file", "part"])
            .select("source_file", (F.col("start") + F.col("number")).alias("line_number"), strip_unicode(F.col("value")).alias("smiles"))
            .where(F.col("smiles") != ""))


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, subfolders included, as (path, modified_at, content).

    ``modified_at`` is NULL, so documents are in the order of their paths: a copied folder has lost its files' own times.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(_path_below(spark, folder).alias("path"), F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.col("value").alias("content"))


@contextmanager
def small_files(spark: SparkSession, cost: str = "64k") -> Iterator[None]:
    """While it lasts, tasks read files by the thousand: Spark counts 4 MB for opening one, which gives a task only about thirty."""
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, cost)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
