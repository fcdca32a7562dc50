"""Writers for the job outputs: materialised tables, archives, quarantine and JSON Lines exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.sources import fs


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as parquet and return the written table (which also cuts the lineage)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_archive(rows: DataFrame, path: str) -> DataFrame:
    """Archive rows partitioned by status (a row per finished job)."""
    return materialize(rows, path, partition_by=["status"])


def combine_archives(a: DataFrame, b: DataFrame) -> DataFrame:
    """Archives of several runs: per job the row with the greater seq wins."""
    u = a.unionByName(b)
    return (u.groupBy("job_id").agg(F.max_by(F.struct(*u.columns), F.col("seq")).alias("r")).select("r.*"))


def export_json_lines(records: DataFrame, path: str) -> DataFrame:
    """Write records as JSON Lines (NULL fields written as null) and report records and files."""
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    files = len([n for n in fs.list_names(records.sparkSession, path) if n.startswith("part-")])
    back = records.sparkSession.read.schema(records.schema).json(path)
    return back.agg(F.count(F.lit(1)).alias("records")).select("records", F.lit(files).cast("long").alias("files"))
