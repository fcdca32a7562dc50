"""Connected components of a large graph, without bringing it to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), where ``component`` is the smallest id it can reach.

    Two steps take turns until nothing changes: each id hands its larger neighbours, and then its smaller ones, to the smallest
    id around it.  Long chains shrink to stars in a logarithmic number of rounds.  Each round is written below ``folder``, so
    a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct().write.parquet(f"{folder}/0")
    number, before = 0, None
    while True:
        edges = spark.read.schema("id bigint, root bigint").parquet(f"{folder}/{number}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).head()
        if state == before:
            return edges.select("id", F.col("root").alias("component")).union(edges.select("root", "root").distinct())
        before, number = state, number + 1
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        larger = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id")
        (smaller.where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
         .union(least.select("id", "least")).distinct().write.parquet(f"{folder}/{number}"))
