"""Compares candidate pairs of documents by their whole texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.shingles import is_similar, shingle_set

#: Documents compared with a leading document in one task.
COMPARED_TOGETHER = 200


def similar_pairs(df: DataFrame, pairs: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """The pairs (a, b) whose texts share ``percent`` of all their shingles of ``width`` words.

    ``df`` has the columns ``id`` and ``text``.  Each ``a`` meets its partners in groups of bounded size.  Of ids that several rows
    have, every text counts.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).cast("int").alias("groups"))
    members = pairs.join(groups, "a").select(F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("part"))
    leaders = groups.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    # Where the pairs are few, Spark broadcasts their ids, and only their texts are shuffled.
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    texts = df.join(named, "id", "left_semi").join(members.union(leaders), "id").select("id", "a", "part", "text")

    def similar(table: pa.Table) -> pa.Table:
        leader, ids = table.column("a")[0].as_py(), table.column("id").to_pylist()
        texts = table.column("text")
        own = [shingle_set(t, width) for t in {t.as_py() for i, t in zip(ids, texts) if i == leader}]
        found = []
        for i, t in zip(ids, texts):
            if i != leader:
                other = shingle_set(t.as_py(), width)
                if any(is_similar(one, other, percent) for one in own):
                    found.append(i)
        return pa.table({"a": pa.array([leader] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})

    return texts.groupBy("a", "part").applyInArrow(similar, "a bigint, b bigint")
