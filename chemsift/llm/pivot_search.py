"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest first.  It is posted in the lists of its
nearest pivots, and a query looks only into the lists of its own nearest pivots.  What it finds there is ranked
by the footrule distance between the two orders, and the best part is ranked again by the true inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PivotIndex:
    """How the index is laid out.

    Recall grows with ``lists`` (lists per vector and per query) and ``reranked`` (share of a list that is
    ranked by the true measure, ``least_reranked`` vectors at least).  ``compared`` pivots of a query enter the footrule distance.
    """

    most_pivots: int = 128
    vectors_per_pivot: int = 40
    lists: int = 12
    compared: int = 48
    reranked: float = 0.35
    least_reranked: int = 500
    block: int = 5000


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the place of every pivot in its order, nearest first."""
    order = np.argsort(-(vectors.astype(np.float32) @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def _nearest_in_block(queries: pa.Table, posted: pa.Table, pivots: np.ndarray, k: int, index: PivotIndex) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and posted.num_rows:
        posted = posted.sort_by("id")  # so that ties fall to the smaller id
        ids, exact = posted.column("id").to_numpy(), _matrix(posted.column("vector"))
        wanted = _matrix(queries.column("vector"))
        places = _places(exact, pivots)
        most = max(index.least_reranked, math.ceil(index.reranked * len(ids)))
        for query_id, vector, own in zip(queries.column("id").to_pylist(), wanted, _places(wanted, pivots)):
            near = np.flatnonzero(own < index.compared)
            footrule = np.abs(places[:, near] - own[near]).sum(axis=1, dtype=np.int32)
            best = np.sort(np.argsort(footrule, kind="stable")[:most + 1])
            best = best[ids[best] != query_id]
            scores = (exact[best] * vector).sum(axis=1)  # summed alike for equal vectors, wherever they stand
            top = np.argsort(-scores, kind="stable")[:k]
            out["query_id"] += [query_id] * len(top)
            out["vec_id"] += ids[best[top]].tolist()
            out["score"] += scores[top].tolist()
    return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                    index: PivotIndex = PivotIndex()) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product found for each query row.

    Every row but the query's own is a candidate; ties go to the smaller id.  Rows without an id take no part, nor do vectors that
    are null, zero or not finite throughout, or whose length isn't the most common one.  Of rows that repeat an id,
    the best counts.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                     is_query.alias("is_query")).where(F.col("id").isNotNull() & usable(F.col(vector)))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["length"])
    n_pivots = min(index.most_pivots, max(index.lists, common["count"] // index.vectors_per_pivot))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(4 * n_pivots).select("vector").collect()
    pivots = np.array(list(dict.fromkeys(tuple(row.vector) for row in sample))[:n_pivots], np.float32)

    @F.pandas_udf("array<int>")
    def nearest_pivots(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-(np.stack(vectors.to_list()).astype(np.float32) @ pivots.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :index.lists].astype(np.int32)))

    listed = rows.withColumn("pivot", F.explode(nearest_pivots("vector")))
    sizes = listed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).collect()
    # Long lists, and the queries to them, are cut into blocks; each block of one meets each block of the other.
    parts = F.create_map(*[F.lit(x) for r in sizes for x in (r.pivot, math.ceil(r.n / index.block))])[F.col("pivot")]
    query_parts = F.create_map(*[F.lit(x) for r in sizes for x in (r.pivot, max(1, math.ceil(r.q / index.block)))])[F.col("pivot")]

    def own_part(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    def every_part(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    posted = listed.select("id", "vector", "pivot", own_part(parts).alias("part"), every_part(query_parts).alias("query_part"))
    asked = listed.where("is_query").select("id", "vector", "pivot", own_part(query_parts).alias("query_part"), every_part(parts).alias("part"))
    block = ["pivot", "part", "query_part"]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _nearest_in_block(queries, vectors, pivots, k, index)

    found = (asked.groupBy(*block).cogroup(posted.groupBy(*block)).applyInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
