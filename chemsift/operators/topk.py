"""Top-k per group that stays parallel when one group holds most of the rows.

A plain ``row_number`` window partitioned by the group key sends every row of a
group to one task, so a group holding a third of the table would be sorted by a
single task.  Here the rows of each group are first spread over ``buckets``
salted sub-groups, each keeps its own top k, and only ``buckets * k`` survivors
per group meet in the final ranking.  The result is exact: every row of the
final top k is in the top k of its own sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_cols: Sequence[str], buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local_rank", F.row_number().over(local))
                 .filter(F.col("_local_rank") <= k)
                 .drop("_local_rank", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))
