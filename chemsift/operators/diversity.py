"""Picks calculations whose properties differ as much as possible."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.operators.correlation import DEFAULT_NAMES, column_names, complete_cases, property_matrix
from chemsift.sources.outputs import materialize

#: Points that each pass over the table brings to the driver.
FARTHEST = 1000


def _squared(a: Sequence[float], b: Sequence[float]) -> float:
    return sum((x - y) * (x - y) for x, y in zip(a, b))


def diverse_selection(props: DataFrame, folder: str, names: Sequence[str] = DEFAULT_NAMES, k: int = 50) -> DataFrame:
    """(rank, id, distance, one column per name) of ``k`` complete cases, each as far as possible from those picked before.

    Columns are scaled by their mean and sample standard deviation; a constant one counts as 0.  The first pick is the case nearest to the
    mean, and ties take the least id.  Cases with infinite values take no part.

    One pass over the table finds the cases that are farthest from all picks.  Distances only shrink, so picks go on among these, without another
    pass, for as long as the best of them is no nearer than the last of them was.  Scaled points are written below ``folder``.
    """
    columns = column_names(names)
    cases = complete_cases(property_matrix(props, names))
    for column in columns:
        cases = cases.where(F.abs(f"`{column}`") < math.inf)
    cases = materialize(cases, f"{folder}/cases")
    schema = f"rank int, id string, distance double, {', '.join(f'`{column}` double' for column in columns)}"
    scales = cases.agg(*[f(f"`{column}`") for column in columns for f in (F.avg, F.stddev_samp)]).head()
    point = F.array(*[(F.col(f"`{column}`") - mean) / spread if spread else F.lit(0.0)
                      for column, mean, spread in zip(columns, scales[::2], scales[1::2])])
    points = materialize(cases.select("id", F.array(*[f"`{column}`" for column in columns]).alias("given"), point.alias("point")), f"{folder}/points")

    def far(picked: list[Sequence[float]]) -> list:
        squares = [sum((F.col("point")[j] - x) * (F.col("point")[j] - x) for j, x in enumerate(pick)) for pick in picked]
        nearest = F.least(*squares) if len(squares) > 1 else squares[0]
        return points.withColumn("squared", nearest).orderBy(F.desc("squared"), "id").limit(FARTHEST + len(picked)).collect()

    norm = sum(F.col("point")[j] * F.col("point")[j] for j in range(len(columns)))
    chosen = [(row, None) for row in points.orderBy(norm, "id").limit(min(k, 1)).collect()]
    ids = {row["id"] for row, _ in chosen}
    while chosen and len(chosen) < k:
        found = far([row["point"] for row, _ in chosen])
        left = {row["id"]: (row, row["squared"]) for row in found if row["id"] not in ids}
        if not left:
            break
        last = (-found[-1]["squared"], found[-1]["id"])
        while left and len(chosen) < k:
            row, squared = min(left.values(), key=lambda entry: (-entry[1], entry[0]["id"]))
            if (-squared, row["id"]) > last:
                break  # a case that was not brought may be farther by now
            del left[row["id"]]
            ids.add(row["id"])
            chosen.append((row, math.sqrt(squared)))
            left = {i: (other, min(least, _squared(other["point"], row["point"]))) for i, (other, least) in left.items()}
    return props.sparkSession.createDataFrame([(rank, row["id"], distance, *row["given"]) for rank, (row, distance) in enumerate(chosen, 1)], schema)
