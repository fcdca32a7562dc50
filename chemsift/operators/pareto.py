"""Candidates that no other beats on several properties at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.operators.correlation import column_names, complete_cases, property_matrix

OBJECTIVES = (("total_energy", "min"), ("band_gap", "max"), ("formation_energy", "min"))
#: Partitions whose candidates meet in one task of the next round.
MERGED = 8


def unbeaten(costs: np.ndarray) -> np.ndarray:
    """Positions of the rows that no row beats: one that is nowhere greater and somewhere less.  Equal rows don't beat each other."""
    # Sorted like this, a row can be beaten only by one before it, so the first of those that are left is always unbeaten.
    left, found = np.lexsort(costs.T[::-1]), []
    while len(left):
        first = costs[left[0]]
        equal = (costs[left] == first).all(axis=1)
        found.append(left[equal])
        left = left[~(costs[left] >= first).all(axis=1)]
    return np.concatenate(found) if found else left


def pareto_candidates(props: DataFrame, objectives: Sequence[tuple[str, str]] = OBJECTIVES) -> DataFrame:
    """The complete cases that no other case beats: at least as good in every objective, and better in one.

    ``objectives`` are pairs of a property's name and ``min`` or ``max``.  Each task first keeps the unbeaten cases of its own rows, batch by batch.
    These are merged in rounds, so what meets in a task is never the table but what several tasks have left of it.
    """
    names = [name for name, _ in objectives]
    if not names or any(goal not in ("min", "max") for _, goal in objectives):
        raise ValueError("objectives are pairs of a name and 'min' or 'max'")
    columns, signs = column_names(names), np.array([1.0 if goal == "min" else -1.0 for _, goal in objectives])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            costs = np.column_stack([table[name].to_numpy() for name in columns]) * signs
            kept = table.take(pa.array(unbeaten(costs))).combine_chunks()
        if kept is not None:
            yield from kept.to_batches()

    cases = complete_cases(property_matrix(props, names))
    found = cases.mapInArrow(keep, cases.schema)
    parts = int(props.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while parts > 1:
        parts = -(-parts // MERGED)
        found = found.repartition(parts, "id").mapInArrow(keep, cases.schema)
    return found
