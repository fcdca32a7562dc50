"""Packs pieces of text into as few training sequences as possible.

Rows are dealt to partitions of bounded size, and each partition is packed by best-fit decreasing.  Dual-feasible
functions give a lower bound on the sequences that a partition needs.  A partition that meets its bound is done,
but for its emptiest sequence, which may be only partly full.  The documents of such sequences, and those of all
sequences with room in partitions that miss their bound, are exchanged: they are dealt anew and packed
again, until they fit one partition or no sequence is saved.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from chemsift.llm.columns import unused

MOST_THRESHOLDS = 64


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that ``lengths`` need at least, by two families of dual-feasible functions.

    Such a function keeps the sum over any full sequence at 1 or less, so the sum over all rows can't exceed
    the number of sequences.  All sums are kept in integers.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    if not len(sizes):
        return 0
    best = math.ceil(int((sizes * counts).sum()) / capacity)
    small = sizes[sizes <= capacity // 2]
    for least in small[np.linspace(0, len(small) - 1, min(len(small), MOST_THRESHOLDS)).astype(int)] if len(small) else ():
        # Rows that leave less than `least` count as whole sequences, rows under `least` as nothing.
        value = np.where(sizes > capacity - least, capacity, np.where(sizes >= least, sizes, 0))
        best = max(best, math.ceil(int((value * counts).sum()) / capacity))
    for k in range(1, 20):
        # Rounding down to k-ths of a sequence, for rows that aren't whole (k+1)-ths of one.
        whole = (k + 1) * sizes % capacity == 0
        value = np.where(whole, sizes * k, (k + 1) * sizes // capacity * capacity)
        best = max(best, math.ceil(int((value * counts).sum()) / (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places rows, longest first, where the least room remains: sequence and offset by row, room by sequence.

    A bit set of the amounts of room that occur finds the tightest sequence at once.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    present = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = present >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                present ^= 1 << room
        else:
            room, at = capacity, len(rooms)
            rooms.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        rooms[at] = left = room - need
        if left:
            by_room.setdefault(left, []).append(at)
            present |= 1 << left
    return sequence, offset, np.asarray(rooms, np.int64)


def _packing(capacity: int, length: str, group: str, reopened: str, number: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one partition in round ``number`` and marks the rows that the next round deals anew."""

    def packed(table: pa.Table) -> pa.Table:
        lengths = table.column(length).to_numpy()
        sequence, offset, rooms = best_fit(lengths, capacity)
        again = np.zeros(len(rooms), bool)
        if not last:
            again[rooms.argmax()] = True
            if len(rooms) > lower_bound(lengths, capacity):
                again |= rooms > 0
        ids = (number << 56) + (table.column(group)[0].as_py() << 28) + sequence
        return (table.drop_columns([group]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset)).append_column(reopened, pa.array(again[sequence])))

    return packed


def pack(df: DataFrame, folder: str, capacity: int = 2048, length: str = "length", rows_per_partition: int = 50_000,
         most_rounds: int = 8) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``df``; each round is written below ``folder``.

    Lengths must lie between 1 and ``capacity``; any other, null too, stops the job.  Equal and repeated rows each
    get their own place.  The rows of a sequence follow each other from offset 0 without gaps.  An empty
    table gives an empty result.  Input columns named like a result are replaced.
    """
    spark = df.sparkSession
    df = df.drop("sequence_id", "offset")
    group, open_ = unused(df, "_partition"), unused(df, "_open")
    size = F.col(length)
    valid = F.when(size.between(1, capacity), size).otherwise(F.raise_error(F.lit(f"lengths must be from 1 to {capacity}")))
    df.withColumn(length, valid.cast("long")).write.parquet(f"{folder}/round=0")
    waiting, n_waiting = spark.read.parquet(f"{folder}/round=0"), None
    out = StructType([*waiting.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType()),
                      StructField(open_, BooleanType())])
    done = spark.createDataFrame([], StructType(out.fields[:-1]))
    for number in range(1, most_rounds + 1):
        rows = waiting.count()
        partitions = max(1, math.ceil(rows / rows_per_partition))
        last = partitions == 1 or number == most_rounds or rows == n_waiting

        # The rows come from written files, so a lost task numbers them as before when it runs again.
        dealt = waiting.withColumn(group, F.pmod(F.monotonically_increasing_id() * 7 + F.spark_partition_id(), F.lit(partitions)))
        dealt.groupBy(group).applyInArrow(_packing(capacity, length, group, open_, number, last), out).write.parquet(f"{folder}/round={number}")
        result = spark.read.schema(out).parquet(f"{folder}/round={number}")
        done = done.unionByName(result.where(~F.col(open_)).drop(open_))
        if last:
            break
        waiting, n_waiting = result.where(open_).drop("sequence_id", "offset", open_), rows
    return done
