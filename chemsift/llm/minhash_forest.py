"""Finds near duplicates with a forest of sorted MinHash signatures.

Each document has one signature of :data:`VALUES` MinHash values.  The signatures are sorted in several orders, and each order
reads the values in a sequence of its own, so documents with similar sets stand close together: the longer the prefix that two signatures
share, the closer they are.  A document's candidates are its neighbours in every order.  No depth is fixed for the prefix.  In a sparse
region a short one brings documents together, and in a dense region only long ones do.

Among the neighbours, a bit of each value and the parity of the sets' parts tell which can be similar enough.  What remains is confirmed on the
whole sets: a few times the most alike partner of each document, then all others.  Neighbours that links have connected by then are left out, so
large groups of near copies cost little more than others.

A pair is lost only if none of the orders brings it together.  The number of orders grows with the documents and keeps the chance of that at
about one in a million for pairs that are just similar enough, and below for others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.components import connected_components
from chemsift.llm.shingles import mixed, parity, shingle_set
from chemsift.llm.text_pairs import similar_pairs

#: MinHash values of a signature.
VALUES = 128
#: Values that an order looks at, each cut to 16 bits.
LEVELS = 8
#: Neighbours on each side that a document is compared with in each order.
NEIGHBOURS = 50
#: 64-bit numbers for the parity of a set's parts.
PARITY_WORDS = 4
#: Rounds in which each document is compared with its most alike partner only.  One more round compares all that are left.
BEST_ROUNDS = 3
#: Share of its prefix that a signature is assumed to have in common with one of an unrelated document.
UNRELATED = 0.1
_numbers = np.random.default_rng(20).integers(0, 1 << 63, (2, VALUES, 1), dtype=np.uint64)
FACTORS, SHIFTS = _numbers[0] | np.uint64(1), _numbers[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that isn't empty."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):  # small enough for the processor's cache
        np.minimum(least, (shingles[at:at + 512] * FACTORS + SHIFTS).min(axis=1), out=least)
    return mixed(least).astype(np.uint16)


def number_of_orders(documents: int, percent: int) -> int:
    """Orders with which a pair of just ``percent`` is lost once in a million."""
    depth = max(2, math.ceil(math.log(max(1, documents / NEIGHBOURS)) / -math.log(UNRELATED)))
    return math.ceil(math.log(1e-6) / math.log(1 - (percent / 100) ** depth))


def most_differing(percent: int) -> int:
    """Bits in which the signatures of similar sets differ at most, but for one pair in a million."""
    share = (1 - percent / 100) / 2
    return math.ceil(VALUES * share + 5.5 * math.sqrt(VALUES * share * (1 - share)))


def _sign(df: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, x, y, signature) of every row of ``df`` (id, text); x and y stand for the content of the set.

    The signature ends with the parity of the set's parts.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, signatures = [], []
            for text in batch["text"]:
                s = shingle_set(text.as_py(), width)
                rows.append((len(s), mixed(s).sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
                signatures.append(signature(s).tobytes() + parity(s, PARITY_WORDS).tobytes() if len(s) else None)
            made = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
            yield pa.record_batch([batch["id"], *(pa.array(made[:, k]) for k in range(3)), pa.array(signatures, pa.binary())],
                                  names=["id", "n_shingles", "x", "y", "signature"])

    return df.mapInArrow(sign, "id bigint, n_shingles bigint, x bigint, y bigint, signature binary")


def _placed(signed: DataFrame, orders: int) -> DataFrame:
    """One row per document and order: the label that gives its place, and a sketch of a bit of each value and the set's parity.

    ``signed`` has the columns id, component, n_shingles and signature.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = [np.random.default_rng(k).permutation(VALUES)[:LEVELS] for k in range(orders)]
        for batch in batches:
            stored = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, 2 * VALUES + 8 * PARITY_WORDS)
            values = np.ascontiguousarray(stored[:, :2 * VALUES]).view(np.uint16)
            sketches = np.concatenate([np.packbits((values & 1).astype(np.uint8), axis=1), stored[:, 2 * VALUES:]], axis=1)
            sketches = pa.array([sketch.tobytes() for sketch in sketches], pa.binary())
            for number, sequence in enumerate(sequences):
                label = np.ascontiguousarray(values[:, sequence], ">u2").view(">i8").astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(values), number)), pa.array(label[:, 0]), pa.array(label[:, 1]), batch["id"],
                                       batch["component"], batch["n_shingles"], sketches], names=[*names, "sketch"])

    names = ["number", "first", "second", "id", "component", "size"]
    return signed.mapInArrow(place, ", ".join(f"{name} bigint" for name in names) + ", sketch binary")


def _neighbours(placed: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """(id, partner, differing) for documents of different components that are neighbours in an order and can be similar.

    If ``best_only``, every document that has partners comes with the most alike one.  Else all pairs are returned, the smaller id first.
    """
    most = most_differing(percent)
    words = VALUES // 64

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sketches = np.zeros((3, 0), np.int64), np.zeros((words + PARITY_WORDS, 0), np.uint64)
        for batch in batches:
            start = numbers.shape[1]
            numbers = np.concatenate([numbers, np.stack([batch[name].to_numpy() for name in ("id", "component", "size")])], axis=1)
            new = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(len(batch), -1).T
            sketches = np.concatenate([sketches, new], axis=1)
            (ids, component, size), end, found = numbers, numbers.shape[1], []
            for back in range(1, min(NEIGHBOURS, end - 1) + 1):
                later = np.arange(max(start, back), end)
                differing = sum(np.bitwise_count(row[later] ^ row[later - back]) for row in sketches[:words])
                near = np.flatnonzero((differing <= most) & (component[later] != component[later - back]))
                later, differing = later[near], differing[near]
                earlier = later - back
                # The parity differs in no more bits than the sets do in shingles, and similar sets don't differ in more than this.
                odd = sum(np.bitwise_count(row[later] ^ row[earlier]).astype(np.int64) for row in sketches[words:])
                can = (100 + percent) * odd <= (100 - percent) * (size[later] + size[earlier])
                found.append(np.stack([ids[later], ids[earlier], differing.astype(np.int64)])[:, can])
            pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            if best_only:
                pairs = np.concatenate([pairs, pairs[[1, 0, 2]]], axis=1)
                pairs = pairs[:, np.lexsort((pairs[1], pairs[2], pairs[0]))]
                pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
            else:
                pairs = np.unique(np.stack([pairs[:2].min(axis=0), pairs[:2].max(axis=0), pairs[2]]), axis=1)
            yield pa.record_batch([pa.array(row) for row in pairs], names=["id", "partner", "differing"])
            numbers, sketches = numbers[:, -NEIGHBOURS:], sketches[:, -NEIGHBOURS:]

    in_order = placed.repartitionByRange("number", "first", "second", "id").sortWithinPartitions("number", "first", "second", "id")
    return in_order.mapInArrow(compare, "id bigint, partner bigint, differing bigint")


def near_duplicates(df: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id", percent: int = 80, width: int = 2) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``df``.

    Documents are linked when their sets of shingles of ``width`` words share ``percent`` of their union; ``component_id`` is the smallest
    id that links lead to, the document's own included, and ``kept`` is true for the document with that id.  Texts without words, null ones
    too, have no shingles and no links.  Ids must be integers.  Rows without an id keep a null ``component_id`` and are kept.  Of rows that
    repeat an id, all links count, and each row has its own ``n_shingles``.  Intermediate tables go below ``folder``.
    """
    spark = df.sparkSession

    def written(name: str, made: DataFrame) -> DataFrame:
        made.write.parquet(f"{folder}/{name}")
        return spark.read.schema(made.schema).parquet(f"{folder}/{name}")

    rows = df.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = written("signed", _sign(rows, width))
    named = signed.where("id is not null and n_shingles > 0")

    # Of equal sets one stands for all, unless its id has other rows too.
    first = named.groupBy("x", "y").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = written("copies", named.join(first, ["x", "y"]).select("id", "first").where("id <> first"))
    repeated = signed.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unlike = named.join(copies.join(repeated, "id", "left_anti"), "id", "left_anti")

    links = copies.select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = written("found", connected_components(links, f"{folder}/components"))
    orders = number_of_orders(unlike.count(), percent)
    texts, compared = rows.where("id is not null"), None
    for number in range(BEST_ROUNDS + 1):
        current = unlike.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "n_shingles", "signature")
        near = _neighbours(_placed(current, orders), percent, number < BEST_ROUNDS)
        if number < BEST_ROUNDS:
            near = near.groupBy("id").agg(F.min(F.struct("differing", "partner"))["partner"].alias("partner"))
        pairs = near.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()
        pairs = written(f"pairs-{number}", pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        if compared is None:
            # Documents without a partner now won't have one later, so only the others go on.
            partnered = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
            texts = written("texts", texts.join(partnered, "id", "left_semi"))
            unlike = written("partnered", unlike.join(partnered, "id", "left_semi"))
        compared = pairs if compared is None else compared.union(pairs)
        more = written(f"links-{number}", similar_pairs(texts, pairs, percent, width))
        if more.head(1):
            stars = found.select(F.col("component").alias("a"), F.col("id").alias("b"))
            found = written(f"found-{number}", connected_components(stars.union(more), f"{folder}/components-{number}"))
    component = F.coalesce("component", "id")
    return (signed.join(found, "id", "left")
            .select("id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
