"""Finds all documents whose sets of word shingles are similar, by signatures from partitions of the shingles.

All shingles are dealt to partitions by hash.  Two sets that differ in at most k shingles differ in at most k
partitions.  The content of a partition is a signature, and each set keeps the k + 1 rarest of its own, so two similar sets keep
one in common: their rarest common partition has at most k others before it in either set.  How many partitions there are depends
on the size of the set; sets near the edge of a band of sizes are also signed like the band below.

Rarity comes from a table of fixed size that counts the shingles of all documents by hash.  It keeps passages that many documents
share out of the signatures.  Any such table gives the same result, as long as all sets are ordered by the same one.

Documents that share a signature are compared by their whole texts: first each with one leading document of the signature.  Then
more documents lead in each round, and meet only those that no link has connected with them yet.  Small outlines of the sets rule out
most dissimilar pairs before their texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemsift.llm.components import connected_components
from chemsift.llm.shingles import is_similar, mixed, shingle_set
from chemsift.sources.fs import remove_own

#: Sets under this size have a partition for every shingle.
SMALL = 64
#: Each band of sizes ends at this many times its start.
BAND = 4
#: Documents compared with a leading document in one task.
COMPARED_TOGETHER = 200
#: 64-bit words of a set's coarsest outline.  Sets from ``FINE_FROM`` shingles on also have one ``FINER`` times as fine, sets ``FINER`` times
#: as large yet another, and so on.
OUTLINE_WORDS = 8
FINER = 4
FINE_FROM = 300
#: How many times more documents of a signature lead in each round.
MORE_LEADERS = 16
#: Bits of a shingle's hash that choose the place where it is counted.
COUNTED_BITS = 18
COUNTED_TOGETHER = 1 << 8
#: Shingles counted, or signatures packed, at a time.  Packing takes about a hundred bytes of a task's memory for each.
STRETCH = 200_000
#: The lowest bits of a signature name its bucket; only its highest bytes travel.
SENT_BYTES = 5
MOST_BUCKETS = 1 << 24
#: Shingles of all documents for each bucket; less than half as many signatures come from them.
SHINGLES_PER_BUCKET = 1_000_000


def _band(size: int) -> int:
    return 0 if size < SMALL else 1 + int(math.log(size / SMALL, BAND) + 1e-9)


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _partitions(shingles: np.ndarray, counts: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all partitions that have shingles: signature, count of the rarest shingle, and whether the number of shingles is odd."""
    if not band:  # each shingle is a partition of its own
        return mixed(shingles), counts, np.ones(len(shingles), bool)
    partition = mixed(shingles + np.uint64(band)) % np.uint64(SMALL * BAND ** band * 2)
    order = np.argsort(partition)
    partition = partition[order]
    firsts = np.flatnonzero(np.r_[True, partition[1:] != partition[:-1]])
    contents = np.add.reduceat(mixed(shingles[order]), firsts)
    odd = np.diff(np.r_[firsts, len(shingles)]) % 2 == 1
    return mixed(contents + mixed(partition[firsts] + np.uint64(band << 32))), np.minimum.reduceat(counts[order], firsts), odd


def signatures(shingles: np.ndarray, percent: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set and the excess of each; ``seen`` counts the shingles of all sets.

    Similar sets share at least one signature for which their two excesses add up to 0 or less.  In the rarest partition that they have
    in common, all rarer ones of either set differ.  Where one differs, the sets differ in at least one shingle, and in two if both have
    an odd number there.  So the odd partitions before it, in both sets together, can't exceed the shingles in which similar sets differ.
    """
    size = len(shingles)
    if not size:
        return shingles, np.zeros(0, np.int64)
    # Sets of a and b shingles differ in (a + b)(1 - t)/(1 + t) at most, and the larger has at most 1/t of the smaller.
    needed = size * (100 - percent) // percent + 1
    counts, kept, excess = seen[_places(shingles)], [], []
    for band in range(_band(-(-size * percent // 100)), _band(size) + 1):
        signed = [_partitions(shingles, counts, band)]
        if len(signed[0][0]) < needed:
            # Another set as crowded as this one may differ in all its partitions, so both are also signed by single shingles.
            signed.append((mixed(shingles + np.uint64(band)), counts, np.ones(size, bool)))
        for values, rarity, odd in signed:
            # One number orders them: 20 bits of rarity, then 44 of the signature.
            rarest = np.argsort(np.minimum(rarity, (1 << 20) - 1).astype(np.uint64) << np.uint64(44) | values >> np.uint64(20))[:needed]
            before = np.cumsum(odd[rarest]) - odd[rarest]
            kept.append(values[rarest])
            excess.append((100 + percent) * before - (100 - percent) * size)
    return np.concatenate(kept), np.concatenate(excess)


def outline(shingles: np.ndarray) -> list[int]:
    """A bit for each part of the hash range: whether an odd number of shingles fall there.  Large sets have finer outlines behind that.

    Two outlines of a kind differ in no more bits than their sets differ in shingles.
    """
    size, needed = 64 * OUTLINE_WORDS, FINE_FROM
    while len(shingles) >= needed:
        size, needed = size * FINER, needed * FINER
    bits = np.bincount((mixed(shingles) >> np.uint64(32)).astype(np.int64) % size, minlength=size) % 2
    kinds = [bits]
    while len(bits) > 64 * OUTLINE_WORDS:
        bits = bits.reshape(FINER, -1).sum(axis=0) % 2
        kinds.insert(0, bits)
    return np.packbits(np.concatenate(kinds).astype(np.uint8)).view(np.int64).tolist()


def measure(df: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(id, n_shingles, a, b, outline, place, seen): one row per document, and rows that count the shingles of all documents.

    A document's row has the size of its set, its outline and 128 bits that stand for the content.  The other rows hold how many shingles one
    task has ``seen`` at ``COUNTED_TOGETHER`` places from ``place`` on.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, size = np.zeros(1 << COUNTED_BITS, np.int64), [], 0
        for batch in batches:
            rows, outlines = [], []
            for t in batch["text"]:
                s = shingle_set(t.as_py())
                rows.append((len(s), mixed(s).sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
                outlines.append(outline(s))
                waiting.append(s)
                size += len(s)
                if size > STRETCH:
                    seen += np.bincount(_places(np.concatenate(waiting)), minlength=len(seen))
                    waiting, size = [], 0
            made = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
            none = pa.nulls(len(batch), pa.int64())
            yield pa.record_batch([batch["id"], *(pa.array(made[:, k]) for k in range(3)),
                                   pa.array(outlines, pa.list_(pa.int64())), none, pa.nulls(len(batch), pa.binary())], names=names)
        if waiting:
            seen += np.bincount(_places(np.concatenate(waiting)), minlength=len(seen))
        places = np.arange(0, len(seen), COUNTED_TOGETHER)
        none = pa.nulls(len(places), pa.int64())
        counts = pa.array([part.tobytes() for part in seen.reshape(len(places), -1)], pa.binary())
        yield pa.record_batch([none, none, none, none, pa.nulls(len(places), pa.list_(pa.int64())), pa.array(places), counts], names=names)

    names, kinds = ["id", "n_shingles", "a", "b", "outline", "place", "seen"], {"outline": "array<bigint>", "seen": "binary"}
    rows = df.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(measured, ", ".join(f"{name} {kinds.get(name, 'bigint')}" for name in names))


def _added_up(table: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(part.as_py(), np.int64) for part in table["seen"])
    return pa.table({"place": table["place"][:1], "seen": pa.array([counts.tobytes()], pa.binary())})


def _narrow(values: np.ndarray) -> tuple[int, bytes]:
    """The least value, and how far each is above it in as few bytes as all of them need."""
    least = int(values.min())
    above = values - least
    return least, above.astype(np.min_scalar_type(int(above.max()))).tobytes()


def _widened(least: int, above: bytes, n: int) -> np.ndarray:
    return np.frombuffer(above, f"u{len(above) // n}").astype(np.int64) + least


def _packed(signature: np.ndarray, ids: np.ndarray, excess: np.ndarray, bucket: int, settled: bool = False, stands: bool = False) -> dict:
    sent = 8 if settled else SENT_BYTES
    (least_id, ids), (least_excess, excess) = _narrow(ids), _narrow(excess)
    return {"bucket": bucket, "settled": settled, "stands": stands, "n": len(signature),
            "signatures": signature.view(np.uint8).reshape(-1, 8)[:, 8 - sent:].tobytes(),
            "least_id": least_id, "ids": ids, "least_excess": least_excess, "excess": excess}


PACKED = pa.schema({"bucket": pa.int32(), "settled": pa.bool_(), "stands": pa.bool_(), "n": pa.int32(), "signatures": pa.binary(),
                    "least_id": pa.int64(), "ids": pa.binary(), "least_excess": pa.int64(), "excess": pa.binary()})
PACKED_DDL = ("bucket int, settled boolean, stands boolean, n int, signatures binary, least_id bigint, ids binary, least_excess bigint, "
              "excess binary")


def _pack(signature: np.ndarray, ids: np.ndarray, excess: np.ndarray, buckets: int, spare: int) -> pa.RecordBatch:
    """Signatures of some documents, packed by bucket.

    Where several of these documents share a signature, all their rows are settled: they go to the bucket ``spare``, which only hands them
    on.  One of them, that with the least excess, also stands for the others in the signature's own bucket.
    """
    order = np.lexsort((excess, signature))
    signature, ids, excess = signature[order], ids[order], excess[order]
    new = np.r_[True, signature[1:] != signature[:-1]]
    several = ~new | np.r_[~new[1:], False]
    rows = []
    if several.any():
        rows.append(_packed(signature[several], ids[several], excess[several], spare, settled=True))
    for stands, part in ((False, ~several), (True, several & new)):
        bucket = (signature[part] & np.uint64(MOST_BUCKETS - 1)).astype(np.int64)
        order = np.lexsort((ids[part], bucket))
        columns = [column[part][order] for column in (signature, ids, excess)]
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
            rows.append(_packed(*(column[start:end] for column in columns), int(bucket[order[start]]), stands=stands))
    return pa.RecordBatch.from_pylist(rows, PACKED)


def _pack_stretches(signed: Iterable[tuple[int, np.ndarray, np.ndarray]], buckets: int, spare: int) -> Iterator[pa.RecordBatch]:
    """Packs the signatures of documents (id, signatures, excess), which are held for one stretch at a time."""
    low, waiting, size = np.uint64(MOST_BUCKETS - 1), [], 0

    def packed() -> pa.RecordBatch:
        signature, ids, excess = map(np.concatenate, zip(*waiting))
        return _pack(signature & ~low | (signature & low) % np.uint64(buckets), ids, excess, buckets, spare % buckets)

    for number, values, excess in signed:
        if len(values):
            waiting.append((values, np.full(len(values), number), excess))
            size += len(values)
        if size > STRETCH:
            yield packed()
            waiting, size, spare = [], 0, spare + 1
    if waiting:
        yield packed()


def _unpack(table: pa.Table) -> pa.Table:
    """(signature, id, excess) of the settled rows, and of the others that share a signature with another row of the bucket."""
    parts = []
    for row in table.to_pylist():
        n, signature = row["n"], np.zeros((row["n"], 8), np.uint8)
        sent = np.frombuffer(row["signatures"], np.uint8).reshape(n, -1)
        signature[:, 8 - sent.shape[1]:] = sent
        parts.append((signature.view(np.uint64)[:, 0] | np.uint64(0 if row["settled"] else row["bucket"]),
                      _widened(row["least_id"], row["ids"], n), _widened(row["least_excess"], row["excess"], n),
                      np.full(n, row["stands"]), np.full(n, row["settled"])))
    signature, ids, excess, stands, settled = map(np.concatenate, zip(*parts))
    order = np.lexsort((excess, signature))
    signature, ids, excess, stands, settled = (column[order] for column in (signature, ids, excess, stands, settled))
    new = np.r_[True, signature[1:] != signature[:-1]]
    least = excess[np.flatnonzero(new)][np.cumsum(new) - 1]
    shared = ~new | np.r_[~new[1:], False]
    kept = settled | (shared & ~stands & (excess + least <= 0))
    return pa.table({"signature": signature[kept].view(np.int64), "id": ids[kept], "excess": excess[kept]})


def _shared(df: DataFrame, seen: np.ndarray, percent: int) -> DataFrame:
    """(signature, id, excess) of the signatures that several documents keep.

    Most signatures have no partner, so they travel in a few bytes each, packed by buckets that grow in number with the table.
    A signature sends one row for each stretch of documents at most to its bucket, however many have it.
    """
    shared = df.sparkSession.sparkContext.broadcast(seen)
    buckets = min(MOST_BUCKETS, 1 + int(seen.sum()) // SHINGLES_PER_BUCKET)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = ((number, *signatures(shingle_set(text.as_py()), percent, shared.value))
                  for batch in batches for number, text in zip(batch["id"].to_pylist(), batch["text"]))
        return _pack_stretches(signed, buckets, TaskContext.get().partitionId())

    return df.mapInArrow(sign, PACKED_DDL).groupBy("bucket", "settled").applyInArrow(_unpack, "signature bigint, id bigint, excess bigint")


def _with_partners(signed: DataFrame) -> DataFrame:
    """The rows of ``signed`` that may have a partner."""
    least = signed.groupBy("signature").agg(F.min("excess").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1 and least <= 0")
    return signed.join(least.drop("n"), "signature").where("excess + least <= 0").drop("least")


def _sets(sizes: DataFrame, ids: DataFrame, repeated: DataFrame) -> DataFrame:
    """(id, size, outline) of those of ``ids`` that one row has; a repeated one stands for several sets, so nothing is ruled out for it."""
    return (sizes.join(ids, "id", "left_semi").join(repeated, "id", "left_anti")
            .select("id", F.col("n_shingles").alias("size"), "outline"))


def _allows(a: str, b: str, differing: Column, percent: int) -> Column:
    """Whether the sets ``a`` and ``b`` can be similar if they differ in so many shingles at least; true where a size is unknown."""
    sizes = [F.col(f"{side}.size") for side in (a, b)]
    return F.coalesce(((100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1]))
                      & (100 * F.least(*sizes) >= percent * F.greatest(*sizes)), F.lit(True))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """A quick test of the coarsest outlines."""
    return _allows(a, b, sum(F.bit_count(F.get(f"{a}.outline", F.lit(k)).bitwiseXOR(F.get(f"{b}.outline", F.lit(k))))
                             for k in range(OUTLINE_WORDS)), percent)


def _may_be_similar_in_detail(a: str, b: str, percent: int) -> Column:
    """A test of the finest outlines that both sets have."""
    length = F.least(F.size(f"{a}.outline"), F.size(f"{b}.outline"))
    before = ((length - OUTLINE_WORDS) / FINER).cast("int")  # words of all coarser ones
    finest = [F.slice(f"{side}.outline", before + 1, length - before) for side in (a, b)]
    differing = F.aggregate(F.zip_with(*finest, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return _allows(a, b, differing, percent)


def _worth_reading(pairs: DataFrame, sizes: DataFrame, repeated: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b), a written table, that outlines don't rule out."""
    sets = _sets(sizes, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), repeated)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.struct("size", "outline").alias("first")), "a", "left")
            .join(sets.select(F.col("id").alias("b"), F.struct("size", "outline").alias("second")), "b", "left"))
    return both.where(_may_be_similar_in_detail("first", "second", percent)).select("a", "b")


def _apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose signature stands in several components, with the component of each."""
    placed = shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = placed.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return placed.join(spread.select("signature"), "signature")


def _open_pairs(apart: DataFrame, sets: DataFrame, level: Column, number: int, last: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that share a signature, where ``a`` leads in round ``number`` and ``b`` not before.

    Pairs whose outlines show that they can't be similar are left out.
    """
    rows = apart.withColumn("level", level).where(F.col("level") >= number)
    if number < last:  # few lead, and only their signatures matter
        rows = rows.join(rows.where(F.col("level") == number).select("signature"), "signature", "left_semi")
    rows = rows.join(sets, "id", "left")
    new = F.col("a.id") < F.col("b.id")
    if number < last:
        a, b, new = rows.where(F.col("level") == number).alias("a"), rows.alias("b"), new | (F.col("b.level") > number)
    else:  # all that are left lead, so both sides are the same rows, shuffled once
        a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("a.excess") + F.col("b.excess") <= 0) & new
                   & _may_be_similar("a", "b", percent))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def _compare(df: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar.  Each ``a`` meets its partners in groups of bounded size."""
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).cast("int").alias("groups"))
    members = pairs.join(groups, "a").select(F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("part"))
    leaders = groups.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    # Where the pairs are few, Spark broadcasts their ids, and only their texts are shuffled.
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    texts = df.join(named, "id", "left_semi").join(members.union(leaders), "id").select("id", "a", "part", "text")

    def similar(table: pa.Table) -> pa.Table:
        leader, ids = table.column("a")[0].as_py(), table.column("id").to_pylist()
        texts = table.column("text")
        own = [shingle_set(t) for t in {t.as_py() for i, t in zip(ids, texts) if i == leader}]  # several, if rows repeat the id
        found = []
        for i, t in zip(ids, texts):
            if i != leader:
                other = shingle_set(t.as_py())
                if any(is_similar(one, other, percent) for one in own):
                    found.append(i)
        return pa.table({"a": pa.array([leader] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})

    return texts.groupBy("a", "part").applyInArrow(similar, "a bigint, b bigint")


def similar_documents(df: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``df``.

    Documents are linked when their sets of five-word shingles share ``percent`` of their union;
    ``component_id`` is the smallest id that links lead to, the document's own included.  Texts without words, null ones too, have no
    shingles and no links.  Ids must be integers.  Rows without an id keep a null ``component_id``.  Of rows that repeat an id, all
    links count, and each row has its own ``n_shingles``.  Intermediate tables go below ``folder``.
    """
    spark = df.sparkSession

    def kept(name: str, made: DataFrame) -> DataFrame:
        made.write.parquet(f"{folder}/{name}")
        return spark.read.schema(made.schema).parquet(f"{folder}/{name}")

    rows = df.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    measured = kept("measured", measure(df, text, doc_id))
    sizes = measured.where("place is null").select("id", "n_shingles", "a", "b", "outline")
    counted = measured.where("place is not null").select("place", "seen").groupBy("place").applyInArrow(_added_up, "place bigint, seen binary")
    seen = np.zeros(1 << COUNTED_BITS, np.int64)
    for place, counts in counted.collect():  # as many rows for any number of documents
        seen[place:place + COUNTED_TOGETHER] = np.frombuffer(counts, np.int64)

    # Of equal sets one is signed for all, unless its id has other rows too.
    named = sizes.where("id is not null")
    first = named.where("n_shingles > 0").groupBy("a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = kept("copies", named.join(first, ["a", "b"]).select("id", "first").where("id <> first"))
    repeated = kept("repeated", named.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id"))
    unlike = rows.join(copies.join(repeated, "id", "left_anti"), "id", "left_anti")
    shared = kept("shared", _with_partners(kept("signed", _shared(unlike, seen, percent))))
    remove_own(spark, f"{folder}/signed")  # nothing reads it again

    same = copies.select(F.col("first").alias("a"), F.col("id").alias("b"))
    leaders = shared.where("excess <= 0").groupBy("signature").agg(F.min("id").alias("leader"))
    pairs = (shared.join(leaders, "signature").select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
             .where("a <> b").distinct())
    pairs = kept("met", pairs.join(same, ["a", "b"], "left_anti"))
    pairs = kept("pairs", _worth_reading(pairs, sizes, repeated, percent))
    links = kept("links", _compare(rows, pairs, percent).union(same))
    found = kept("found", connected_components(links, f"{folder}/components"))

    # In each round more documents lead, and those that a link has connected by then are not compared any more.  Components only grow, so
    # a signature that stands in one of them is settled for good.
    apart = kept("apart", _apart(shared, found))
    sets = kept("sets", _sets(sizes, apart.select("id"), repeated).withColumn("outline", F.slice("outline", 1, OUTLINE_WORDS)))
    largest = apart.groupBy("signature").count().agg(F.max("count")).head()[0] or 1
    last = math.ceil(math.log(largest, MORE_LEADERS))
    chance = (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) + 1) / (1 << 30)
    level = F.greatest(F.lit(0), last + F.ceil(F.log(float(MORE_LEADERS), chance)))
    for number in range(last + 1):
        across = _open_pairs(apart, sets, level, number, last, percent)
        either = pairs.union(pairs.select("b", "a"))
        met = kept(f"met-{number}", across.join(either, ["a", "b"], "left_anti"))
        rest = kept(f"pairs-{number}", _worth_reading(met, sizes, repeated, percent))
        more = kept(f"links-{number}", _compare(rows, rest, percent))
        if more.head(1):
            stars = found.select(F.col("component").alias("a"), F.col("id").alias("b"))
            found = kept(f"found-{number}", connected_components(stars.union(more), f"{folder}/components-{number}"))
            if number < last:
                apart = kept(f"apart-{number}", _apart(apart.drop("component"), found))
    return sizes.join(found, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
