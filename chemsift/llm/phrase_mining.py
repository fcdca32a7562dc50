"""Mines the phrases of a corpus whose words belong together, by counting in a weighted de Bruijn graph.

A text is cut into pieces at punctuation and line breaks.  The graph's nodes are pairs of adjacent words, and an edge leads to the pair that
starts one word later.  Only these edges, three words each, are gathered from the texts.  All shorter counts follow from the flow: a pair
occurs as often as its edges leave it, plus the times it ends a piece, and a word as often as the pairs that it starts.

Unary paths are compacted: a node whose whole flow takes a single edge is kept as that edge alone, as both have the same count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.shingles import mixed
from chemsift.operators.topk import top_k_per_group

#: Characters that end a piece.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words of a task whose edges are counted together.
STRETCH = 1_500_000
#: Bytes of text whose edges are brought together in one group.
GROUPED = 8_000_000

_TO_BREAK = bytes.maketrans(BREAKS, b"\n" * len(BREAKS))


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _counted(texts: dict[str, list[np.ndarray]], codes: _Codes, groups: int) -> Iterator[pa.RecordBatch]:
    """The counted edges of some texts, given as codes of their words; code 0 ends a piece.  One row for each group of nodes."""
    words = pa.array(list(codes), pa.binary()).cast(pa.string())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes))
    bits = np.uint64((len(codes) - 1).bit_length() or 1)
    last = np.uint64((1 << int(bits)) - 1)
    for lang, parts in texts.items():
        coded = np.concatenate([*parts, np.zeros(2, np.uint64)])
        first, second, third = coded[:-2], coded[1:-1], coded[2:]
        third = np.where(second == 0, np.uint64(0), third)
        nodes, node = np.unique((first << bits | second)[first > 0], return_inverse=True)
        edges, n = np.unique(node.astype(np.uint64) << bits | third[first > 0], return_counts=True)
        group = (mixed(hashes[nodes >> bits] + mixed(hashes[nodes & last])) % np.uint64(groups)).astype(np.int32)[edges >> bits]
        order = np.argsort(group, kind="stable")
        edges, n, group = edges[order], n[order], group[order]
        node = nodes[edges >> bits]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
        for start, end in zip(starts, [*starts[1:], len(group)]):
            part = slice(start, end)
            one, two, three = (words.take(pa.array(code[part].astype(np.int64))) for code in (node >> bits, node & last, edges & last))
            table = pa.record_batch({"one": one, "two": two, "three": three, "n": pa.array(n[part])})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write(table)
            yield pa.record_batch({"lang": [lang], "part": pa.array(group[start:start + 1]), "edges": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def phrase_edges(df: DataFrame, text: str, lang: str, groups: int) -> DataFrame:
    """(lang, part, edges): the counted edges of the graph, packed by stretches of text; all edges of a node have the same ``part``.

    An edge has the words ``one``, ``two`` and ``three``.  Where a piece ends, the words after it are empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, texts, size = _Codes({b"": 0}), defaultdict(list), 0
        for batch in batches:
            for spoken, content in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if not content:
                    continue
                # On bytes, lower() and split() know ASCII alone.
                pieces = [piece.split() for piece in content.translate(_TO_BREAK).lower().split(b"\n")]
                words = [word for piece in pieces if piece for word in (*piece, b"")]
                texts[spoken].append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
                size += len(words)
                if size > STRETCH:
                    yield from _counted(texts, codes, groups)
                    codes, texts, size = _Codes({b"": 0}), defaultdict(list), 0
        yield from _counted(texts, codes, groups)

    rows = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "lang string, part int, edges binary")


def phrase_flows(edges: DataFrame, least: int) -> DataFrame:
    """(lang, one, two, three, n): what flows through the graph, counted over all texts.

    There is a row for each edge and for each node (``three`` is empty) with a flow of ``least`` or more, and one for each word (``two`` is empty,
    too) with the flow of all nodes that it starts.  An unary path, a node whose whole flow takes a single edge, has a row for the edge only.
    """

    def flow(packed: pa.Table) -> pa.Table:
        table = pa.concat_tables(pa.ipc.open_stream(part.as_py()).read_all() for part in packed["edges"])
        table = table.group_by(["one", "two", "three"]).aggregate([("n", "sum")]).rename_columns(["one", "two", "three", "n"])
        nodes = table.group_by(["one", "two"]).aggregate([("n", "sum"), ("n", "max")]).rename_columns(["one", "two", "n", "most"])
        words = nodes.group_by(["one"]).aggregate([("n", "sum")]).rename_columns(["one", "n"])
        frequent = table.filter((pc.field("n") >= least) & (pc.field("three") != ""))
        # Where a piece ends after the node, the greatest part of the flow may be no edge.
        ended = table.filter(pc.field("three") == "").select(["one", "two"]).append_column("ends", pa.repeat(True, pc.sum(pc.equal(table["three"], "")).as_py() or 0))
        nodes = nodes.filter((pc.field("n") >= least) & (pc.field("two") != "")).join(ended, ["one", "two"])
        nodes = nodes.filter((pc.field("n") > pc.field("most")) | pc.field("ends").is_valid())
        made = [frequent, nodes.select(["one", "two", "n"]), words]
        made = pa.concat_tables(made, promote_options="default").select(["one", "two", "three", "n"])
        return made.add_column(0, "lang", pa.repeat(packed["lang"][0], len(made)))

    return (edges.groupBy("lang", "part").applyInArrow(flow, "lang string, one string, two string, three string, n bigint")
            .groupBy("lang", "one", "two", "three").agg(F.sum("n").alias("n")))


def mine_phrases(df: DataFrame, folder: str, text: str = "text", lang: str = "lang", least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, at least ``least`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and the language has
    ``n`` words.  ``score`` is ``1000000 * a * a / (l * r)``, rounded down, for the cut where it is lowest.  Phrases that have a longer one around
    them in ``covered`` percent of their occurrences are left out.  A-Z is lower-cased.  Null texts are empty, and texts without a language
    count as ``und``.  Intermediate tables go below ``folder``.
    """
    spark = df.sparkSession
    groups = (df.agg(F.sum(F.octet_length(text))).head()[0] or 0) // GROUPED + 1
    flows = phrase_flows(phrase_edges(df, text, lang, groups), least)
    flows.write.parquet(f"{folder}/flows")
    flows = spark.read.schema(flows.schema).parquet(f"{folder}/flows")

    words = flows.where("two is null").select("lang", F.col("one").alias("word"), "n")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    ones = words.where(F.col("n") >= least)
    node = F.concat_ws(" ", "one", "two")
    edges = flows.where("three is not null").select("lang", F.col("one").alias("word"), node.alias("node"), F.col("three").alias("next"), "n")
    branching = flows.where("two is not null and three is null").select("lang", node.alias("node"), "n")
    # An unary path's only edge has the count of its node.
    unary = edges.select("lang", "node", "n").join(branching, ["lang", "node"], "left_anti")
    twos = branching.union(unary)
    threes = edges.join(twos.withColumnRenamed("n", "node_n"), ["lang", "node"])

    def count_of(part: str, number: str, table: DataFrame, key: str) -> DataFrame:
        return table.select("lang", F.col(key).alias(part), F.col("n").alias(number))

    second = F.substring_index("node", " ", -1)
    pair = (twos.withColumn("first", F.substring_index("node", " ", 1)).withColumn("last", second)
            .join(count_of("first", "l", ones, "word"), ["lang", "first"]).join(count_of("last", "r", ones, "word"), ["lang", "last"])
            .select("lang", F.col("node").alias("phrase"), F.col("n").alias("a"), F.array(F.struct("l", "r")).alias("cuts")))
    triple = (threes.withColumn("rest", F.concat_ws(" ", second, "next")).withColumnRenamed("next", "last")
              .join(count_of("word", "word_n", ones, "word"), ["lang", "word"]).join(count_of("rest", "rest_n", twos, "node"), ["lang", "rest"])
              .join(count_of("last", "last_n", ones, "word"), ["lang", "last"]))
    # What a longer phrase says of the two pairs in it.
    around = (triple.select("lang", F.explode(F.array(F.struct(F.col("node").alias("phrase"), "n"), F.struct(F.col("rest").alias("phrase"), "n"))).alias("p"))
              .groupBy("lang", "p.phrase").agg(F.max("p.n").alias("longer")))
    pair = pair.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer")
    triple = triple.select("lang", F.concat_ws(" ", "node", "last").alias("phrase"), F.col("n").alias("a"), F.array(
        F.struct(F.col("word_n").alias("l"), F.col("rest_n").alias("r")), F.struct(F.col("node_n").alias("l"), F.col("last_n").alias("r"))).alias("cuts"))

    wide = "decimal(15,0)"
    scored = (pair.union(triple).select("lang", "phrase", "a", F.posexplode("cuts").alias("k", "cut"))
              .withColumn("score", F.expr(f"(1000000BD * cast(a as {wide}) * cast(a as {wide})) div (cast(cut.l as {wide}) * cast(cut.r as {wide}))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "cut")).alias("best"))
              .select("lang", "phrase", "a", "best.cut.l", "best.cut.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (top_k_per_group(scored, ["lang"], order, most, ["phrase"]).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
