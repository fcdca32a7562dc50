"""Removes lines that many documents share, such as menus, licences and disclaimers.

An index holds, for every line seen, in how many documents it occurs.  It consists of sorted runs: each
batch of documents is merge-joined against the runs, lines already known as frequent are left out, and
the rest becomes a run of its own.  When a level has collected ``fanout`` runs, they are merged into one run
of the next level, so a table of N batches leaves only about log N runs to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.columns import BLANKS, ascii_lower, bound, unused

HASH = ("a", "b")
RUN_SCHEMA = "a bigint, b bigint, n bigint"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without blanks at its ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _hashed(key: Column) -> Column:
    """128 bits of two differently seeded hashes, so that even trillions of lines don't collide."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


class LineIndex:
    """Document counts of lines, kept as levelled sorted runs below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int, fanout: int = 4):
        self.spark, self.folder, self.min_documents, self.fanout = spark, folder, min_documents, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*runs)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self.written}"
        counts.sortWithinPartitions(*HASH).write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._read(merged).groupBy(*HASH).agg(F.sum("n").alias("n")), level + 1)

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Adds a batch: one row (a, b) for each line of each document, without repeats inside a document."""
        counts = keys.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n"))
        settled = self._read(self._runs()).where(F.col("n") >= self.min_documents)
        self._write(counts.join(settled.hint("merge"), list(HASH), "left_anti"), 0)

    def frequent(self) -> DataFrame:
        """The lines (a, b) found in at least ``min_documents`` documents of all batches together."""
        total = self._read(self._runs()).groupBy(*HASH).agg(F.sum("n").alias("n"))
        return total.where(F.col("n") >= self.min_documents).select(*HASH)


def drop_shared_lines(df: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id", min_documents: int = 10,
                      min_length: int = 1, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Cuts all lines from ``text`` whose key has ``min_length`` code points and ``min_documents`` documents.

    The other lines stay as they are, joined by line feeds.  Adds ``n_lines`` (before dropping) and ``n_dropped``.
    A null text counts as one empty line and comes back empty.  Each row is a document of its own,
    repeated rows and null ids too.  Input columns with the name of a result are replaced.  Intermediate
    tables go below ``folder``.
    """
    spark = df.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    batch, keys, dropped, id_ = unused(df, "_batch"), unused(df, "_keys"), unused(df, "_dropped"), unused(df, "_id")

    split = F.split(content, "\n")
    long_enough = F.filter(F.transform(split, line_key), lambda key: F.char_length(key) >= min_length)
    hashes = F.array_distinct(F.transform(long_enough, _hashed))
    hashed = (df.select(F.col(doc_id).alias(id_), hashes.alias(keys))
              .withColumn(batch, F.pmod(F.xxhash64(id_, keys), F.lit(batches)).cast("int")))
    hashed.write.partitionBy(batch).parquet(f"{folder}/lines")
    lines = spark.read.schema(hashed.schema).parquet(f"{folder}/lines")

    index = LineIndex(spark, f"{folder}/index", min_documents, fanout)
    for number in range(batches):
        index.add(lines.where(F.col(batch) == number).select(F.inline(keys)))
    index.frequent().write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/frequent")

    # Only hashes travel to the join; a row that shares its id with another may get both rows' lines, all of them frequent.
    hits = (lines.select(id_, F.inline(keys)).join(frequent, list(HASH))
            .groupBy(id_).agg(F.collect_set(F.struct(*HASH)).alias(dropped)))
    joined = df.join(hits, F.col(f"`{doc_id}`").eqNullSafe(hits[id_]), "left").drop(id_)
    kept = F.when(F.col(dropped).isNull(), split).otherwise(F.filter(split, lambda line: ~bound(
        line_key(line), lambda key: (F.char_length(key) >= min_length) & F.array_contains(F.col(dropped), _hashed(key)))))
    rest = joined.withColumn(keys, kept)
    n_lines = F.size(split).cast("long")
    return (rest.withColumns({"n_lines": n_lines, "n_dropped": n_lines - F.size(keys),
                              text: F.array_join(keys, "\n")}).drop(keys, dropped))

