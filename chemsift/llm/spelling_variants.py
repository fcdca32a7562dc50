"""Groups the spelling variants of words: each word is traced to a much more frequent one that differs in a single character.

Words one edit apart are found by asymmetric chunks.  The shorter of two words is cut into two halves, its chunks; one edit changes only one of
them.  The longer word contributes the grams that can equal such a chunk, which is then found at the same place or shifted by one.  Words
that share a chunk are joined and verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A word is a run of these characters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 1_000_000


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for all words of all texts, with A-Z lower-cased and other letters as they are.  Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            made = pa.record_batch({"word": pa.array(counted.keys(), pa.string()), "n": pa.array(counted.values(), pa.int64())})
            counted.clear()
            return made

        for batch in batches:
            for t in batch["text"]:
                # On bytes, lower() knows ASCII alone.
                counted.update(LETTERS.findall((t.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(counted) > MOST_COUNTED:
                    yield rows()
        yield rows()

    return df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of distinct words of ``words`` (word, n) that differ by one edit, in both directions.

    An edit inserts, deletes or replaces one code point.  Words need at least two code points.
    """
    length = F.char_length("word")
    half = F.floor(length / 2).cast("int")
    chunks = words.select(F.col("word").alias("short"), F.col("n").alias("short_n"), length.alias("size"), F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.substring("word", F.lit(1), half).alias("chunk")),
        F.struct(F.lit(1).alias("part"), F.substring("word", half + 1, length).alias("chunk")))).alias("c")).select("short", "short_n", "size", "c.*")

    def grams(size):
        """Where a chunk of a word of ``size`` can stand: at the start, or at the end and so shifted by the difference of the lengths."""
        first = F.floor(size / 2).cast("int")
        return [F.struct(size.alias("size"), F.lit(0).alias("part"), F.substring("word", F.lit(1), first).alias("chunk")),
                F.struct(size.alias("size"), F.lit(1).alias("part"), F.substring("word", length - size + first + 1, length).alias("chunk"))]

    long = (words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), F.explode(F.array(*grams(length), *grams(length - 1))).alias("g"))
            .select("long", "long_n", "g.*"))
    start = F.floor(F.col("size") / 2).cast("int")
    pairs = (chunks.join(long, ["size", "part", "chunk"])
             .where((F.col("size") < F.char_length("long")) | (F.col("short") < F.col("long")))
             .where((F.levenshtein("short", "long", 1) == 1)
                    # Both halves are whole where a character was put between them; one row is enough then.
                    & ((F.col("part") == 0) | (F.substring("short", F.lit(1), start) != F.substring("long", F.lit(1), start)))))
    return pairs.select(F.explode(F.array(
        F.struct(F.col("short").alias("word"), F.col("short_n").alias("n"), F.col("long").alias("near"), F.col("long_n").alias("near_n")),
        F.struct(F.col("long").alias("word"), F.col("long_n").alias("n"), F.col("short").alias("near"), F.col("short_n").alias("near_n")))).alias("p")
    ).select("p.*")


def spelling_variants(df: DataFrame, folder: str, text: str = "text", shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``shortest`` code points that occurs ``least`` times or more.

    ``form`` is the most frequent of the ``n_near`` words that are one edit away (of equal ones the first in code-point order), if it occurs
    at least ``times`` as often as the word; else it is null.  ``root`` is the last word that forms lead to, the word itself if it has none.
    A table without words gives no rows.  Intermediate tables go below ``folder``.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often")
    spark = df.sparkSession

    def written(name: str, made: DataFrame) -> DataFrame:
        made.write.parquet(f"{folder}/{name}")
        return spark.read.schema(made.schema).parquet(f"{folder}/{name}")

    words = written("words", word_counts(df, text).where((F.char_length("word") >= shortest) & (F.col("n") >= least)))
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best["near"].alias("near"), (-best["fewer"]).alias("near_n"))
    is_form = F.col("near_n") >= times * F.col("n")
    found = written("forms", words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))

    # Counts grow with every step, so no chain of forms is longer than this, and each round doubles the steps taken.
    steps = math.log(max(1, (words.agg(F.max("n")).head()[0] or 1) / least), times)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1)) if steps else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
