"""Finds documents with the same content, however large the table, as a stream with keyed state.

The state is kept on disk by RocksDB and never expires.  Per content digest it retains the number of
documents, the id of the one that stays, and the file where its text can be read again.  The full bytes of all
texts whose digest occurs more than once are then compared, so a digest never decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keeps the state on disk, without reserving space there for every small part of it.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def content(text: Column) -> Column:
    """The text without any character of ``[\\x20\\x09-\\x0D]``; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def content_digest(text: Column) -> Column:
    return F.sha2(content(text), 256)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class DigestCollision(ValueError):
    """Different texts have the same digest."""


def _rank(text: str, doc_id: str) -> Column:
    """Smallest for the document that stays: most code points, then an id before none, then the smallest id."""
    return F.struct((-F.char_length(F.coalesce(F.col(text), F.lit("")))).alias("shorter"),
                    F.col(doc_id).isNull().alias("nameless"), F.col(doc_id).alias("id"))


def remember(stream: DataFrame, checkpoint: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Takes in all files that ``stream`` has now and returns what the state holds afterwards.

    Each batch also writes the digests whose state it changed, so the state is read without opening its files again.

    One row per digest: ``digest``, ``group_size``, ``keep_id`` and ``locator`` (the file with the text that stays).
    Of equal texts the one with most code points stays, then the smallest id; rows without an id come last.
    Called again with the same ``checkpoint``, after a failure or when files have been added, it reads only
    what is new.
    """
    spark = stream.sparkSession
    state = (stream.select(content_digest(F.col(text)).alias("digest"),
                           F.struct(_rank(text, doc_id).alias("rank"), F.col("_metadata.file_path").alias("locator")).alias("document"))
             .groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("document").alias("best")))
    changes = f"{checkpoint}/changes"

    def save(batch: DataFrame, number: int) -> None:
        batch.select("digest", F.struct("n", "best").alias("held")).write.mode("overwrite").parquet(f"{changes}/batch={number}")

    with _state_on_disk(spark):
        (state.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{checkpoint}/progress")
         .trigger(availableNow=True).start().awaitTermination())
    held = spark.read.parquet(changes).groupBy("digest").agg(F.max_by("held", "batch").alias("held")).select("digest", "held.*")
    return held.select("digest", F.col("n").alias("group_size"), F.col("best.rank.id").alias("keep_id"), F.col("best.locator").alias("locator"))


def compare_bytes(df: DataFrame, state: DataFrame, text: str = "text") -> None:
    """Stops with :class:`DigestCollision` if two texts of one digest differ anywhere."""
    short = F.xxhash64("digest").alias("short")
    repeated = state.where("group_size > 1").select(short)
    texts = df.select(content_digest(F.col(text)).alias("digest"), content(F.col(text)).alias("content"))
    seen = texts.withColumn("short", short).join(repeated, "short", "left_semi")
    # The least and the greatest text are the same only if all are; each task sends on no more than these two.
    differing = seen.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least != most")
    if found := differing.select("digest").head(1):
        raise DigestCollision(f"different texts have the digest {found[0].digest}")


def mark_copies(df: DataFrame, state: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Adds ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every document that ``state`` has taken in.

    Rows that repeat both id and text can't be told apart: if one of them stays, all are marked as kept.  Null and
    blank texts are equal to each other.  Input columns with the name of a result are replaced.
    """
    added = {"text_sha256", "keep_id", "group_size", "kept"}
    own = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in added], content_digest(F.col(text)).alias("text_sha256"))
    held = state.select(F.col("digest").alias("text_sha256"), "keep_id", "group_size")
    marked = own.join(held, "text_sha256")
    return marked.withColumn("kept", F.col(f"`{doc_id}`").eqNullSafe(F.col("keep_id")))
