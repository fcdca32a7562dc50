"""Checks of the store against the poll log and the archive of result files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.operators import ingest as I


def recover_failed_polls(queue: DataFrame, parsed: DataFrame) -> DataFrame:
    """Queued jobs that finished by a failed poll, and what the poll log says of them without failed polls.

    A poll fails when the transport does or its body can't be parsed, which says nothing about the job.  ``outcome`` is ``RECOVERED`` where a
    later response finishes the job, else ``POLL_AGAIN``.  All polls are added up per job before they meet the queue.
    """
    failed = F.col("kind") == "failure"
    finishing, answering, answered = (F.when(which, F.col("seq")) for which in (F.col("terminal"), F.col("terminal") & ~failed, ~failed))
    polls = parsed.groupBy("job_id").agg(
        F.min(finishing).alias("failed_seq"), F.min_by(failed, finishing).alias("failed"), F.min(answering).alias("answer_seq"),
        F.min_by("status", answering).alias("final"), F.max_by("status", answered).alias("latest"))
    recovered = F.col("answer_seq").isNotNull()
    return (polls.where("failed").join(queue.select("job_id"), "job_id", "left_semi")
            .select("job_id", "failed_seq", F.when(recovered, "RECOVERED").otherwise("POLL_AGAIN").alias("outcome"), "answer_seq",
                    F.when(recovered, F.col("final")).otherwise(F.col("latest")).alias("status")))


def audit_store(docs: DataFrame, calcs: DataFrame, props: DataFrame) -> DataFrame:
    """Jobs whose newest valid document the store lacks or holds differently.

    ``docs`` is a document frame of result files.  Properties are compared by name, 32-bit value and units, each as often as it occurs.
    """
    newest = (docs.where("kind = 'valid'").groupBy(F.col("doc.job_id").alias("job_id"))
              .agg(F.max_by(F.struct("seq", "path", "status", "doc"), "seq").alias("newest")).select("job_id", "newest.*"))
    wanted = newest.select("job_id", "path", "status", F.col("doc.completion_time").alias("completion_time"))

    stored = calcs.select(F.col("id").alias("job_id"), F.col("status").alias("_status"), F.col("completion_time").alias("_time"),
                          F.lit(True).alias("_stored")).distinct()
    same = F.col("status").eqNullSafe(F.col("_status")) & F.col("completion_time").eqNullSafe(F.col("_time"))
    found = (wanted.join(stored, "job_id", "left").groupBy("job_id", "path")
             .agg(F.bool_or(F.col("_stored").isNull()).alias("missing"), F.bool_or(F.col("_stored").isNotNull() & ~same).alias("outdated")))

    def entries(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col("calculation_id").alias("job_id"), "property_name", F.col("property_value").cast("float").alias("value"), "units",
                         F.lit(sign).alias("n"))

    # Entries that both sides have equally often add up to nothing.
    unequal = (entries(I.explode_properties(newest), 1).union(entries(props, -1)).groupBy("job_id", "property_name", "value", "units")
               .agg(F.sum("n").alias("n")).where("n <> 0").select("job_id", F.lit(True).alias("differ")).distinct())
    return (found.join(unequal, "job_id", "left").withColumn("properties_differ", F.coalesce("differ", F.lit(False))).drop("differ")
            .where("missing or outdated or properties_differ"))
