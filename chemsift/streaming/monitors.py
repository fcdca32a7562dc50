"""Streaming monitors of the poll log and the result-file archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift import schemas
from chemsift.functions.status import is_failure, is_success
from chemsift.functions.times import from_micros, ntz_micros
from chemsift.operators import ingest as I
from chemsift.session import job_dir
from chemsift.sources.tables import stream_path

# Rows reach the log up to two days after their poll time; the watermark keeps
# a margin above that so that no late row is dropped while state stays bounded.
LATE_ROWS = "3 days"


def _run(query) -> None:
    query.awaitTermination()


def file_stream(spark: SparkSession, schema, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_status_counts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Running count of responses per classified status (a stateful aggregation).

    The state store under the checkpoint holds one counter per status; the sink
    rewrites ``batch_id=<n>`` with the complete counts, so replays are harmless.
    """
    source = file_stream(spark, schemas.RESPONSES, folder, max_files_per_trigger)
    parsed = I.parse_responses(source).select("status")
    counts = parsed.groupBy("status").agg(F.count(F.lit(1)).alias("responses"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of the last completed batch."""
    all_batches = spark.read.parquet(out)
    last = all_batches.agg(F.max("batch_id").alias("batch_id"))
    return (all_batches.join(last, "batch_id").select("status", "responses")
            .withColumn("terminal", F.coalesce(F.col("status").isin("COMPLETED", "FAILED", "ERROR"), F.lit(False)))
            .orderBy(F.col("status").asc_nulls_last()))


def stream_status_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Runs until all data is read; called again with the same ``folder``, it goes on where it stopped."""
    out = job_dir(spark, "stream_status_counts", folder)
    _run(start_status_counts(spark, stream_path(data_dir, "responses"), f"{out}/counts", f"{out}/checkpoint"))
    return read_status_counts(spark, f"{out}/counts")


def start_hourly_completions(spark: SparkSession, folder: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None):
    """Terminal responses per hour of poll time, with a watermark that bounds the window state.

    Update mode emits the new totals of every window a batch touched; the sink
    keeps them per batch id and the reader takes each window's latest totals.
    """
    source = file_stream(spark, schemas.RESPONSES, folder, max_files_per_trigger)
    parsed = (I.parse_responses(source).filter(F.col("terminal"))
              .withColumn("_event_time", F.timestamp_micros(ntz_micros(F.col("polled_at")))))
    counts = (parsed.withWatermark("_event_time", LATE_ROWS)
              .groupBy(F.window("_event_time", "1 hour"))
              .agg(F.count_if(is_success(F.col("status"))).alias("completed"),
                   F.count_if(is_failure(F.col("status"))).alias("failed")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select(from_micros(F.unix_micros("window.start")).alias("window_start"), "completed", "failed")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_completions(spark: SparkSession, out: str) -> DataFrame:
    emitted = spark.read.parquet(out)
    return (emitted.groupBy("window_start")
            .agg(F.max_by(F.struct("completed", "failed"), F.col("batch_id")).alias("r"))
            .select("window_start", "r.completed", "r.failed").orderBy("window_start"))


def stream_hourly_completions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Runs until all data is read; called again with the same ``folder``, it goes on where it stopped."""
    out = job_dir(spark, "stream_hourly_completions", folder)
    _run(start_hourly_completions(spark, stream_path(data_dir, "responses"), f"{out}/hourly", f"{out}/checkpoint"))
    return read_hourly_completions(spark, f"{out}/hourly")


def start_archive_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """Archive valid result files as they arrive; invalid ones go to quarantine.

    Each batch writes ``archive/batch_id=<n>/status=<s>``; the archive view keeps,
    per job, the file with the greatest (modified_at, path).
    """
    files = file_stream(spark, schemas.RESULT_FILES, folder, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        docs = I.file_documents(batch)
        valid = docs.filter(F.col("kind") == "valid").select(
            F.col("doc.job_id").alias("job_id"), "path", F.col("doc.raw_status").alias("status"),
            F.col("seq.modified_at").alias("modified_at"))
        valid.write.mode("overwrite").partitionBy("status").parquet(f"{out}/archive/batch_id={batch_id}")
        I.result_file_rejects(docs).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    return (files.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    a = spark.read.parquet(f"{out}/archive")
    return (a.groupBy("job_id")
            .agg(F.max_by(F.struct("path", "status", "modified_at"), F.struct("modified_at", "path")).alias("r"))
            .select("job_id", "r.path", "r.status", F.col("r.modified_at").cast("timestamp_ntz").alias("modified_at"))
            .orderBy("job_id"))


def stream_archive_results(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Runs until all data is read; called again with the same ``folder``, it goes on where it stopped."""
    out = job_dir(spark, "stream_archive_results", folder)
    _run(start_archive_stream(spark, stream_path(data_dir, "result_files"), out, f"{out}/checkpoint"))
    return read_archive(spark, out)
