"""Job tracking reports as runnable jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemsift.operators import ingest as I
from chemsift.operators import jobs as J
from chemsift.sources.tables import Tables


def poll_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.poll_attempts(t.pending_queue, I.parse_responses(t.responses))


def poll_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.poll_until_drained(t.pending_queue, I.parse_responses(t.responses))


def latest_response_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.latest_response_per_job(I.parse_responses(Tables(spark, data_dir).responses))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.status_history(I.parse_responses(Tables(spark, data_dir).responses))


def stale_pending_jobs(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.stale_pending_jobs(t.pending_queue, I.parse_responses(t.responses), t.calculations, hours)


def queue_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.queue_orphans(t.pending_queue, t.responses, t.calculations)


def transport_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.transport_error_rates(Tables(spark, data_dir).responses)
