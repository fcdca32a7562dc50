"""Job tracking: the pending queue against the poll log.

``parsed`` is the output of :func:`chemsift.operators.ingest.parse_responses`
(one row per poll response with ``status`` and ``terminal``).  Arrival order is
``seq``; a job finishes at its first terminal response.  Every per-job summary
is a single aggregation with ``min_by``/``max_by`` (partial, map-side), so a job
polled very often does not end up as one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.functions.times import truncated
from chemsift.functions.status import is_failure, is_success
from chemsift.operators.ordering import dense_index
from chemsift.operators.prepare import counted_acks, split_prepared


def job_polls(parsed: DataFrame) -> DataFrame:
    """Per polled job: first terminal response, last response, counts and poll times."""
    term_seq = F.when(F.col("terminal"), F.col("seq"))
    return parsed.groupBy("job_id").agg(
        F.min(term_seq).alias("finish_seq"),
        F.min_by(F.col("status"), term_seq).alias("finish_status"),
        F.min_by(F.col("polled_at"), term_seq).alias("finish_polled_at"),
        F.max_by(F.col("status"), F.col("seq")).alias("last_status"),
        F.count(F.lit(1)).alias("responses"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by(F.col("polled_at"), F.col("seq")).alias("first_polled_at"),
        F.min("polled_at").alias("min_polled_at"),
    )


def _queued_jobs(queue: DataFrame) -> DataFrame:
    return queue.select("job_id").distinct()


def reconcile_pending(queue: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each queue row with finished, finish_seq and status (finishing or latest response)."""
    # Polls are added up first, so that a job polled very often meets the queue as one row.
    j = queue.join(job_polls(parsed), "job_id", "left")
    finished = F.col("finish_seq").isNotNull()
    return j.select("pos", "job_id", finished.alias("finished"), "finish_seq",
                    F.when(finished, F.col("finish_status")).otherwise(F.col("last_status")).alias("status")
                    ).orderBy("pos")


def write_pending_rows(reconciled: DataFrame) -> DataFrame:
    """The still-pending queue rows, renumbered densely from 0 in their original order."""
    pending = reconciled.filter(~F.col("finished")).select("pos", "job_id")
    return dense_index(pending, "pos", name="_new").select(F.col("_new").alias("pos"), "job_id").orderBy("pos")


def finishing_responses(queue: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per finished queued job, its finishing response (first terminal one) in full."""
    term_seq = F.when(F.col("terminal"), F.col("seq"))
    cols = [c for c in parsed.columns if c != "job_id"]
    return (parsed.join(_queued_jobs(queue), "job_id", "left_semi")
            .filter(F.col("terminal"))
            .groupBy("job_id").agg(F.min_by(F.struct(*cols), term_seq).alias("r"))
            .select("job_id", "r.*"))


def archive_rows(finishing: DataFrame) -> DataFrame:
    """Archive rows of finished jobs: the raw finishing document and the transport's or the document's own error."""
    own = F.when(F.col("transport_error").isNotNull() | F.col("doc.parseable"), F.col("error"))
    return finishing.select("job_id", "seq", "status", F.col("body").alias("document"), own.alias("error"))


def poll_attempts(queue: DataFrame, parsed: DataFrame) -> DataFrame:
    """Polls each queued job needed until it finished (all its polls while pending)."""
    queued = _queued_jobs(queue)
    mine = parsed.join(queued, "job_id", "left_semi")
    polls = job_polls(mine)
    upto = (mine.select("job_id", "seq").join(polls.select("job_id", "finish_seq"), "job_id")
            .filter(F.col("finish_seq").isNull() | (F.col("seq") <= F.col("finish_seq")))
            .groupBy("job_id").agg(F.count(F.lit(1)).alias("polls")))
    return (queued.join(polls, "job_id", "left").join(upto, "job_id", "left")
            .select("job_id", F.col("finish_seq").isNotNull().alias("finished"),
                    F.coalesce(F.col("polls"), F.lit(0)).cast("long").alias("polls"),
                    "first_polled_at", "finish_polled_at")
            .orderBy("job_id"))


def poll_until_drained(queue: DataFrame, parsed: DataFrame) -> DataFrame:
    """The round in which each queued job finishes when every round polls each pending job once.

    Round r gives a pending job its r-th response, so the finishing round is the
    position of the first terminal response, and the number of rounds run is the
    largest of those positions and of the response counts of unfinished jobs.
    """
    attempts = poll_attempts(queue, parsed)
    polls = job_polls(parsed)
    per = attempts.join(polls.select("job_id", "finish_status", "last_status"), "job_id", "left")
    per = per.select("job_id",
                     F.when(F.col("finished"), F.col("polls")).cast("int").alias("finished_round"),
                     F.when(F.col("finished"), F.col("finish_status")).otherwise(F.col("last_status")).alias("status"),
                     F.col("polls").cast("int").alias("_last_round"))
    rounds = per.agg(F.coalesce(F.max("_last_round"), F.lit(0)).cast("int").alias("rounds"))
    return per.crossJoin(F.broadcast(rounds)).select("job_id", "finished_round", "status", "rounds").orderBy("job_id")


def latest_response_per_job(parsed: DataFrame) -> DataFrame:
    """The response of each job with the latest poll time (ties: greater seq); late arrivals lose."""
    key = F.struct("polled_at", "seq")
    return (parsed.groupBy("job_id").agg(F.max_by(F.struct("seq", "polled_at", "status", "terminal"), key).alias("r"))
            .select("job_id", "r.seq", "r.polled_at", "r.status", "r.terminal").orderBy("job_id"))


def _collapse(arr):
    """Drop entries whose status equals the previous entry's (NULL equals NULL)."""
    return F.filter(arr, lambda x, i: (i == 0) | ~x["status"].eqNullSafe(F.get(arr, i - 1)["status"]))


def status_history(parsed: DataFrame, block: int = 4096) -> DataFrame:
    """Statuses each polled job went through in seq order, consecutive repeats collapsed.

    Two aggregation levels: runs are collapsed inside fixed seq blocks first, then
    the per-block runs of a job are joined in block order and collapsed again, so
    no single task has to sort all responses of a heavily polled job.
    """
    blk = F.floor(F.col("seq") / F.lit(block))
    level1 = (parsed.select("job_id", "seq", "status", blk.alias("_blk"))
              .groupBy("job_id", "_blk")
              .agg(F.array_sort(F.collect_list(F.struct("seq", "status"))).alias("_runs"),
                   F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_first"), F.max("seq").alias("_last"))
              .withColumn("_runs", _collapse(F.col("_runs"))))
    level2 = (level1.groupBy("job_id")
              .agg(F.array_sort(F.collect_list(F.struct("_blk", "_runs"))).alias("_blocks"),
                   F.sum("_n").alias("polls"), F.min("_first").alias("first_seq"), F.max("_last").alias("last_seq")))
    flat = F.flatten(F.transform(F.col("_blocks"), lambda b: b["_runs"]))
    return (level2.withColumn("_all", flat)
            .select("job_id", F.transform(_collapse(F.col("_all")), lambda x: x["status"]).alias("statuses"),
                    "polls", "first_seq", "last_seq")
            .orderBy("job_id"))


def stale_pending_jobs(queue: DataFrame, parsed: DataFrame, calcs: DataFrame, hours: float = 24.0) -> DataFrame:
    """Still-pending queued jobs whose submission (else first poll) is over ``hours`` before the latest poll."""
    now = parsed.agg(F.max("polled_at").alias("_now"))
    rec = reconcile_pending(queue, parsed).filter(~F.col("finished")).select("job_id", "status").distinct()
    polls = job_polls(parsed.join(_queued_jobs(queue), "job_id", "left_semi")).select(
        "job_id", "responses", "min_polled_at")
    subs = (calcs.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("job_id"))
            .agg(F.min("submission_time").alias("_sub")))
    j = (rec.join(polls, "job_id", "left").join(subs, "job_id", "left")
         .withColumn("since", F.coalesce(F.col("_sub"), F.col("min_polled_at")))
         .filter(F.col("since").isNotNull())
         .crossJoin(F.broadcast(now)))
    age = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("_now")).cast("double") / F.lit(3_600_000_000.0)
    return (j.withColumn("age_hours", age).filter(F.col("age_hours") > F.lit(float(hours)))
            .select("job_id", "since", "age_hours", F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("polls"),
                    F.col("status").alias("last_status"))
            .orderBy("job_id"))


def queue_orphans(queue: DataFrame, responses: DataFrame, calcs: DataFrame) -> DataFrame:
    """Queued ids known neither to the store nor to the poll log."""
    per = queue.groupBy("job_id").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("copies"))
    stored = calcs.filter(F.col("id").isNotNull()).select(F.col("id").alias("job_id")).distinct()
    polled = responses.select("job_id").distinct()
    return per.join(stored, "job_id", "left_anti").join(polled, "job_id", "left_anti").orderBy("job_id")


QUEUE_ORPHANS_SQL = """
SELECT job_id, min(pos) AS first_pos, count(*) AS copies FROM pending_queue
WHERE job_id NOT IN (SELECT id FROM calculations WHERE id IS NOT NULL)
  AND job_id NOT IN (SELECT job_id FROM responses)
GROUP BY job_id
"""


def transport_error_rates(responses: DataFrame) -> DataFrame:
    """Polls and transport failures per hour of polling."""
    hour = truncated(F.col("polled_at"), 3600)
    return (responses.groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("polls"), F.count_if(F.col("transport_error").isNotNull()).alias("failures"))
            .withColumn("share", F.col("failures").cast("double") / F.col("polls"))
            .orderBy("hour"))


TRANSPORT_ERROR_RATES_SQL = """
SELECT date_trunc('hour', polled_at) AS hour, count(*) AS polls, count(transport_error) AS failures,
       count(transport_error) / count(*) AS share
FROM responses GROUP BY 1
"""


def status_counts(parsed: DataFrame) -> DataFrame:
    """Responses per classified status with the terminal flag."""
    return (parsed.groupBy("status").agg(F.count(F.lit(1)).alias("responses"))
            .withColumn("terminal", F.coalesce(F.col("status").isin("COMPLETED", "FAILED", "ERROR"), F.lit(False)))
            .orderBy(F.col("status").asc_nulls_last()))


def hourly_completions(parsed: DataFrame) -> DataFrame:
    """Terminal responses per hour of poll time, split into completed and failed."""
    t = parsed.filter(F.col("terminal"))
    return (t.groupBy(truncated(F.col("polled_at"), 3600).alias("window_start"))
            .agg(F.count_if(is_success(F.col("status"))).alias("completed"),
                 F.count_if(is_failure(F.col("status"))).alias("failed"))
            .orderBy("window_start"))


def in_batches(parsed: DataFrame, batches: int) -> DataFrame:
    """The responses with the number of their ``batch`` from 1: as many equal parts of the log in seq order."""
    total = parsed.agg(F.count(F.lit(1)).alias("_total"))
    return (dense_index(parsed, "seq", name="_index").crossJoin(F.broadcast(total))
            .withColumn("batch", F.floor(F.col("_index") * batches / F.col("_total")).cast("int") + 1).drop("_index", "_total"))


def molecule_outcomes(mols: DataFrame, structures: DataFrame, acks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each listed molecule with its job and outcome: REJECTED without a structure, REFUSED without a job, the status of the
    job's first terminal response, or PENDING; ``error`` is that response's own."""
    accepted = split_prepared(mols, structures).select("seq", "accepted")
    own = F.when(F.col("transport_error").isNotNull() | F.col("doc.parseable"), F.col("error"))
    # Finished before they are joined: a job polled very often gives one row.
    finished = (parsed.filter("terminal").select("job_id", "seq", "status", own.alias("error"))
                .groupBy("job_id").agg(F.min_by(F.struct("status", "error"), "seq").alias("end")))
    job = F.when(F.col("accepted"), F.col("job_id"))
    return (mols.join(accepted, "seq").join(counted_acks(acks).select("seq", "job_id"), "seq", "left").withColumn("job_id", job)
            .join(finished, "job_id", "left")
            .select("seq", "source_file", "smiles", "job_id",
                    F.when(~F.col("accepted"), "REJECTED").when(F.col("job_id").isNull(), "REFUSED")
                    .otherwise(F.coalesce("end.status", F.lit("PENDING"))).alias("outcome"), F.col("end.error").alias("error")))
