"""Results that must not depend on table layout, time zone or restarts, and the handling of broken input."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chemsift import schemas
from chemsift.operators import analytics, jobs
from chemsift.operators import ingest as I
from chemsift.streaming import collect, monitors
from chemsift.plans import collection

T = dt.datetime(2026, 3, 8, 2, 30, 5, 250_000)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _responses(spark, rows):
    """Rows (job_id, body, transport_error), made up for the test."""
    return spark.createDataFrame([(i, job, T, body, error) for i, (job, body, error) in enumerate(rows)], schemas.RESPONSES)


@pytest.fixture(scope="module")
def folder_tables(spark, sf_dir, tmp_path_factory):
    """The tables that streams need, each as a folder of part files in seq order."""
    out = tmp_path_factory.mktemp("tables")
    for name in ("responses", "result_files", "pending_queue", "calculations", "calc_properties"):
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        (table.repartitionByRange(3, "seq") if name == "responses" else table.repartition(2)).write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("stream", [monitors.stream_status_counts, monitors.stream_hourly_completions, monitors.stream_archive_results,
                                    collect.collect_results_stream])
def test_streams_read_folders_like_files_and_resume(spark, sf_dir, folder_tables, stream, tmp_path):
    want = _rows(stream(spark, sf_dir))
    assert want and _rows(stream(spark, folder_tables, str(tmp_path / "job"))) == want
    assert _rows(stream(spark, folder_tables, str(tmp_path / "job"))) == want


def test_collection_stream_equals_batch(spark, sf_dir):
    streamed = collect.collect_results_stream(spark, sf_dir)
    assert _rows(streamed) == _rows(collection.collect_results(spark, sf_dir).select(*streamed.columns))


def test_hours_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    polls = _responses(spark, [("a", '{"job_id": "a", "status": "COMPLETED"}', None)])
    try:
        for other in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert jobs.transport_error_rates(polls).head().hour == dt.datetime(2026, 3, 8, 2)
            assert jobs.hourly_completions(I.parse_responses(polls)).head().window_start == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_archive_keeps_only_errors_that_were_received(spark):
    queue = spark.createDataFrame([(i, job) for i, job in enumerate("abcd")], schemas.PENDING_QUEUE)
    polls = _responses(spark, [("a", '{"job_id": "a", "sta', None), ("b", None, "timeout"), ("c", '{"job_id": "c", "status": "FAILED", "error": "diverged"}', None),
                               ("d", '{"job_id": "d", "status": "RUNNING"}', None)])
    rows = jobs.archive_rows(jobs.finishing_responses(queue, I.parse_responses(polls)))
    assert {r.job_id: r.error for r in rows.collect()} == {"a": None, "b": "timeout", "c": "diverged"}
    pending = {r.job_id: r.finished for r in jobs.reconcile_pending(queue, I.parse_responses(polls)).collect()}
    assert pending == {"a": True, "b": True, "c": True, "d": False}


def test_only_one_strict_json_object_is_loaded(spark):
    good = '{"job_id": "a", "status": "COMPLETED"}'
    bodies = [good, good + good, good + " x", good + "]", good + ',"x"', good.replace('"', "'"), good + " \n"]
    parsed = I.parse_responses(_responses(spark, [("a", b, None) for b in bodies])).orderBy("seq").collect()
    assert [r.doc.valid for r in parsed] == [True, False, False, False, False, False, True]
    assert parsed[5].status == "ERROR"


def test_distinct_molecules_by_one_sketch(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") < 50, "md").otherwise("dft").alias("calculation_type"), F.concat(F.lit("C"), (F.col("id") % 30_000)).alias("smiles"))
    got = {r.calculation_type: r.molecules for r in analytics.approx_distinct_molecules(rows).collect()}
    assert got["md"] == 50 and abs(got["dft"] - 30_000) < 1500
