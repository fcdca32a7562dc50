"""Streams over several micro-batches, with a stop and restart, equal the batch results."""
import math
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from chemsift.operators import ingest as I
from chemsift.operators import jobs as J
from chemsift.sources.tables import stream_path
from chemsift.streaming import monitors


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def chunks(sf_dir):
    """The poll log cut into four seq-ordered files, written one after another."""
    table = pq.read_table(f"{sf_dir}/responses.parquet").sort_by("seq")
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="chemsift-stream-src-")
    parts = []
    for k in range(4):
        parts.append(table.slice(k * n // 4, (k + 1) * n // 4 - k * n // 4))
    return folder, parts


def _add(folder, part, k):
    pq.write_table(part, os.path.join(folder, f"part-{k}.parquet"))
    time.sleep(0.05)


def test_status_counts_stream(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="chemsift-counts-")
    monitors.start_status_counts(spark, stream_path(sf_dir, "responses"), f"{work}/counts", f"{work}/ckpt").awaitTermination()
    monitors.start_status_counts(spark, stream_path(sf_dir, "responses"), f"{work}/counts", f"{work}/ckpt").awaitTermination()
    got = _rows(monitors.read_status_counts(spark, f"{work}/counts"))
    want = _rows(J.status_counts(I.parse_responses(spark.read.parquet(f"{sf_dir}/responses.parquet"))))
    assert got == want


def test_hourly_completions_stream(spark, sf_dir, chunks):
    folder, parts = chunks
    work = tempfile.mkdtemp(prefix="chemsift-hourly-")
    if not os.listdir(folder):
        for k, part in enumerate(parts):
            _add(folder, part, k)
    monitors.start_hourly_completions(spark, folder, f"{work}/h", f"{work}/ckpt",
                                      max_files_per_trigger=1).awaitTermination()
    got = _rows(monitors.read_hourly_completions(spark, f"{work}/h"))
    src = spark.read.parquet(folder)
    want = _rows(J.hourly_completions(I.parse_responses(src)))
    assert got == want
