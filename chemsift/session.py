"""Session helpers: the shared work folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only in
    local mode, where driver and executors share one disk, is a private folder
    created when the setting is absent.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="chemsift-")
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, folder: str | None) -> str:
    """``folder``, where a job that was stopped finds its progress again, or else a fresh one."""
    return folder.rstrip("/") if folder else run_dir(spark, job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared work folder."""
    return f"{work_root(spark)}/chemsift/{job}/{uuid.uuid4().hex}"
