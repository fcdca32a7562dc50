"""Runnable jobs.  Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<table>.parquet``, and returns a DataFrame.  Jobs that write
(snapshots, archives, quarantine, exports) write under a fresh folder of the
shared work folder (``spark.checkpoint.dir``) and return what they wrote.
"""
