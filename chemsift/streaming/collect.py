"""Collection as a stream: poll responses are applied to the store as they arrive.

Each micro-batch runs :func:`chemsift.plans.collection.apply_collection` against
the newest store snapshot older than the batch and writes snapshot
``batch_id + 1`` of the calculations, properties and queue.  A replayed batch
reads the same older snapshot and overwrites the same folders, so it is never
applied twice.  Micro-batches must arrive in seq order (the log is appended in
arrival order), which makes the final store equal to one collection run over
the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemsift import schemas
from chemsift.operators import ingest as I
from chemsift.plans.collection import apply_collection
from chemsift.session import job_dir
from chemsift.sources.store import Store
from chemsift.sources.tables import stream_path
from chemsift.streaming.monitors import file_stream


def start_collect_stream(spark: SparkSession, folder: str, store: Store, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """Start the stream (trigger: all available data, then stop) and return the query handle."""
    stream = file_stream(spark, schemas.RESPONSES, folder, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_collection(store, I.parse_responses(batch), batch_id + 1, out_dir)

    return (stream.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def collect_results_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the collection stream over the data folder's poll log; returns the final calculations store.

    Called again with the same ``folder``, it goes on where it stopped.
    """
    out = job_dir(spark, "collect_results_stream", folder)
    store = Store(spark, f"{out}/store", base=data_dir)
    q = start_collect_stream(spark, stream_path(data_dir, "responses"), store, out, f"{out}/checkpoint")
    q.awaitTermination()
    return store.read("calculations")
