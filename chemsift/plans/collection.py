"""Collection jobs: reconcile the queue with poll responses and load results into the store."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.operators import analytics as A
from chemsift.operators import audit
from chemsift.operators import ingest as I
from chemsift.operators import jobs as J
from chemsift.operators.ordering import dense_index
from chemsift.schemas import CALCULATION_COLUMNS, PROPERTY_COLUMNS
from chemsift.session import run_dir
from chemsift.sources.outputs import materialize, write_archive
from chemsift.sources.queue import read_pending as _read_pending
from chemsift.sources.queue import write_pending as _write_pending
from chemsift.sources.files import read_result_folder, small_files
from chemsift.sources.store import Store, init_store, open_store
from chemsift.sources.tables import Tables, table_path

@dataclass
class CollectionOutput:
    calculations: DataFrame
    calc_properties: DataFrame
    pending_queue: DataFrame
    archive: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def apply_collection(store: Store, parsed: DataFrame, version: int, out_dir: str) -> CollectionOutput:
    """One collection run against the store state older than ``version``; writes snapshot ``version``.

    Finished queue jobs contribute only their finishing response; invalid
    bodies are quarantined and change nothing, yet the job leaves the queue.
    Re-running the same version rewrites the same folders, so a replay cannot
    apply a batch twice.
    """
    queue = store.read("pending_queue", below=version)
    calcs = store.read("calculations", below=version)
    props = store.read("calc_properties", below=version)
    # The only pass over the poll log: one finishing response per finished queued job.
    finishing = materialize(J.finishing_responses(queue, parsed), f"{out_dir}/finishing/v{version:09d}")
    docs = I.response_documents(finishing)
    flat = I.flatten_calculations(docs)
    exploded = I.explode_properties(docs)
    new_calcs = I.upsert_calculations(calcs, flat)
    new_props = I.replace_properties(props, flat, exploded)
    still_pending = queue.join(finishing.select("job_id"), "job_id", "left_anti")
    new_queue = dense_index(still_pending, "pos", name="_new").select(F.col("_new").alias("pos"), "job_id")
    archive = write_archive(J.archive_rows(finishing), f"{out_dir}/archive/v{version:09d}")
    rejects = I.document_rejects(finishing.filter(F.col("kind") == "invalid"))
    quarantine = materialize(rejects, f"{out_dir}/quarantine/v{version:09d}")
    out_calcs = store.write("calculations", new_calcs, version)
    out_props = store.write("calc_properties", new_props, version)
    out_queue = store.write("pending_queue", new_queue, version)
    summary = A.store_summary(out_calcs, out_props)
    return CollectionOutput(out_calcs, out_props, out_queue, archive, quarantine, summary)


def collect_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One collection run over the data folder's store, queue and poll log; returns the new store."""
    t = Tables(spark, data_dir)
    out_dir = run_dir(spark, "collect_results")
    store = Store(spark, f"{out_dir}/store", base=data_dir)
    out = apply_collection(store, I.parse_responses(t.responses), 1, out_dir)
    s = out.summary.first()
    print(f"store summary: {s.asDict() if s else {}}", file=sys.stderr)
    return out.calculations


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.classify_responses(Tables(spark, data_dir).responses)


def reconcile_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return J.reconcile_pending(t.pending_queue, I.parse_responses(t.responses))


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_pending(spark, table_path(data_dir, "pending_queue")).orderBy("pos")


def write_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The still-pending queue, written as a new queue snapshot and read back."""
    t = Tables(spark, data_dir)
    rows = J.write_pending_rows(J.reconcile_pending(t.pending_queue, I.parse_responses(t.responses)))
    return _write_pending(rows, f"{run_dir(spark, 'write_pending')}/pending_queue").orderBy("pos")


def archive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing documents of finished queued jobs, written partitioned by status."""
    t = Tables(spark, data_dir)
    rows = J.archive_rows(J.finishing_responses(t.pending_queue, I.parse_responses(t.responses)))
    return write_archive(rows, f"{run_dir(spark, 'archive_results')}/archive")


def _terminal_docs(t: Tables) -> DataFrame:
    return I.response_documents(I.parse_responses(t.responses))


def flatten_calculations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal documents as calculations rows; rejected documents go to quarantine."""
    t = Tables(spark, data_dir)
    parsed = I.parse_responses(t.responses)
    out = run_dir(spark, "flatten_calculations")
    materialize(I.document_rejects(parsed.filter(F.col("terminal") & (F.col("kind") == "invalid"))),
                f"{out}/quarantine")
    return I.flatten_calculations(I.response_documents(parsed))


def explode_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.explode_properties(_terminal_docs(Tables(spark, data_dir)))


def explode_properties_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.explode_properties(_terminal_docs(Tables(spark, data_dir)), strict=True)


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable response bodies with their reason, written with the raw body to a quarantine table."""
    rejects = I.document_rejects(I.parse_responses(Tables(spark, data_dir).responses))
    q = materialize(rejects, f"{run_dir(spark, 'document_rejects')}/quarantine")
    return q.select("seq", "job_id", "reason")


def upsert_calculations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculations table after applying every terminal document, written as a new snapshot."""
    t = Tables(spark, data_dir)
    new = I.upsert_calculations(t.calculations, I.flatten_calculations(_terminal_docs(t)))
    return Store(spark, f"{run_dir(spark, 'upsert_calculations')}/store").write("calculations", new, 1)


def replace_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The properties table after replacing each incoming job's properties, written as a new snapshot."""
    t = Tables(spark, data_dir)
    docs = _terminal_docs(t)
    new = I.replace_properties(t.calc_properties, I.flatten_calculations(docs), I.explode_properties(docs))
    path = f"{run_dir(spark, 'replace_properties')}/calc_properties"
    return materialize(new, path)


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the valid terminal documents; returns the calculations rows added."""
    t = Tables(spark, data_dir)
    docs = _terminal_docs(t).filter(F.col("kind") == "valid")
    inserted, added_props = I.append_results(t.calculations, I.flatten_calculations(docs),
                                             I.explode_properties(docs, strict=True))
    store = Store(spark, f"{run_dir(spark, 'append_results')}/store", base=data_dir)
    inserted = materialize(inserted, f"{store.snapshots}/_inserted")
    store.write("calculations", t.calculations.unionByName(inserted.select(*CALCULATION_COLUMNS)), 1)
    store.write("calc_properties", t.calc_properties.unionByName(
        added_props.select(*PROPERTY_COLUMNS)), 1)
    return inserted.select(*CALCULATION_COLUMNS)


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed result documents of the archived files; invalid files are quarantined with their reason."""
    out = run_dir(spark, "read_results")
    docs = materialize(I.file_documents(Tables(spark, data_dir).result_files), f"{out}/documents")
    materialize(I.result_file_rejects(docs), f"{out}/quarantine")
    return I.typed_results(docs)


def file_result_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived files that cannot be loaded, written with the reason and their content to a quarantine table."""
    rejects = I.result_file_rejects(I.file_documents(Tables(spark, data_dir).result_files))
    return materialize(rejects, f"{run_dir(spark, 'file_result_rejects')}/quarantine")


def collect_results_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finishing responses of queued jobs that one collection run can't load, written with reason and body to a quarantine table."""
    t = Tables(spark, data_dir)
    finishing = J.finishing_responses(t.pending_queue, I.parse_responses(t.responses))
    rejects = I.document_rejects(finishing.filter(F.col("kind") == "invalid"))
    return materialize(rejects, f"{run_dir(spark, 'collect_results_rejects')}/quarantine")


def _file_load(docs: DataFrame):
    valid = docs.filter(F.col("kind") == "valid")
    return valid, I.flatten_calculations(valid)


def load_documents(store: Store, docs: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """Upserts the valid documents of a document frame; returns the new calculations and properties, written as ``version``."""
    valid, flat = _file_load(docs)
    calcs, props = store.read("calculations", below=version), store.read("calc_properties", below=version)
    return (store.write("calculations", I.upsert_calculations(calcs, flat), version),
            store.write("calc_properties", I.replace_properties(props, flat, I.explode_properties(valid)), version))


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds both store tables from a folder of result files, subfolders included, in the order of their paths.

    Returns the calculations with the number of each one's properties.  Files that cannot be loaded go to a quarantine table.
    """
    out = run_dir(spark, "rebuild_store")
    with small_files(spark):
        docs = materialize(I.file_documents(read_result_folder(spark, folder)), f"{out}/documents")
    materialize(I.result_file_rejects(docs), f"{out}/quarantine")
    init_store(spark, f"{out}/store")
    calcs, props = load_documents(open_store(spark, f"{out}/store"), docs, 1)
    counts = props.groupBy(F.col("calculation_id").alias("id")).agg(F.count(F.lit(1)).alias("properties"))
    return calcs.join(counts, "id", "left").select(*CALCULATION_COLUMNS, F.coalesce("properties", F.lit(0)).cast("bigint").alias("properties"))


def load_result_files_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid archived result files (newest per job wins); returns the new properties table."""
    out = run_dir(spark, "load_result_files_upsert")
    # Every file is parsed once; rejects, calculations and properties come from the written documents.
    docs = materialize(I.file_documents(Tables(spark, data_dir).result_files), f"{out}/documents")
    materialize(I.result_file_rejects(docs), f"{out}/rejects")
    _, props = load_documents(Store(spark, f"{out}/store", base=data_dir), docs, 1)
    return props.select("calculation_id", "property_name", F.col("property_value").cast("double"), "units")


def load_result_files_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the valid archived files: the outcome of each document."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "load_result_files_insert_only")
    docs, flat = _file_load(materialize(I.file_documents(t.result_files), f"{out}/documents"))
    strict = I.explode_properties(docs, strict=True)
    inserted, added = I.append_results(t.calculations, flat, strict)
    store = Store(spark, f"{out}/store", base=data_dir)
    inserted = materialize(inserted, f"{store.snapshots}/_inserted")
    store.write("calculations", t.calculations.unionByName(inserted.select(*CALCULATION_COLUMNS)), 1)
    store.write("calc_properties", t.calc_properties.unionByName(added.select(*PROPERTY_COLUMNS)), 1)
    counts = added.groupBy("seq").agg(F.count(F.lit(1)).alias("_n"))
    ins = inserted.select("seq", F.lit(True).alias("_ins"))
    return (flat.select("seq", F.col("id").alias("job_id"), F.col("seq.path").alias("path"))
            .join(ins, "seq", "left").join(counts, "seq", "left")
            .select("job_id", "path",
                    F.when(F.col("_ins"), F.lit("inserted")).otherwise(F.lit("refused")).alias("outcome"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("properties_added"))
            .orderBy("path"))


def recover_failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that a collection run gave up because a poll failed; the store and queue are written as if no poll had failed."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "recover_failed_polls")
    parsed = I.parse_responses(t.responses)
    apply_collection(Store(spark, f"{out}/store", base=data_dir), parsed.where("kind <> 'failure'"), 1, out)
    return audit.recover_failed_polls(t.pending_queue, parsed)


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished results in the archived files that the store lacks or holds differently."""
    t = Tables(spark, data_dir)
    docs = materialize(I.file_documents(t.result_files), f"{run_dir(spark, 'audit_store')}/documents")
    return audit.audit_store(docs, t.calculations, t.calc_properties)
