"""Loading result documents into the calculation store.

A *document frame* has one row per candidate document with an ordering key
``seq`` (arrival order of a response, or ``(modified_at, path)`` of a result
file), the polled ``job_id`` when known, a ``kind`` (``valid``, ``invalid`` or
``failure`` for a transport failure or an unparseable body, which still counts
as an ``ERROR`` result of the polled job) and the parsed ``doc`` struct of
:func:`chemsift.functions.documents.document`.

Upserts are set-based: a whole batch of documents is applied with one
aggregation (first and last document per id, ``min_by``/``max_by``) and one
join against the stored table, never a lookup per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.functions import documents as D
from chemsift.functions.status import is_terminal
from chemsift.schemas import CALCULATION_COLUMNS

UNPARSEABLE = "unparseable response body"

_META = ["smiles", "inchi", "formula", "calculation_type", "submission_time"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Poll responses with their classification (status, terminal, error) and parsed document."""
    transport = F.col("transport_error").isNotNull()
    df = responses.withColumn("doc", D.parsed(F.col("body"), ~transport))
    failure = transport | ~F.col("doc.parseable")
    error = (F.when(transport, F.col("transport_error"))
             .when(failure, F.lit(UNPARSEABLE))
             .otherwise(F.col("doc.error")))
    return (df.withColumn("status", F.when(failure, F.lit("ERROR")).otherwise(F.col("doc.status")))
            .withColumn("terminal", is_terminal(F.col("status")))
            .withColumn("error", error)
            .withColumn("kind", F.when(failure, F.lit("failure"))
                        .when(F.col("doc.valid"), F.lit("valid"))
                        .otherwise(F.lit("invalid"))))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Status, terminal flag and error text of every poll response."""
    return parse_responses(responses).select("seq", "job_id", "status", "terminal", "error")


def response_documents(parsed: DataFrame) -> DataFrame:
    """Document frame of the terminal responses."""
    return parsed.filter(F.col("terminal")).select("seq", "job_id", "status", "kind", "doc")


def file_documents(result_files: DataFrame) -> DataFrame:
    """Document frame of archived result files, ordered by ``(modified_at, path)``; invalid files keep their ``content``."""
    df = result_files.select("path", "modified_at", "content", D.parsed(F.col("content")).alias("doc"))
    return df.select(F.struct("modified_at", "path").alias("seq"), "path", F.lit(None).cast("string").alias("job_id"), "doc",
                     F.when(~F.col("doc.valid"), F.col("content")).alias("content"), F.col("doc.raw_status").alias("status"),
                     F.when(F.col("doc.valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("kind"))


def read_results(result_files: DataFrame) -> DataFrame:
    """One row per result file: validity and the typed fields, all NULL when invalid."""
    return typed_results(file_documents(result_files))


def typed_results(d: DataFrame) -> DataFrame:
    """:func:`read_results` of a document frame that is read already."""
    valid = F.col("doc.valid")

    def pick(name):
        return F.when(valid, F.col(f"doc.{name}"))

    return d.select("path", valid.alias("valid"), pick("job_id").alias("job_id"), pick("raw_status").alias("status"),
                    pick("error").alias("error"), pick("smiles").alias("smiles"), pick("inchi").alias("inchi"),
                    pick("formula").alias("formula"), pick("calculation_type").alias("calculation_type"),
                    pick("submission_time").alias("submission_time"), pick("completion_time").alias("completion_time"))


def result_file_rejects(docs: DataFrame) -> DataFrame:
    """Invalid files of a document frame with the first failed check and their raw content, for quarantine."""
    return (docs.filter(F.col("kind") == "invalid")
            .select("path", F.col("seq.modified_at").alias("modified_at"), F.col("doc.reason").alias("reason"), "content"))


def document_rejects(parsed: DataFrame) -> DataFrame:
    """Responses with a body that cannot be loaded, with the first failed check."""
    return (parsed.filter(F.col("body").isNotNull() & ~F.col("doc.valid"))
            .select("seq", "job_id", F.col("doc.reason").alias("reason"), "body"))


def flatten_calculations(docs: DataFrame) -> DataFrame:
    """One calculations row per valid document or failure; invalid documents give none."""
    # A failure has no strict parse, so its document fields are NULL already
    # and its classified status is ERROR; only the id falls back to the polled one.
    return (docs.filter(F.col("kind").isin("valid", "failure"))
            .select("seq", F.coalesce(F.col("doc.job_id"), F.col("job_id")).alias("id"),
                    F.col("doc.smiles").alias("smiles"), F.col("doc.inchi").alias("inchi"),
                    F.col("doc.formula").alias("formula"), F.col("doc.calculation_type").alias("calculation_type"),
                    "status", F.col("doc.submission_time").alias("submission_time"),
                    F.col("doc.completion_time").alias("completion_time")))


def explode_properties(docs: DataFrame, strict: bool = False) -> DataFrame:
    """One property row per usable entry of each valid document.

    ``strict`` keeps only objects with a ``value`` key; otherwise bare numbers
    and booleans count too.  Values are rounded to 32-bit float.
    """
    entries = (docs.filter(F.col("doc.valid"))
               .select("seq", F.col("doc.job_id").alias("calculation_id"),
                       F.explode(F.col("doc.properties")).alias("property_name", "_e")))
    ev = D.entry_value(F.col("_e"), strict)
    return (entries.withColumn("_x", ev).filter(F.col("_x.keep"))
            .select("seq", "calculation_id", "property_name",
                    F.col("_x.value").cast("float").alias("property_value"), F.col("_x.units").alias("units")))


def upsert_calculations(calcs: DataFrame, flat: DataFrame) -> DataFrame:
    """Apply documents to the store: new ids inserted in full, known ids get the last status and time.

    Per id the first document (by ``seq``) gives the metadata and the last one
    the status and completion time, which overwrite those of every stored row of
    that id even when NULL.  One aggregation and one full outer join.
    """
    per_id = (flat.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_doc_id")).agg(
        F.min_by(F.struct(*_META), F.col("seq")).alias("_first"),
        F.max_by(F.struct("status", "completion_time"), F.col("seq")).alias("_last"))
        .withColumn("_present", F.lit(True)))
    stored = calcs.select(*[F.col(c).alias(f"_s_{c}") for c in CALCULATION_COLUMNS], F.lit(True).alias("_stored"))
    j = stored.join(per_id, F.col("_s_id") == F.col("_doc_id"), "full_outer")
    hit = F.coalesce(F.col("_present"), F.lit(False))
    is_new = F.col("_stored").isNull()
    out = []
    for c in CALCULATION_COLUMNS:
        if c == "id":
            out.append(F.coalesce(F.col("_s_id"), F.col("_doc_id")).alias("id"))
        elif c in ("status", "completion_time"):
            out.append(F.when(hit, F.col("_last")[c]).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.when(is_new, F.col("_first")[c]).otherwise(F.col(f"_s_{c}")).alias(c))
    return j.select(*out)


def replace_properties(props: DataFrame, flat: DataFrame, exploded: DataFrame) -> DataFrame:
    """Every incoming job's properties become those of its last document; other rows stay.

    Rows with a NULL ``calculation_id`` never match an incoming id and are kept.
    """
    last = (flat.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_doc_id"))
            .agg(F.max("seq").alias("_last_seq")))
    kept = props.join(last, F.col("calculation_id") == F.col("_doc_id"), "left_anti")
    new = exploded.join(last, (F.col("calculation_id") == F.col("_doc_id")) & (F.col("seq") == F.col("_last_seq")),
                        "left_semi")
    return (kept.select("calculation_id", "property_name", F.col("property_value").cast("double").alias("property_value"),
                        "units")
            .unionByName(new.select("calculation_id", "property_name",
                                    F.col("property_value").cast("double").alias("property_value"), "units")))


def append_results(calcs: DataFrame, flat_valid: DataFrame, exploded_strict: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-only load: (calculations rows added, property rows added).

    The first document of an id not yet stored is inserted with its strict
    properties; later documents of that id and documents of stored ids are refused.
    """
    first = (flat_valid.groupBy("id").agg(F.min_by(F.struct(*flat_valid.columns), F.col("seq")).alias("d"))
             .select("d.*"))
    known = calcs.filter(F.col("id").isNotNull()).select("id").distinct()
    inserted = first.join(known, "id", "left_anti")
    added_props = exploded_strict.join(inserted.select("seq"), "seq", "left_semi")
    return inserted, added_props
