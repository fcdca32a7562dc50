"""Prepares the ``documents`` table for training a language model.

Each stage takes what the one before has kept.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.columns import unused
from chemsift.llm.jaccard_join import similar_documents
from chemsift.llm.language_id import fit_languages, has_letter, identify_language
from chemsift.llm.line_dedup import drop_shared_lines
from chemsift.llm.packing import pack
from chemsift.llm.queries import WORD_TOKENIZER, tokenizer_file
from chemsift.llm.secret_scan import mask_secrets
from chemsift.llm.token_pieces import token_pieces
from chemsift.session import run_dir
from chemsift.sources.tables import table_path


def _with_columns_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again for the changed texts."""
    return changed.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                            for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: null texts and those without a letter, whether or not any document is labelled."""
    trees = fit_languages(docs)
    if not trees.languages:
        return docs.where(has_letter(F.col("text")))
    return identify_language(docs, trees).where("lang_pred <> 'und'").select(*docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that ten or more documents have."""
    return _with_columns_of(drop_shared_lines(docs, run_dir(spark, "line_dedup")), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id, one without an id only if no other has one.

    Rows are told apart by keys of their own, so repeated and missing ids change nothing.  Texts without words are no duplicates.
    """
    folder, key = run_dir(spark, "jaccard_join"), unused(docs, "_row")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")  # read again, the keys would differ
    rows = spark.read.parquet(f"{folder}/rows")
    found = similar_documents(rows, f"{folder}/join", doc_id=key)
    grouped = found.join(found.groupBy("component_id").count().where("count > 1"), "component_id")
    members = grouped.join(rows.select(F.col(key).alias("id"), "doc_id"), "id")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"].alias("first"))
    others = grouped.join(first, "component_id").where("id <> first").select(F.col("id").alias(key))
    return rows.join(others, key, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets; every document stays."""
    return _with_columns_of(mask_secrets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and places them in sequences of 2048 tokens; ``ids`` holds each piece's tokens."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER))
    return pack(pieces, run_dir(spark, "packing"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_shared_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("secret masking", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
