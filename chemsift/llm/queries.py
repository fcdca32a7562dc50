"""The corpus operators applied to the tables of a data folder; texts and ids are returned as digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.exact_dedup import compare_bytes, mark_copies, remember
from chemsift.llm.html_text import extract_text
from chemsift.llm.jaccard_join import similar_documents
from chemsift.llm.language_id import fit_languages, identify_language
from chemsift.llm.line_dedup import drop_shared_lines
from chemsift.llm.minhash_forest import near_duplicates
from chemsift.llm.packing import pack
from chemsift.llm.phrase_mining import mine_phrases
from chemsift.llm.pivot_search import nearest_vectors
from chemsift.llm.secret_scan import BASE_RULES, scan_secrets
from chemsift.llm.sentencepiece_codec import encode_pieces
from chemsift.llm.token_pieces import token_pieces
from chemsift.llm.url_filter import judge_urls
from chemsift.session import run_dir
from chemsift.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch or keep, by host rules and the terms in their URLs."""
    return judge_urls(_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = encode_pieces(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many others have them, and a digest of the rest."""
    rest = drop_shared_lines(_table(spark, data_dir, "documents"), run_dir(spark, "line_dedup"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    documents = _table(spark, data_dir, "documents")
    # A pattern lets the stream read a table that is a single file as well as one that is a folder.
    stream = (spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", 1000)
              .parquet(table_path(data_dir, "documents").replace(".parquet", ".[p]arquet")))
    state = remember(stream, run_dir(spark, "exact_dedup"))
    compare_bytes(documents, state)
    return mark_copies(documents, state).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file(WORD_TOKENIZER))
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(narrow, run_dir(spark, "packing")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by similar sets of five-word shingles."""
    found = similar_documents(_table(spark, data_dir, "documents"), run_dir(spark, "jaccard_join"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = fit_languages(documents.where(~held_out))
    return identify_language(documents, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    scanned = scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"].isin([rule.kind for rule in BASE_RULES]))
    return scanned.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                          F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best in each language."""
    return mine_phrases(_table(spark, data_dir, "documents"), run_dir(spark, "phrase_mining"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by very similar sets of word pairs, and which document of each stays."""
    found = near_duplicates(_table(spark, data_dir, "documents"), run_dir(spark, "minhash_forest"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
