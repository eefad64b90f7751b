"""Text operators applied to a folder of tables (``<tables_dir>/<name>.parquet``), with production parameters.

Each function takes (spark, tables_dir), reads whole tables and whole texts, and returns one row per
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstweek.llm import decontamination, fingerprints, jaccard_groups, language_id, licenses, line_dedup, quality
from firstweek.llm import repeated_text as repeated_text_removal
from firstweek.llm import sentencepiece_codec, simhash, toxicity
from firstweek.llm.common import learning_rows, read_table


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because others share them, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where(learning_rows(0, 5)))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (~learning_rows(0, 5)).alias("held_out"), "lang_pred", "score", "languages")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of passages of benchmark items, and which items."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as token ids, and whether decoding them gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_texts(docs)
    decoded = sentencepiece_codec.decode_ids(F.col("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", decoded.eqNullSafe(F.col("text")).alias("exact"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels; the others are held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scorer = toxicity.fit_toxicity(docs, labels.where(learning_rows(2, 4)))
    scored = toxicity.score_toxicity(docs, scorer)
    return scored.select("doc_id", (~learning_rows(2, 4)).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to a half replaced version and to the next document."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from rules of thumb over all documents."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document, and where the phrases stand."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because a string of 100 bytes around them also starts earlier."""
    return repeated_text_removal.removal_digests(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of five-word shingles and its group of documents that share most of them."""
    return jaccard_groups.similar_documents(read_table(spark, tables_dir, "documents"))
