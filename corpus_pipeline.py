"""Turns raw documents into token ids for training: five stages, each written as Parquet before the next.

Every stage takes (spark, docs, tables_dir) and works on all rows of ``docs``; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstweek.llm import common, decontamination, language_id, line_dedup, sentencepiece_codec, simhash


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Identifies the language of every text, which becomes its ``lang``, and drops documents without a letter.

    Languages are learned from the documents that have a ``lang``. If none has both a text and a ``lang``, no
    language is known, and every text with a letter stays as it is.
    """
    model = language_id.learn_languages(docs.where(F.col("lang") != language_id.UNKNOWN))
    kept = docs.where(language_id.has_letter(F.col("text")))
    if not model.languages:
        return kept
    return kept.withColumn("lang", language_id.language_of(F.col("text"), model)["lang_pred"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that at least three documents share out of all but one of them; ``n_chars``, if any, follows."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = line_dedup.drop_shared_lines(docs.select("doc_id", "text", F.struct(*rest).alias("rest")))
    columns = {c: F.col("rest")[c].alias(c) for c in rest} | {c: F.col(c) for c in ("doc_id", "text")}
    if "n_chars" in rest:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return kept.select(*[columns[c] for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark items."""
    return decontamination.drop_contaminated(docs, common.read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every text: ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``token_ids``."""
    encoded = sentencepiece_codec.encode_texts(docs)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared scratch folder and read back."""
    docs = common.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.staged(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
