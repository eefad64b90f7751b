"""Removal of lines that many documents share, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line without outer white space and with A-Z lower-cased."""
    bare = F.trim(line, F.lit(_WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _hashed(lines: DataFrame, min_chars: int) -> DataFrame:
    """128 bits of each long enough key in place of the line."""
    keyed = lines.withColumn("line", _key(F.col("line"))).where(F.char_length("line") >= min_chars)
    return keyed.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), F.col("line"))}).drop("line")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` with its text rid of shared lines, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without outer white space, A-Z lower-cased. Keys of at least ``min_chars``
    characters found in at least ``min_documents`` different ``doc_id`` lose all their lines, except in the
    largest ``doc_id`` that holds them. The other lines stay as they are, joined by newlines.

    A missing or empty text is one empty line and comes back empty. Rows without ``doc_id`` lose shared
    lines but never count as holders. Rows that repeat a ``doc_id`` count as one document; each keeps its
    own text. Other columns pass through, whatever their names, but for ``n_lines`` and ``n_dropped``,
    which are replaced.

    Texts are shuffled once. What decides is 16 bytes per line, counted before it is shuffled, so a line
    that a third of all documents hold is no more work than any other.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    same_row = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")]
    shared = (
        _hashed(docs.select(F.col("doc_id").alias("id"), F.explode(_lines(F.col("text"))).alias("line")), min_chars)
        .groupBy("h1", "h2")
        .agg(F.countDistinct("id").alias("holders"), F.max("id").alias("keeper"))
        .where(F.col("holders") >= min_documents)
        .drop("holders")
    )
    placed = docs.select(*same_row, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    dropped = (
        _hashed(placed, min_chars)
        .join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )
    whole = docs.select(F.struct(*rest).alias("row"), *same_row, _lines(F.col("text")).alias("lines")).alias("w")
    joined = whole.join(
        dropped.alias("d"),
        F.col("w.id").eqNullSafe(F.col("d.id")) & (F.col("w.text_hash") == F.col("d.text_hash")),
        "left",
    ).select("row", "lines", "dropped")
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(positions, lambda position: F.get(F.col("lines"), position))
    )
    columns = {name: F.col("row")[name].alias(name) for name in rest} | {"text": F.array_join(kept, "\n").alias("text")}
    return joined.select(
        *[columns[c] for c in docs.columns if c in columns],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
