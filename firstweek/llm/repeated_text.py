"""Removal of long byte strings that already stand earlier in the corpus.

Two equal strings of ``length`` bytes have equal anchors: the place, within the string, of the ``GRAM``-byte
sequence with the smallest hash. Neighbouring strings mostly share their anchor, so one row stands for a run
of about ``length / 3`` of them. Only runs whose anchor's sequence occurs again are looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstweek.llm import common

LENGTH = 100
GRAM = 32
#: Runs with one anchor that are compared in one task. The strings of larger groups are dealt out one by one.
CROWD = 20_000
#: String starts looked at in one piece, so that memory doesn't grow with the text.
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the hash's base and of its inverse modulo 2^64."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def powers(base: int) -> np.ndarray:
        factors = np.full(_PIECE + 4_096, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return values, powers(_BASE), powers(pow(_BASE, -1, 2**64))


def _runs(piece: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start, number of strings and anchor's distance from the start, for each run."""
    values, power, inverse = _powers()
    n, gram = len(piece), min(GRAM, length)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[piece] * power[:n], out=sums[1:])
    grams = (sums[gram:] - sums[:-gram]) * inverse[: n - gram + 1]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    # The smallest hash of each string's sequences, the first one if equal; the low bits hold its place.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - gram + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[: size - width], least[width - size :])
    anchor = (least & _PLACE).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(start[1:], len(anchor))
    before = anchor[start] - start
    content = (sums[end - 1 + length] - sums[start]) * inverse[start] ^ before.astype(np.uint64)
    return grams[anchor[start]].view(np.int64), content.view(np.int64), start, end - start, before


def _list_runs(keys: list[str], length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "start", "n", "before"]
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(common.texts_as_bytes(batch.column("text"))):
                for first in range(0, len(text) - length + 1, _PIECE):
                    size = min(_PIECE + length - 1, len(text) - first)
                    one = list(_runs(np.frombuffer(text, np.uint8, size, first), length))
                    one[2] = one[2] + first
                    found.append(one)
                    rows.append(np.full(len(one[0]), row))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                columns = [pa.array(c) for c in columns[:2]] + [pa.array(c.astype(np.int32)) for c in columns[2:]]
                owners = batch.select(keys).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*owners.columns, *columns], [*keys, *names])

    return runs


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _strings(text: Column, runs: Column, length: int) -> Column:
    """The bytes that each run of a text spans."""

    @F.arrow_udf(returnType="array<binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in columns:
            rows = zip(common.texts_as_bytes(texts), common.values(lists))
            yield pa.array([[t[r["start"] : r["start"] + r["n"] - 1 + length] for r in own] for t, own in rows], pa.list_(pa.binary()))

    return cut(text, runs)


def _earlier_in_group(keys: list[str], length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and place, so every string seen before in the group starts earlier."""
        anchor, seen = None, set()
        for batch in batches:
            rows, spans = [], []
            columns = [common.values(batch.column(c)) for c in ("anchor", "start", "n", "before", "bytes")]
            for row, (own, start, n, before, content) in enumerate(zip(*columns)):
                if own != anchor:
                    anchor, seen = own, set()
                strings = [hash((i - before, content[i : i + length])) for i in range(n)]
                again = [i for i, s in enumerate(strings) if s in seen]
                seen.update(strings)
                for i in again:
                    if spans and rows[-1] == row and spans[-1]["end"] == start + i + length - 1:
                        spans[-1]["end"] += 1
                    else:
                        rows.append(row)
                        spans.append({"start": start + i, "end": start + i + length})
            owners = batch.select(keys).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*owners.columns, pa.array(spans, _SPANS.value_type)], [*keys, "span"])

    return compare


def _without(text: Column, spans: Column) -> Column:
    """The bytes of a text outside all spans, with the merged spans."""

    @F.arrow_udf(returnType="kept binary, removed array<struct<start:int,end:int>>")
    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in columns:
            rows = []
            for text, own in zip(common.texts_as_bytes(texts), common.values(lists)):
                merged: list[dict] = []
                for span in sorted(own or [], key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                ends = [0] + [s["end"] for s in merged]
                starts = [s["start"] for s in merged] + [len(text)]
                rows.append((b"".join(text[a:b] for a, b in zip(ends, starts)), merged))
            yield common.struct_rows(rows, [("kept", pa.binary()), ("removed", _SPANS)])

    return remove(text, spans)


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary) and ``removed`` (byte ranges) for every row of ``docs``.

    Removes every byte covered by a string of ``length`` bytes that also starts earlier: in a document with a
    smaller ``doc_id``, or earlier in the same one. Strings may overlap and never cross documents, and all
    are judged on the texts as they come in. Texts are taken as UTF-8, so ``kept`` may start or end within a
    character.

    A missing text is empty. Rows without ``doc_id`` come after all others. Rows that repeat a ``doc_id``
    follow one another by text.
    """
    docs = docs.select(
        F.col("doc_id").isNull().alias("missing"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    keys = ["id"]
    if not docs.groupBy("missing", "id").count().where("missing OR count > 1").isEmpty():
        keys = ["missing", "id", "copy"]
        docs = docs.withColumn("copy", F.row_number().over(Window.partitionBy("missing", "id").orderBy("text")))
    types = {"missing": "boolean", "id": "long", "copy": "int"}
    key_types = ", ".join(f"{k} {types[k]}" for k in keys)
    place = F.struct(*keys, "start")
    runs = docs.select(*keys, "text").mapInArrow(
        _list_runs(keys, length), f"{key_types}, anchor long, content long, start int, n int, before int"
    )
    # Counted before rows are shuffled, so a passage that many documents share is no more work than any other.
    again = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = common.staged(runs.join(again, "anchor"), "repeated-anchors")
    firsts = runs.groupBy("anchor", "content").agg(
        F.min(F.struct(*keys, "start", "n", "before")).alias("first"), F.count("*").alias("copies")
    )
    whole = F.struct("start", (F.col("start") + F.col("n") + (length - 1)).alias("end")).alias("span")
    copies = runs.join(firsts.where("copies > 1"), ["anchor", "content"])
    copies = copies.where(place > F.struct(*[F.col("first")[k] for k in [*keys, "start"]])).select(*keys, whole)
    # Different runs around one anchor may still share strings.
    groups = firsts.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    contested = firsts.join(groups, "anchor").select("anchor", "size", "first.*")
    lists = contested.groupBy(*keys).agg(F.collect_list(F.struct("start", "n", "before", "anchor", "size")).alias("runs"))
    # Both joins below take the same columns of the texts, so that these are shuffled once.
    texts = docs.select(*keys, "text")
    cut = texts.join(lists, keys).select(*keys, "runs", _strings(F.col("text"), F.col("runs"), length).alias("strings"))
    cut = cut.select(*keys, F.explode(F.arrays_zip("runs", "strings")).alias("r")).select(*keys, "r.runs.*", F.col("r.strings").alias("bytes"))
    in_order = cut.where(F.col("size") <= crowd).drop("size").repartition("anchor").sortWithinPartitions("anchor", *keys, "start")
    shared = in_order.mapInArrow(_earlier_in_group(keys, length), f"{key_types}, span struct<start:int,end:int>")
    single = cut.where(F.col("size") > crowd).select(
        *keys, "anchor", "start", "before", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")
    )
    single = single.select(
        *keys,
        (F.col("start") + F.col("i")).alias("start"),
        F.struct("anchor", (F.col("i") - F.col("before")).alias("at"), F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(length))).alias("hash")).alias("string"),
    )
    earliest = single.groupBy("string").agg(F.min(place).alias("first"))
    crowded = single.join(earliest, "string").where(place > F.col("first"))
    crowded = crowded.select(*keys, F.struct("start", (F.col("start") + length).alias("end")).alias("span"))
    spans = copies.unionByName(shared).unionByName(crowded).groupBy(*keys).agg(F.collect_list("span").alias("spans"))
    doc_id = F.when(~F.col("missing"), F.col("id")) if "missing" in keys else F.col("id")
    result = texts.join(spans, keys, "left").select(doc_id.alias("doc_id"), "text", _without(F.col("text"), F.col("spans")).alias("r"))
    return result.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "r.*")


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What ``remove_repeated_text`` removes from each document, in numbers, and a SHA-256 of what stays."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeated_text(docs, length).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
