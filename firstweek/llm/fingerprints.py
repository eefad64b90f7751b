"""Context-triggered fingerprints of documents, which stay alike where only parts of a text change."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common

#: Characters whose hash decides on a boundary.
WINDOW = 7
#: A fingerprint's first signature has about 32 to 64 chunks, whatever the text's length.
CHUNKS = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Characters hashed at a time, so that memory doesn't grow with the text.
_PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _rolling(text: str, start: int) -> np.ndarray:
    """A hash of the last ``WINDOW`` characters at each place of one piece of the text."""
    first = max(0, start - WINDOW + 1)
    codes = np.frombuffer(text[first : start + _PIECE].encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.concatenate([np.zeros(WINDOW - 1 - (start - first), np.uint64), codes])
    n = len(codes) - WINDOW + 1
    rolling = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        rolling = rolling * np.uint64(0x100000001B3) + codes[k : k + n]
    rolling *= _ODD
    return rolling ^ rolling >> np.uint64(29)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the block size``.

    A boundary stands wherever a hash of the last ``WINDOW`` characters is divisible by the block size, the
    smallest power of two that makes about ``CHUNKS`` chunks or fewer. Each chunk gives one character of a
    signature. A change thus only alters the characters of the chunks it touches. An empty text has empty
    signatures.
    """
    block = 1 << max(0, (len(text) - 1).bit_length() - CHUNKS.bit_length() + 1)
    signatures: dict[int, list[bytes]] = {block: [], 2 * block: []}
    open_sums = dict.fromkeys(signatures, np.uint64(0))
    for start in range(0, len(text), _PIECE):
        rolling = _rolling(text, start)
        for size, found in signatures.items():
            ends = np.flatnonzero(rolling & np.uint64(size - 1) == 0)
            starts = np.concatenate([[0], ends + 1])
            unfinished = starts[-1] < len(rolling)
            # Each hash depends on the order of its characters, so their sum tells chunks apart.
            sums = np.add.reduceat(rolling, starts if unfinished else starts[:-1])
            sums[:1] += open_sums[size]
            open_sums[size] = sums[-1] if unfinished else np.uint64(0)
            done = start + _PIECE >= len(text) or not unfinished
            found.append(_ALPHABET[((sums if done else sums[:-1]) * _ODD >> np.uint64(58)).astype(np.int64)].tobytes())
    return ":".join([str(block), *(b"".join(found).decode() for found in signatures.values())])


def likeness(a: Column, b: Column) -> Column:
    """0 to 1 for two fingerprints: one less the edit distance of their signatures at a shared block size.

    Fingerprints without a shared block size have nothing in common; two empty ones are equal.
    """
    first, second = F.split(a, ":"), F.split(b, ":")
    size, other = first[0].cast("long"), second[0].cast("long")
    left = F.when(size * 2 == other, first[2]).otherwise(first[1])
    right = F.when(other * 2 == size, second[2]).otherwise(second[1])
    longest = F.greatest(F.char_length(left), F.char_length(right))
    near = 1 - F.levenshtein(left, right) / F.when(longest > 0, longest)
    shared = (size == other) | (size * 2 == other) | (other * 2 == size)
    return F.when(a == b, F.lit(1.0)).when(shared & (longest > 0), near).otherwise(F.lit(0.0))


def with_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a missing text counts as empty."""

    @F.arrow_udf(returnType="string")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(t) for t in common.values(column)], pa.string())

    return compute(F.coalesce(text, F.lit("")))


# --- what fingerprints keep of a text that is half replaced ----------------------------------------


def _edited(text: str, following: str) -> str:
    """The text with its second half replaced by as many first characters of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range and place; the last row of each range is only there as a neighbour."""
    before: tuple | None = None
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for start in range(0, batch.num_rows, common.SLICE_ROWS):
            part = batch.slice(start, common.SLICE_ROWS)
            columns = [part.column(c).to_pylist() for c in ("stretch", "is_neighbour", "doc_id", "text")]
            for stretch, is_neighbour, doc_id, text in zip(*columns):
                own = fingerprint(text)
                if before and before[0] == stretch and not before[1]:
                    _, _, earlier_id, earlier, earlier_print = before
                    edited = _edited(earlier, text)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((earlier_id, len(earlier), digest, earlier_print, fingerprint(edited), own))
                before = (stretch, is_neighbour, doc_id, text, own)
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=_ARROW)


_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")]
)


def compare_with_next(docs: DataFrame, stretches: int | None = None) -> DataFrame:
    """Fingerprints of every document and of a half replaced version of it, and how alike they are.

    Documents are taken by descending ``doc_id``; the last one is followed by the first. The edited text has
    the last half (rounded down) of a document's characters replaced by as many first characters of the next
    one, or all if that is shorter. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness to the edited text and to the
    next document.

    Missing texts are empty. Rows that repeat a ``doc_id`` follow one another by text; rows without one come
    last. A single document follows itself.

    Documents are dealt into ``stretches`` of neighbouring ids, which separate tasks read in order. The
    first document of a stretch also goes to the end of the stretch before it, so texts are shuffled once.
    """
    spark = docs.sparkSession
    stretches = stretches or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [k / stretches for k in range(1, stretches)]
    bounds = rows.agg(F.min("place").alias("low"), F.max("place").alias("high"), F.percentile_approx("place", shares or [0.5], 100 * stretches + 10_000).alias("cuts"))
    low, high, cuts = bounds.first()
    if high is None:
        return docs.sparkSession.createDataFrame([], _RESULT)
    # Each stretch starts at an id that exists and goes down to the next start.
    firsts = sorted({high, *(cuts or [])}, reverse=True)
    starts = F.array(*[F.lit(x) for x in firsts])
    own = F.size(F.filter(starts, lambda first: first >= F.col("place"))) - 1
    last = len(firsts) - 1
    before = F.when(own == 0, last).otherwise(own - 1)
    is_first = F.array_contains(starts, F.col("place"))
    member = F.struct(own.alias("stretch"), F.lit(False).alias("is_neighbour"))
    neighbour = F.struct(before.alias("stretch"), F.lit(True).alias("is_neighbour"))
    placed = rows.withColumn("at", F.explode(F.when(is_first, F.array(member, neighbour)).otherwise(F.array(member))))
    order = [F.col("stretch"), F.col("is_neighbour"), F.col("place").desc(), F.col("text")]
    dealt = placed.select("at.*", "doc_id", "place", "text").repartition(stretches, "stretch").sortWithinPartitions(*order)
    compared = dealt.drop("place").mapInArrow(_compare_neighbours, _SCHEMA)
    return compared.withColumns(
        {
            "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
            "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint")),
        }
    ).drop("next_fingerprint")


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
