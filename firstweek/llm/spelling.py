"""Spellings that differ in one letter, grouped under the word that they most likely stand for.

Letters are hashed to a few symbols. Words that differ in one letter have reduced words that differ in one
symbol at most, so each reduced word's neighbourhood is joined with the reduced vocabulary, and the words
behind every hit are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek.llm.common import staged, texts_as_bytes

MIN_CHARS = 5
MIN_COUNT = 3
#: A word stands for a near word that occurs at least this many times as often.
DOMINANCE = 2
SYMBOLS = 6
#: Different words that a task counts before it hands them on.
_COUNTED = 500_000
#: Characters beyond ASCII in UTF-8, but for the letters U+00C0 to U+00FF, whose first byte is C3.
_NO_LETTER = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
#: Maps A-Z to a-z and every other ASCII character but a-z to a space.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Reduced words are numbers with this base, so that leaving out or replacing a symbol is arithmetic.
_BASE = SYMBOLS + 1


def word_runs(text: bytes | None) -> list[bytes]:
    """The runs of Latin letters in a UTF-8 text, A-Z lower-cased and every other letter as it is."""
    return _NO_LETTER.sub(b" ", text).translate(_LETTERS).split() if text else []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in texts_as_bytes(batch.column("text")):
            counts.update(word_runs(text))
            if len(counts) > _COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each word of at least ``min_chars`` letters occurs, if at least ``min_count`` times."""
    words = docs.select("text").mapInArrow(_count, "word string, n long").where(F.char_length("word") >= min_chars)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _codes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For reduced words of one length (a row each): their numbers, and those of their neighbours.

    Neighbours have one symbol left out or replaced by a smaller one. With these, one of the two words of every
    near pair reaches the other: the longer one by leaving a symbol out, or the one with the larger symbol by
    replacing it. Places without such a neighbour repeat the word's own number.
    """
    size = symbols.shape[1]
    weights = np.cumprod(np.concatenate([[1], np.full(size, _BASE)]).astype(np.uint64))[:size]
    parts = symbols * weights
    upto = np.cumsum(parts, axis=1)
    own = upto[:, -1:]
    shorter = upto - parts + (own - upto) * np.uint64(pow(_BASE, -1, 2**64))
    lower = np.arange(1, SYMBOLS, dtype=np.uint64)
    replaced = np.where(lower < symbols[:, :, None], own[:, :, None] - (symbols[:, :, None] - lower) * weights[:, None], own[:, :, None])
    return own, np.concatenate([shorter, replaced.reshape(len(symbols), -1)], axis=1)


def _reduce(neighbours: bool):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with the number of its reduced word, or a row for each different one of the neighbourhood."""
        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.array([len(w) for w in words], np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                letters = np.frombuffer("".join(words[r] for r in rows).encode("utf-32-le"), "<u4").reshape(-1, size)
                own, near = _codes((letters % SYMBOLS + 1).astype(np.uint64))
                if neighbours:
                    codes = np.sort(near, axis=1)
                    fresh = np.concatenate([np.ones_like(own, bool), codes[:, 1:] != codes[:, :-1]], axis=1) & (codes != own)
                    codes, fresh = np.concatenate([own, codes], axis=1), np.concatenate([np.ones_like(own, bool), fresh], axis=1)
                    at, column = np.nonzero(fresh)
                    codes, same, rows = codes[at, column], column == 0, rows[at]
                else:
                    codes, same = own[:, 0], np.ones(len(rows), bool)
                found = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*found.columns, pa.array(codes.view(np.int64)), pa.array(same)], ["word", "n", "code", "same"]
                )

    return reduce


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for every two words of ``vocabulary`` (word, n) that differ in one letter.

    One letter is inserted, deleted or replaced. Each pair is listed from both sides.
    """
    columns = "{0} string, {0}_n long, code long, same boolean"
    words = vocabulary.select("word", "n")
    probes = words.mapInArrow(_reduce(True), columns.format("a"))
    # Only the vocabulary's side is held in memory, a partition at a time; the many probes need no sorting.
    homes = words.mapInArrow(_reduce(False), columns.format("b")).drop("same").hint("shuffle_hash")
    found = probes.join(homes, "code").where("NOT same OR a < b").where(F.levenshtein("a", "b", 1) == 1)
    sides = [F.struct(F.col(x).alias("word"), F.col(y).alias("other"), F.col(f"{y}_n").alias("other_n")) for x, y in ("ab", "ba")]
    return found.select(F.inline(F.array(*sides)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word of ``forms`` (word, form) ends.

    Every turn doubles the steps taken. A form always occurs more often than its word, so no chain is a ring.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: float = DOMINANCE
) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every word of the texts (``text``).

    Words are runs of Latin letters, A-Z lower-cased, of at least ``min_chars`` letters and ``min_count``
    occurrences. ``n_near`` counts the words one letter away. ``form`` is the most frequent of them, the first
    in code-point order if several are, provided that it occurs at least ``dominance`` times as often as the
    word; otherwise it is missing. ``root`` follows the forms to the last one, and is the word itself if it
    has no form.

    Missing and empty texts have no words, and repeated rows count each time. Other columns are ignored. Words
    are counted before they are shuffled, and everything after works on the vocabulary alone.
    """
    vocabulary = staged(count_words(docs, min_chars, min_count), "vocabulary")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("first")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), first)
    stands = -F.col("first.less") >= dominance * F.col("n")
    words = staged(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(stands, F.col("first.other")).alias("form"),
            F.when(stands, -F.col("first.less")).alias("form_n"),
        ),
        "forms",
    )
    rooted = words.join(_roots(words.where("form IS NOT NULL")), "word", "left")
    return rooted.select(*words.columns, F.coalesce("root", "word").alias("root"))
