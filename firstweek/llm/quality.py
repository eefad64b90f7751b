"""A text quality classifier learned without labels, from rules of thumb that overlap and err."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common
from firstweek.llm.linear_scorer import LinearScorer, fit_scorer, linear_score, text_features

#: Texts that the scorer is fitted on, about.
SAMPLE_ROWS = 6_000
THRESHOLD = 0.5
EM_STEPS = 100
_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?()-")
_UPPER, _LOWER = bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B))

#: Maps sentence ends to a full stop, white space to a space and all else to a letter.
_ENDS = bytes(0x2E if b in b".!?" else 0x20 if b in b" \t\n\r\x0b\x0c" else 0x78 for b in range(256))
#: Words up to which a text's share of different words is taken as it is.
PLAIN_WORDS = 1_000


def _share_of_different(found: list[bytes]) -> float:
    """Different words among all words of a text, made comparable between lengths.

    The number of different words grows with about the two-thirds power of a text's length, so the share
    falls with the cube root. Beyond ``PLAIN_WORDS`` it is raised by as much, to 1 at most.
    """
    n = max(1, len(found))
    return min(1.0, len(set(found)) / n * max(1.0, n / PLAIN_WORDS) ** (1 / 3))


def _rules(text: bytes) -> list[float]:
    """What the labellers look at, in the order of ``MEASURES``."""
    found = text.split()
    n, size = max(1, len(found)), max(1, len(text))
    upper, lower = size - len(text.translate(None, _UPPER)), size - len(text.translate(None, _LOWER))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        (size - len(text.translate(None, _SYMBOLS))) / size,
        upper / max(1, upper + lower),
        _share_of_different(found),
        len(set(lines)) / max(1, len(lines)),
        (text.translate(_ENDS) + b" ").count(b". ") / n,
        len(text) / n,
    ]


#: (what is measured, usual from, usual to, faulty below, faulty above). One labeller for each measure votes
#: against faulty texts and abstains otherwise.
MEASURES = [
    ("share of symbols", 0.0, 0.005, -1.0, 0.02),
    ("share of capitals among letters", 0.002, 0.08, -1.0, 0.3),
    ("share of different words", 0.5, 1.0, 0.3, 2.0),
    ("share of different lines", 0.5, 1.0, 0.3, 2.0),
    ("sentence ends per word", 0.02, 0.3, 0.004, 0.6),
    ("bytes per word", 3.5, 10.0, 2.5, 16.0),
]
#: One more labeller votes for texts in which everything is usual.
LABELLERS = len(MEASURES) + 1


def votes_of(text: bytes | None) -> int:
    """All labellers' votes as base-3 digits: 0 abstains, 1 bad, 2 good. Texts without words are bad to all measures."""
    if not text or not text.strip():
        return sum(3**k for k in range(len(MEASURES)))
    values = _rules(text)
    faults = sum(3**k for k, (v, (*_, low, high)) in enumerate(zip(values, MEASURES)) if v < low or v > high)
    usual = all(low <= v <= high for v, (_, low, high, _, _) in zip(values, MEASURES))
    return faults + 2 * usual * 3 ** len(MEASURES)


#: Letters, capitals and digits as one letter each; other ASCII characters stay.
_SHAPES = bytes(
    0x41 if 0x41 <= b <= 0x5A else 0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x30 if 0x30 <= b <= 0x39 else b for b in range(256)
)


def traits(text: bytes | None) -> list[bytes]:
    """What the scorer sees of a text: the shapes of its words, and each measure in steps of a twentieth."""
    if not text or not text.strip():
        return [b"empty"]
    shapes = {re.sub(rb"(.)\1+", rb"\1", shape) for shape in set(text.translate(_SHAPES).split())}
    return list(shapes) + [b"%d=%d" % (k, min(v, 20) * 20) for k, v in enumerate(_rules(text))]


def heuristic_votes(text: Column) -> Column:
    """``votes_of`` for a text column, over whole texts."""

    @F.arrow_udf(returnType="int")
    def votes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([votes_of(text) for text in common.texts_as_bytes(column)], pa.int32())

    return votes(text)


def label_model(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeller casts each vote on bad and on good texts, and each pattern's probability to be good.

    Both by expectation-maximisation. ``patterns`` are different values of ``votes_of`` and ``counts`` their
    documents. Votes are taken as independent given the truth. Labellers look for different faults, so the
    first guess is that every vote against a text makes it four times less likely to be good.
    """
    votes = patterns[:, None] // 3 ** np.arange(LABELLERS) % 3
    cast = (votes[:, :, None] == np.arange(3)).astype(float)  # pattern, labeller, vote
    good = 0.9 / (0.9 + 0.1 * 4.0 ** (votes == 1).sum(axis=1))
    for _ in range(EM_STEPS):
        share = np.stack([1 - good, good]) * counts  # truth, pattern
        # Before any evidence a labeller is right in two of three votes.
        rates = np.einsum("tp,plv->tlv", share, cast) + np.array([[0.5, 2.0, 1.0], [0.5, 1.0, 2.0]])[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        evidence = np.einsum("plv,tlv->tp", cast, np.log(rates)) + np.log(share.sum(axis=1) + 1)[:, None]
        good = 1 / (1 + np.exp(np.clip(evidence[0] - evidence[1], -500, 500)))
    return rates, good


def fit_quality(voted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[dict[int, float], LinearScorer]:
    """The probability of each vote pattern to be good, and a scorer of traits trained on it.

    ``voted`` has ``doc_id``, ``text`` and ``votes``. Accuracies come from all rows, counted by pattern (at
    most 3^7 of them); the scorer from about ``sample_rows`` whole texts, chosen by a hash of the text.
    """
    found = voted.groupBy("votes").count().collect()
    if not found:
        return {}, fit_scorer([], np.zeros(0))
    patterns, counts = (np.array([row[c] for row in found], np.int64) for c in ("votes", "count"))
    good = dict(zip(patterns.tolist(), label_model(patterns, counts.astype(float))[1].tolist()))
    share = int(1e6 * sample_rows / counts.sum()) + 1
    sample = voted.where("text IS NOT NULL").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share)
    rows = [(text_features(traits(r["text"].encode())), good[r["votes"]]) for r in sample.select("text", "votes").toLocalIterator()]
    return good, fit_scorer([f for f, _ in rows], np.array([p for _, p in rows]))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``score``, ``predicted``, ``weak_label`` and ``votes`` for every row of ``docs``.

    ``score`` (0 to 1, higher is better) is the trained scorer's, ``predicted`` is 1 from ``THRESHOLD`` on, and
    ``weak_label`` is the probability that the labellers' votes alone give. Missing and empty texts are bad
    to every labeller.
    """
    voted = docs.select("doc_id", "text", heuristic_votes(F.col("text")).alias("votes"))
    good, scorer = fit_quality(voted)
    label = F.create_map(*[F.lit(x) for item in good.items() for x in item])[F.col("votes")] if good else F.lit(0.5)
    scored = voted.select("doc_id", linear_score(F.col("text"), scorer, traits).alias("score"), label.alias("weak_label"), "votes")
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "weak_label", "votes")
