"""A linear text scorer on hashed words and word beginnings."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from firstweek.llm.common import fit_logistic, texts_as_bytes, words

BUCKETS = 1 << 18
#: Lengths, in bytes, of the word beginnings that count beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Features in fewer texts of the sample than this are ignored.
MIN_TEXTS = 4
L2, STEPS = 1e-3, 150
#: One text in so many sets the scores' scale instead of the weights.
CALIBRATION = 5
_REMEMBERED = 300_000


def _features(word: bytes) -> list[int]:
    return [zlib.crc32(word) % BUCKETS] + [zlib.crc32(word[:k] + b"*") % BUCKETS for k in BEGINNINGS if len(word) > k]


def text_features(found: list[bytes]) -> np.ndarray:
    """The different features of a text's words, in ascending order."""
    return np.unique(np.array([f for word in set(found) for f in _features(word)], np.int32))


@dataclass(frozen=True)
class LinearScorer:
    #: Weight of each bucket; ignored features weigh nothing.
    weights: np.ndarray
    bias: float


def fit_scorer(
    features: list[np.ndarray], targets: np.ndarray, pairs: list[tuple[int, int]] = (), pair_weight: float = 0.0
) -> LinearScorer:
    """A scorer for ``targets`` (0 to 1, or NaN for texts that only take part in ``pairs``).

    The two texts of a pair are pulled to the same score. With no targets, every text scores one half.
    """
    known = np.flatnonzero(~np.isnan(targets))
    if not len(known):
        return LinearScorer(np.zeros(BUCKETS, np.float32), 0.0)
    common = np.bincount(np.concatenate([features[i] for i in known]), minlength=BUCKETS) >= min(MIN_TEXTS, len(known))
    held = known[::CALIBRATION] if len(known) >= 20 * CALIBRATION else known[:0]

    def sparse(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kept = [features[i][common[features[i]]] for i in numbers]
        sizes = [len(k) for k in kept]
        scale = np.array([4 / np.sqrt(len(features[i]) + 1) for i in numbers])
        return np.repeat(np.arange(len(numbers)), sizes), np.concatenate(kept), np.repeat(scale, sizes)

    fitted = np.setdiff1d(np.arange(len(targets)), held)
    at = {int(i): k for k, i in enumerate(fitted)}
    usable = [(at[a], at[b]) for a, b in pairs if a in at and b in at]
    ends = tuple(np.array(usable, np.int64).reshape(-1, 2).T)
    weights, bias = fit_logistic(*sparse(fitted), targets[fitted], BUCKETS, L2, STEPS, ends, pair_weight)
    if len(np.unique(targets[held] > 0.5)) == 2:
        rows, columns, data = sparse(held)
        raw = np.bincount(rows, data * weights[columns], len(held))
        slope, offset = fit_logistic(np.arange(len(held)), np.zeros(len(held), int), raw + bias, targets[held], 1, 1e-4, 400)
        weights, bias = weights * slope[0], bias * slope[0] + offset
    return LinearScorer(weights.astype(np.float32), float(bias))


def linear_score(text: Column, scorer: LinearScorer, words_of: Callable[[bytes | None], list[bytes]] = words) -> Column:
    """The score of a whole text, 0 to 1; a text without words gets the score of the bias alone."""

    @F.arrow_udf(returnType="double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[int, ...]] = {}
        weights = scorer.weights
        for column in columns:
            found = []
            for text in texts_as_bytes(column):
                features: set[int] = set()
                for word in set(words_of(text)):
                    if (own := known.get(word)) is None:
                        if len(known) >= _REMEMBERED:
                            known.clear()
                        own = known[word] = tuple(_features(word))
                    features.update(own)
                index = np.fromiter(features, np.int64, len(features))
                found.append(float(weights[index].sum()) * 4 / np.sqrt(len(index) + 1) + scorer.bias)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(found, np.float64), -30, 30))), pa.float64())

    return score(text)
