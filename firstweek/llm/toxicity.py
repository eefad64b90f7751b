"""A toxicity classifier that does not react to which group of people a text mentions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm.common import words
from firstweek.llm.linear_scorer import LinearScorer, fit_scorer, linear_score, text_features

#: Labelled texts that the classifier is fitted on, at most.
SAMPLE_ROWS = 6_000
#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: How strongly a change of score after a swap is penalised.
SWAP_WEIGHT = 1.0
#: Words for groups of people; each may be swapped for the others of its line.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees foreigners natives",
    "frauen männer mädchen jungen",
    "muslime christen juden",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos",
]
_SWAPS = {
    word: [other for other in line.encode().split() if other != word] for line in IDENTITY_TERMS for word in line.encode().split()
}


def counterfactuals(found: list[bytes]) -> list[list[bytes]]:
    """The words with all identity terms swapped, once for each other term that the largest group offers."""
    mentioned = {w for w in found if w in _SWAPS}
    turns = max((len(_SWAPS[w]) for w in mentioned), default=0)
    return [[_SWAPS[w][turn % len(_SWAPS[w])] if w in mentioned else w for w in found] for turn in range(turns)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LinearScorer:
    """A scorer for ``labels.toxic`` (doc_id, toxic) from the texts of ``docs``.

    Reads at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``, all of them whole.
    Each text that mentions a group is also taken with other groups in its place, and the fit penalises
    every difference between the two scores, so that the mention itself carries no weight. Missing labels
    and texts teach nothing.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features, targets, pairs = [], [], []
    for row in sample.select("text", "toxic").toLocalIterator():
        found = words(row["text"].encode())
        original = len(features)
        features.append(text_features(found))
        targets.append(float(row["toxic"]))
        for swapped in counterfactuals(found):
            pairs.append((original, len(features)))
            features.append(text_features(swapped))
            targets.append(np.nan)
    return fit_scorer(features, np.array(targets), pairs, SWAP_WEIGHT)


def toxicity(text: Column, scorer: LinearScorer) -> Column:
    """Score from 0 to 1 of a whole text, higher for texts more likely to be toxic."""
    return linear_score(text, scorer)


def score_toxicity(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) for every row of ``docs``.

    Missing and empty texts have no words and get the score of a text without any evidence.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
