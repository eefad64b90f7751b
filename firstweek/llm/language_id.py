"""Languages of a text as a mixture, from letter-sequence likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common

UNKNOWN = "und"
#: Labelled rows read for each language, about; fewer if a language has fewer.
ROWS_PER_LANGUAGE = 2_000
BUCKETS = 1 << 16
#: Letter sequences that are judged together as one segment of a text.
SEGMENT = 64
#: Log-likelihood that another language must add to a document's set, per language.
PENALTY = 25.0
EM_STEPS = 12
_LEARNING_TASKS = 8
#: Lower-cases A-Z and blanks what is no letter; bytes of non-ASCII characters stay.
_LETTERS = bytes(0x20 if 0x30 <= b <= 0x39 else b for b in common.WORD_TABLE)


def _codes(text: bytes) -> np.ndarray:
    """A bucket for every three neighbouring bytes of the text, set in spaces."""
    b = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA6B ^ b[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Log-probability of each bucket (row) in each language (column).
    table: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), common.texts_as_bytes(batch.column("text"))):
            found = np.bincount(_codes(text), minlength=BUCKETS)
            counts[lang] = counts[lang] + found if lang in counts else found
    packed = [c.astype(np.int64).tobytes() for c in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(packed, pa.binary())], ["lang", "counts"])


def learn_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Letter-sequence frequencies of each ``lang`` in ``labelled`` (doc_id, text, lang).

    About ``rows_per_language`` rows of each language are read, chosen by a hash of ``doc_id``, all of them
    whole. Rows without text or language teach nothing.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1e6 * rows_per_language / n) + 1)])
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
    counts = {lang: np.zeros(BUCKETS) for lang in sorted(sizes)}
    for row in sample.repartition(_LEARNING_TASKS).mapInArrow(_count, "lang string, counts binary").collect():
        counts[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    smooth = np.stack([c + 0.5 for c in counts.values()], axis=1)
    return LanguageModel(list(counts), np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, document: np.ndarray, first: np.ndarray, allowed: np.ndarray):
    """Shares of the allowed languages in each document by expectation-maximisation, and the log-likelihoods.

    ``likelihood`` has a row per segment, ``document`` the document of each, ``first`` the first segment of
    each document, ``allowed`` a row of flags per document.
    """
    masked = np.where(allowed[document], likelihood, -np.inf)
    top = masked.max(axis=1)
    weight = np.exp(masked - top[:, None])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    length = np.diff(np.append(first, len(document)))[:, None]
    single = allowed.sum(axis=1).max() == 1
    for _ in range(0 if single else EM_STEPS):
        part = weight * share[document]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / length
    total = np.log(np.maximum((weight * share[document]).sum(axis=1), 1e-300)) + top
    return share, np.add.reduceat(total, first)


def mixtures(texts: list[bytes], model: LanguageModel, penalty: float = PENALTY) -> np.ndarray:
    """Each text's shares of the model's languages; languages outside the best penalised set have none."""
    segments, sizes = [], []
    for text in texts:
        codes = _codes(text)
        starts = np.arange(0, max(1, len(codes) - SEGMENT // 2), SEGMENT)
        segments.append(np.add.reduceat(model.table[codes], starts, axis=0))
        sizes.append(len(starts))
    likelihood = np.concatenate(segments).astype(np.float64)
    document, first = np.repeat(np.arange(len(texts)), sizes), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    everything = np.ones((len(texts), len(model.languages)), bool)
    share, _ = _mixture(likelihood, document, first, everything)
    # Sets of one language: the one that explains the whole text best. Larger sets: by share, largest first.
    whole = np.add.reduceat(likelihood, first, axis=0)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.eye(len(model.languages))[whole.argmax(axis=1)]
    value = whole.max(axis=1) - penalty
    for k in range(2, len(model.languages) + 1):
        share, total = _mixture(likelihood, document, first, rank < k)
        better = total - penalty * k > value
        best[better], value[better] = share[better], (total - penalty * k)[better]
    return best


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null for a missing text."""
    return text.rlike(r"\p{L}")


_FIELDS = [("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))]
_TYPE = "lang_pred string, score double, languages array<string>"


def language_of(text: Column, model: LanguageModel, penalty: float = PENALTY) -> Column:
    """Struct ``lang_pred``, ``score`` and ``languages`` for a text column.

    ``lang_pred`` is the language with the largest share of the text, ``score`` that share, ``languages``
    the chosen set, largest share first. A text that is missing or has no letter is ``und`` with score 0;
    so is every text when nothing was learned. Whole texts are read.
    """

    @F.arrow_udf(returnType=_TYPE)
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows: list[tuple] = []
            for start in range(0, len(column), common.SLICE_ROWS):
                texts = list(common.texts_as_bytes(column.slice(start, common.SLICE_ROWS)))
                known = [t for t in texts if t is not None]
                shares = iter(mixtures(known, model, penalty) if known and model.languages else [])
                for t in texts:
                    share = next(shares, None) if t is not None else None
                    if share is None:
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                    rows.append((model.languages[order[0]], min(1.0, float(share[order[0]])), [model.languages[i] for i in order]))
            yield common.struct_rows(rows, _FIELDS)

    return identify(F.when(has_letter(text), text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` for every row of ``docs``."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
