"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstweek.plans.runs import scratch_folder

#: Texts turned into Python objects at a time, so that an Arrow batch is never held twice in full.
SLICE_ROWS = 256

#: Maps every byte that belongs to no word to a space, and A-Z to a-z. Words are runs of ASCII letters,
#: digits and all bytes of non-ASCII characters.
WORD_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for a missing text."""
    return text.translate(WORD_TABLE).split() if text else []


def values(column: pa.Array) -> Iterator:
    """The column's Python values, made a few rows at a time."""
    for start in range(0, len(column), SLICE_ROWS):
        yield from column.slice(start, SLICE_ROWS).to_pylist()


def texts_as_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    return values(column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()))


def struct_rows(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.StructArray:
    """One struct per row, from tuples in the order of ``fields``."""
    columns = list(zip(*rows)) if rows else [() for _ in fields]
    return pa.StructArray.from_arrays(
        [pa.array(column, kind) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps then start from files that every executor can read, so a lost executor costs only its own
    tasks and an expensive column is computed once.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def learning_rows(remainder: int, folds: int):
    """True for rows that a model may learn from: crc32 of the id's text, modulo ``folds``, is not ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != remainder


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    data: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    l2: float,
    steps: int,
    pairs: tuple[np.ndarray, np.ndarray] | None = None,
    pair_weight: float = 0.0,
    rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, by full-batch Adam.

    ``targets`` may be probabilities; rows with a NaN target only take part in ``pairs``, whose two rows
    are pulled to the same score with strength ``pair_weight``.
    """
    n, known = len(targets), ~np.isnan(targets)
    goal, n_known = np.where(known, targets, 0.0), max(1, int(known.sum()))
    weights, slope, size = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(rows, data * weights[columns], n) + weights[-1]
        pull = np.where(known, 1 / (1 + np.exp(-np.clip(z, -30, 30))) - goal, 0.0) / n_known
        if pairs is not None and len(pairs[0]):
            gap = pair_weight * (z[pairs[0]] - z[pairs[1]]) / len(pairs[0])
            pull += np.bincount(pairs[0], gap, n) - np.bincount(pairs[1], gap, n)
        gradient = np.append(np.bincount(columns, data * pull[rows], n_features), pull.sum())
        gradient[:-1] += l2 * weights[:-1]
        slope = 0.9 * slope + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient**2
        weights -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-9)
    return weights[:-1], float(weights[-1])
