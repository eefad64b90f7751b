"""Hard negatives for embeddings: rows of another label that score almost as high as an anchor's positives.

Rows are laid out along a Hilbert curve through all dimensions and written as Parquet blocks, each with the
smallest and largest value of every dimension. Interval arithmetic on these gives the lowest and highest score
that an anchor can have with a block's rows, and an anchor only reads the blocks that its score windows touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstweek.llm.common import staged

POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256
#: Rows of a block, and anchors that are compared with it at a time.
BLOCK_ROWS = 8_192
ANCHOR_ROWS = 512
#: Blocks whose bounds one task looks at together.
PAGE_BLOCKS = 4_096
#: Bits of each dimension that the curve follows.
_CURVE_BITS = 3
#: Larger scaled components count as this, so that scores fit 64 bits.
_LARGEST = 1 << 28
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers, by floating-point units where they are exact."""
    top = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if top < 1 << 53:
        kind = np.float32 if top < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind)).astype(np.int64)
    return a @ b


def _matrix(rows: list[bytes], size: int) -> np.ndarray:
    """Packed vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    if all(len(r) == 4 * size for r in rows):
        return np.frombuffer(b"".join(rows), "<i4").reshape(-1, size).astype(np.int64)
    return np.frombuffer(b"".join(r.ljust(4 * size, b"\0") for r in rows), "<i4").reshape(-1, size).astype(np.int64)


def _packed(scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose components are all finite numbers, scaled, rounded down and packed."""
        for batch in batches:
            kept, packed = [], []
            for row, vector in enumerate(batch.column("embedding")):
                values = vector.values
                if values.null_count:
                    continue
                scaled = np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(scaled).all():
                    kept.append(row)
                    packed.append(np.clip(scaled, -_LARGEST, _LARGEST).astype("<i4").tobytes())
            rows = batch.select(["vec_id", "label"]).take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])

    return pack


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each dimension: the smallest and largest value, the number of values, their sum and sum of squares."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        data = _matrix(vectors, max((len(v) // 4 for v in vectors), default=0))
        if data.size:
            exact = data.astype(np.float64)
            columns = [np.arange(data.shape[1]), data.min(axis=0), data.max(axis=0), exact.sum(axis=0), (exact**2).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dimension", "low", "high", "total", "squares"])


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places on the Hilbert curve, as byte strings in curve order, of cells (a row each, 0 to 2^bits - 1).

    Undoes, from the coarsest bit on, the turns and mirrorings of the curve in each part of space, then reads the
    bits of all dimensions in Gray-code order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        rest = (1 << bit) - 1
        for axis in range(len(x)):
            high = (x[axis] >> bit) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[axis]) & rest)
            x[0] ^= np.where(high, rest, swapped)
            if axis:
                x[axis] ^= swapped
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turned = np.zeros_like(x[-1])
    for bit in reversed(range(1, bits)):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    planes = np.stack([(x >> bit) & 1 for bit in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def _on_curve(lows: np.ndarray, highs: np.ndarray, order: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("vector").to_pylist(), len(lows))
            cells = ((data - lows) << _CURVE_BITS) // (highs - lows + 1)
            keys = hilbert_keys(cells[:, order], _CURVE_BITS) if len(data) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    return place


def _blocks(size: int, rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each ``rows`` rows that follow one another as one row, sorted by id, with the bounds of each dimension."""
        waiting, held = [], 0

        def block(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("vec_id")
            data = _matrix(table.column("vector").to_pylist(), size)
            columns = [table.column(c).to_numpy().astype("<i8") for c in ("vec_id", "label")]
            columns += [data.astype("<i4"), data.min(axis=0).astype("<i4"), data.max(axis=0).astype("<i4")]
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "lows", "highs"])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, rows - held)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                held += part.num_rows
                if held == rows:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
        if held:
            yield block(pa.Table.from_batches(waiting))

    return pack


# --- anchors ------------------------------------------------------------------------------------


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``k`` best allowed ones in each row; the first column wins a tie. None left: ``_LOWEST``."""
    scores = np.where(allowed, scores, _LOWEST)
    rows, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        found.append((column, scores[rows, column]))
        scores[rows, column] = _LOWEST
    return np.stack([c for c, _ in found], axis=1), np.stack([s for _, s in found], axis=1)


def _anchors(size: int, every: int, positives: int):
    """Anchors of each block. Their own block already shows how high their positives must score at least."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, labels, vectors in zip(*[batch.column(c).to_pylist() for c in ("block", "ids", "labels", "vectors")]):
                ids, labels = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8")
                data = np.frombuffer(vectors, "<i4").reshape(-1, size).astype(np.int64)
                chosen = np.flatnonzero(ids % every == 0)
                for part, rows in enumerate(np.array_split(chosen, max(1, -(-len(chosen) // ANCHOR_ROWS)))):
                    if not len(rows):
                        continue
                    allowed = labels[rows, None] == labels
                    allowed[np.arange(len(rows)), rows] = False
                    _, scores = _best(_product(data[rows], data.T), allowed, positives)
                    least = scores[:, -1] if scores.shape[1] == positives else np.full(len(rows), _LOWEST)
                    packed = [v.astype("<i4").tobytes() for v in data[rows]]
                    columns = [np.full(len(rows), block), rows, ids[rows], labels[rows]]
                    columns = [*map(pa.array, columns), pa.array(packed, pa.binary())]
                    columns += [pa.array([[int(v)] for v in edge], pa.list_(pa.int64())) for edge in (least, np.full(len(rows), _HIGHEST))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), part))], [*_ANCHOR_NAMES, "part"])

    return find


_ANCHOR = "home long, row long, anchor_id long, label long, vector binary, least array<long>, most array<long>, part long"
_ANCHOR_NAMES = ["home", "row", "anchor_id", "label", "vector", "least", "most"]


def _choose(size: int):
    """For each batch of anchors and page of bounds, the blocks that hold scores within some anchor's windows."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, bounds in zip(batch.column("anchors"), batch.column("bounds")):
                table = pa.RecordBatch.from_struct_array(anchors.values)
                data = _matrix(table.column("vector").to_pylist(), size)
                blocks, lows, highs = (bounds.values.field(c).to_pylist() for c in ("block", "lows", "highs"))
                lows, highs = _matrix(lows, size).T, _matrix(highs, size).T
                above, below = np.maximum(data, 0), np.minimum(data, 0)
                smallest = _product(above, lows) + _product(below, highs)
                largest = _product(above, highs) + _product(below, lows)
                touched = np.zeros(smallest.shape, bool)
                least, most = (_padded(table.column(c).to_pylist(), fill) for c, fill in (("least", _HIGHEST), ("most", _LOWEST)))
                for k in range(least.shape[1]):
                    touched |= (largest >= least[:, k : k + 1]) & (smallest <= most[:, k : k + 1])
                for column in np.flatnonzero(touched.any(axis=0)).tolist():
                    asking = table.take(pa.array(np.flatnonzero(touched[:, column])))
                    offsets = pa.array([0, asking.num_rows], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([blocks[column]]), pa.ListArray.from_arrays(offsets, asking.to_struct_array())], ["block", "anchors"]
                    )

    return choose


def _padded(lists: list[list[int]], fill: int) -> np.ndarray:
    width = max((len(x) for x in lists), default=0)
    return np.array([x + [fill] * (width - len(x)) for x in lists], np.int64).reshape(len(lists), width)


def _read_blocks(size: int, k: int, same_label: bool):
    """The ``k`` best rows of a block for each anchor and each of its windows, with the anchor's or another label."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("block", "ids", "labels", "vectors", "anchors")]
            for block, ids, labels, vectors, anchors in zip(*columns):
                table = pa.RecordBatch.from_struct_array(anchors.values)
                ids, labels = np.frombuffer(ids.as_py(), "<i8"), np.frombuffer(labels.as_py(), "<i8")
                data = np.frombuffer(vectors.as_py(), "<i4").reshape(-1, size).astype(np.int64)
                home, row, anchor_id, label = (table.column(c).to_numpy() for c in _ANCHOR_NAMES[:4])
                scores = _product(_matrix(table.column("vector").to_pylist(), size), data.T)
                allowed = (label[:, None] == labels) == same_label
                own = np.flatnonzero(home == block.as_py())
                allowed[own, row[own]] = False
                least, most = (_padded(table.column(c).to_pylist(), fill) for c, fill in (("least", _HIGHEST), ("most", _LOWEST)))
                for window in range(least.shape[1]):
                    within = allowed & (scores >= least[:, window : window + 1]) & (scores <= most[:, window : window + 1])
                    at, found = _best(scores, within, k)
                    anchor, rank = np.nonzero(found > _LOWEST)
                    rows = [home[anchor], row[anchor], np.full(len(anchor), window), ids[at[anchor, rank]], found[anchor, rank]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["home", "row", "window", "vec_id", "score"])

    return read


class _Search:
    """The blocks, and how anchors find their best rows in them."""

    def __init__(self, blocks: DataFrame, size: int):
        self.size, self.blocks = size, blocks
        pages = max(1, -(-blocks.count() // PAGE_BLOCKS))
        page = F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")
        self.pages = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))).alias("page")
        self.bounds = blocks.groupBy(page).agg(F.collect_list(F.struct("block", "lows", "highs")).alias("bounds"))

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``home``, ``row``, ``window``, ``vec_id``, ``score``, ``rank``: the ``k`` best rows of each anchor and window.

        Every batch of anchors meets every page of bounds; each block then gets the anchors that must read it.
        """
        packed = anchors.groupBy("home", "part").agg(F.collect_list(F.struct(*_ANCHOR_NAMES)).alias("anchors")).select("anchors", self.pages)
        kind = anchors.select(F.array(F.struct(*_ANCHOR_NAMES)).alias("anchors")).schema["anchors"].dataType.simpleString()
        wanted = packed.join(self.bounds, "page").mapInArrow(_choose(self.size), f"block long, anchors {kind}")
        read = wanted.join(self.blocks.drop("lows", "highs"), "block").mapInArrow(
            _read_blocks(self.size, k, same_label), "home long, row long, window long, vec_id long, score long"
        )
        best_first = Window.partitionBy("home", "row", "window").orderBy(F.desc("score"), "vec_id")
        ranked = read.withColumn("rank", F.row_number().over(best_first))
        return ranked.where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    every: int = 50,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has whole numbers ``vec_id`` and ``label`` and an array ``embedding``. Anchors are the rows whose
    ``vec_id`` is divisible by ``every``. Scores are inner products of components times ``scale``, rounded down.
    An anchor's positives are the ``positives`` best other rows of its label. For each of them, the best
    ``negatives`` rows of another label are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's. Ties go to the smaller ``vec_id``.

    Rows with a missing id, label, vector or component, or one that is not finite, take no part. Shorter vectors
    count as if they ended in zeros. Rows that repeat an id are rows of their own: a copy of an anchor is a
    positive like any other. Without rows the result is empty.
    """
    present = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna()
    rows = staged(present.mapInArrow(_packed(scale), "vec_id long, label long, vector binary"), "vectors")
    kinds = "dimension long, low long, high long, total double, squares double"
    sums = [F.min("low"), F.max("high"), F.sum("total"), F.sum("squares")]
    ranges = np.array(rows.select("vector").mapInArrow(_ranges, kinds).groupBy("dimension").agg(*sums).orderBy("dimension").collect())
    lows, highs = (np.append(ranges.reshape(-1, 5)[:, c], 0).astype(np.int64)[: max(1, len(ranges))] for c in (1, 2))
    # The curve's first cuts go through the dimensions in which rows differ most.
    spread = ranges.reshape(-1, 5)[:, 4] - ranges.reshape(-1, 5)[:, 3] ** 2 / max(1, rows.count())
    order, size = np.argsort(-spread, kind="stable") if len(spread) else np.zeros(1, int), len(lows)
    lows, highs = np.minimum(lows, 0), np.maximum(highs, 0)
    placed = rows.mapInArrow(_on_curve(lows, highs, order), "vec_id long, label long, vector binary, place binary")
    # Equal vectors share a place; their ids keep them from falling to one task.
    sorted_rows = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
    kinds = "ids binary, labels binary, vectors binary, lows binary, highs binary"
    blocks = sorted_rows.mapInArrow(_blocks(size, block_rows), kinds).withColumn("block", F.monotonically_increasing_id())
    blocks = staged(blocks, "vector-blocks")
    search = _Search(blocks, size)
    anchors = staged(blocks.select("block", "ids", "labels", "vectors").mapInArrow(_anchors(size, every, positives), _ANCHOR), "anchors")
    best = staged(search.best(anchors, positives, True).drop("window"), "positives")
    windows = F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score"))).alias("found")
    found = best.groupBy("home", "row").agg(windows)
    edges = {
        "least": F.transform("found", lambda p: F.ceil(p["score"] * least_percent / 100)),
        "most": F.transform("found", lambda p: F.floor(p["score"] * most_percent / 100)),
    }
    asking = anchors.drop("least", "most").join(found, ["home", "row"]).withColumns(edges)
    chosen = search.best(asking.select(*_ANCHOR_NAMES, "part"), negatives, False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    named = asking.select("home", "row", "anchor_id", F.posexplode("found").alias("window", "positive"))
    return chosen.join(named, ["home", "row", "window"]).select(
        "anchor_id",
        F.col("positive.positive_id").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("positive.score").alias("positive_score"),
        "negative_score",
    )
