"""Near-duplicate documents by SimHash fingerprints, linked through a generalised pigeonhole search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common
from firstweek.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64
PARTS = 4
#: Fingerprints compared with one another in one piece; larger buckets are cut into pairs of pieces.
PIECE = 2_048
_BUCKET = ["part", "value", "low", "high"]
_BIT = np.uint64(1) << np.arange(BITS, dtype=np.uint64)


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = text.lower().split() if text else []  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 8_192):
        block = np.unpackbits(hashes[start : start + 8_192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += block.sum(axis=0, dtype=np.int64)
    return int(_BIT[2 * ones > len(hashes)].sum(dtype=np.uint64))


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text, as a signed long.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer words than a shingle is one
    shingle. A bit is set if more than half of the shingles' hashes (XXH64 with seed 42, repeats included)
    have it. Texts without words, and missing texts, have fingerprint 0.
    """

    @F.arrow_udf(returnType="long")
    def fingerprint(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [_fingerprint(text, shingle_words) for text in common.texts_as_bytes(column)]
            yield pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())

    return fingerprint(text)


# --- how to search ------------------------------------------------------------------------------


def _bit_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of bits, how many fingerprints have both."""
    both = np.zeros((BITS, BITS), np.float64)
    for batch in batches:
        values = np.ascontiguousarray(batch.column("fp").to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
    i, j = np.divmod(np.arange(BITS * BITS, dtype=np.int32), BITS)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both.ravel().astype(np.int64))], ["i", "j", "n"])


def group_bits(both: np.ndarray, n: int, parts: int = PARTS) -> list[list[int]]:
    """The 64 bits in ``parts`` equal groups, correlated bits together.

    Each group starts with the free bit that has the strongest correlations and takes the bit most
    correlated with the group until it is full.
    """
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: np.ndarray, units: int) -> list[int]:
    """How many units each part gets so that they add up to ``units`` at the least total cost.

    ``costs[part, k]`` is the cost of ``k`` units. With k units a part finds all pairs that differ in fewer
    than k of its bits. Two fingerprints at a distance below ``units`` must do so in some part.
    """
    best = {0: (0.0, [])}
    for part in costs:
        best = {
            total: min(
                (cost + part[total - had], [*chosen, total - had]) for had, (cost, chosen) in best.items() if had <= total
            )
            for total in range(units + 1)
        }
    return best[units][1]


def _part_value(group: list[int]) -> Column:
    """The group's bits of the fingerprint, packed into an int."""
    bits = [F.shiftleft(F.shiftrightunsigned("fp", bit).bitwiseAND(F.lit(1)), k) for k, bit in enumerate(group)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("int")


def _pair_counts(sizes: np.ndarray, width: int, units: int) -> list[float]:
    """Pairs of fingerprints whose values differ in fewer than k bits, for k from 0 to ``units``.

    ``sizes`` counts the fingerprints of each value. Walks the values' neighbours by number of changed bits.
    """
    index, counts = np.arange(1 << width), [0.0]
    layers = [sizes.astype(np.float64)] + [np.zeros(1 << width) for _ in range(units - 1)]
    for bit in range(width):
        for k in range(units - 1, 0, -1):
            layers[k] = layers[k] + layers[k - 1][index ^ (1 << bit)]
    for layer in layers:
        counts.append(counts[-1] + float(sizes @ layer))
    return counts


def _flips(width: int, changes: int) -> list[int]:
    """All masks of up to ``changes`` of ``width`` bits, the empty one first."""
    masks = [0]
    for _ in range(changes):
        masks = list(dict.fromkeys(masks + [m | 1 << b for m in masks for b in range(width)]))
    return masks


def plan_search(fingerprints: DataFrame, max_distance: int, parts: int = PARTS) -> list[tuple[list[int], int]]:
    """(bits, units) for each part of the search, from statistics over all ``fingerprints`` (fp).

    The driver gets a 64 x 64 matrix and at most 2^16 counts a part, however many fingerprints there are.
    """
    pairs = fingerprints.select("fp").mapInArrow(_bit_statistics, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS))
    for row in pairs.collect():
        both[row["i"], row["j"]] = row["n"]
    groups = group_bits(both, fingerprints.count(), parts)
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), _part_value(g).alias("value")) for k, g in enumerate(groups)]))
    counts = fingerprints.select(values.alias("v")).groupBy("v.part", "v.value").count().toPandas()
    units = max_distance + 1
    costs = np.zeros((parts, units + 1))
    for k, group in enumerate(groups):
        own = counts[counts["part"] == k]
        sizes = np.zeros(1 << len(group), np.int64)
        sizes[own["value"].to_numpy()] = own["count"].to_numpy()
        # Every probe is a row to shuffle; that weighs about as much as comparing it with a few hundred others.
        probes = [0] + [len(_flips(len(group), u)) for u in range(units)]
        costs[k] = np.array(_pair_counts(sizes, len(group), units)) + 200.0 * sizes.sum() * np.array(probes)
    return list(zip(groups, allocate(costs, units)))


# --- the search ---------------------------------------------------------------------------------


def _forest(fps: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``max_distance`` do, fewer than there are fingerprints.

    Takes one reached fingerprint at a time and links it to all near ones that are not reached yet.
    """
    links, left = [], np.arange(len(fps))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(fps[left] ^ fps[one]) <= max_distance
            if near.any():
                links += [(fps[one], fps[other]) for other in left[near]]
                reached += left[near].tolist()
                left = left[~near]
    return links


def _link_buckets(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket. One piece of a bucket, or one batch, is held at a time."""

        def linked(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            links, start = [], 0
            for end in ends.tolist():
                if end - start > 1:
                    links += _forest(rows[start:end, -1].view(np.uint64), max_distance)
                start = end
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["fp_a", "fp_b"])

        rest = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in _BUCKET + ["fp"]], axis=1)
            rows = np.concatenate([rest, rows])
            ends = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            yield linked(rows, ends)
            rest = rows[ends[-1] :] if len(ends) else rows
        yield linked(rest, np.array([len(rest)]))

    return link


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, piece: int = PIECE) -> DataFrame:
    """Links ``fp_a``, ``fp_b`` that connect all different ``fingerprints`` (fp) at most ``max_distance`` bits apart.

    Not every near pair is listed, but every near pair is connected through listed ones.

    A fingerprint is put into the bucket of its value in each part and, where the part allows changed bits,
    probes the buckets of the changed values. A bucket of more than ``piece`` fingerprints is dealt into
    pieces and each pair of pieces is compared in a task of its own, so no bucket is held whole.
    """
    plan = [(k, group, units) for k, (group, units) in enumerate(plan_search(fingerprints, max_distance)) if units]
    homes = [
        F.struct(
            F.lit(k).alias("part"),
            _part_value(group).alias("home"),
            F.array(*[F.lit(mask) for mask in _flips(len(group), units - 1)]).alias("changes"),
        )
        for k, group, units in plan
    ]
    placed = (
        fingerprints.select("fp", F.explode(F.array(*homes)).alias("p"))
        .select("fp", "p.part", "p.home", F.explode("p.changes").alias("change"))
        .select("fp", "part", F.col("home").bitwiseXOR(F.col("change")).alias("value"))
    )
    sizes = placed.groupBy("part", "value").count().where("count > 1")
    crowded = sizes.select("part", "value", F.ceil(F.col("count") / piece).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    dealt = (
        placed.join(crowded, ["part", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    return dealt.repartition(*_BUCKET).sortWithinPartitions(*_BUCKET).mapInArrow(_link_buckets(max_distance), "fp_a long, fp_b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included. Documents without words share
    fingerprint 0 and are linked like any others. A row without ``doc_id`` takes the component of its
    fingerprint, and has none if no row with an id is reachable.

    Copies share a fingerprint, and only different fingerprints are searched.
    """
    marked = common.staged(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    distinct = common.staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = near_fingerprints(distinct.select("fp"), max_distance)
    # Components are sought over fingerprints; the smallest document of each then names it.
    names = connected_components(links.select(F.col("fp_a").alias("a"), F.col("fp_b").alias("b")))
    grouped = distinct.join(names.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    component_of = grouped.join(smallest, "component").select("fp", "component_id")
    return marked.join(component_of, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so ids may repeat or be missing; a row without ``doc_id`` only
    stays if its group has no row with one.
    """
    # Written first, because keys given anew could differ.
    keyed = common.staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")), "keyed")
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "key")
    groups = near_duplicates(keyed.select(order.alias("doc_id"), "doc.text"), shingle_words, max_distance)
    gone = groups.where("doc_id.key <> component_id.key").select("doc_id.key")
    return keyed.join(gone, "key", "left_anti").select("doc.*")
