"""Documents that share most of their word sequences, found by an exact set-similarity join.

A document is the set of its different five-word shingles. Sets are ordered from rare to frequent shingles.
Two similar sets then have one of their first shingles in common, and only these are searched:

* Sets are put into groups that share a shingle, and each group's sets are compared.
* What these links connect becomes the new groups. A matrix holds which shingle is among the first ones of a
  group's sets, all sets together. The number of a set's shingles in a group's column bounds how much it can
  have in common with any set of that group, and only groups that it could be similar to are opened for it.
* Groups are first compared with the largest one at each of their shingles only, and joined again. So the many copies
  of one text that are similar to it come together without being paired with each other.
* The rest are paired at a shingle only if it stands early enough in both sets, given their sizes, to be the first that
  two similar sets have in common. So copies of one text that each have much of their own, and are not similar to each
  other, don't meet at the frequent shingles that all of them hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm.common import staged, texts_as_bytes
from firstweek.llm.components import connected_components
from firstweek.operators.prepare import bounded_broadcast

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Shingles in at least this many of the texts that a task counts together are reported as frequent.
FREQUENT = 2
#: Frequent shingles that every task knows, the most frequent first. Others count as rare; results don't depend on it.
MAX_FREQUENT = 1 << 20
#: Shingles that a task gathers before it hands them on.
_GATHERED = 1 << 21
#: Shingles of a group that are compared in one piece. Larger groups are cut into pieces.
PIECE = 1 << 18
#: Sets that share a shingle are paired one by one if they are no more than this; larger crowds are all looked at.
CROWD = 32
#: Most ids of documents that are sent to every task to pick texts; more are joined by a shuffle of all texts.
MAX_BROADCAST_IDS = 1 << 22
_UNIT = ["group", "low", "high"]


class _WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _shingles(text: bytes | None, size: int, hashes: _WordHashes) -> np.ndarray:
    """Hashes of the text's different shingles in ascending order; of all its words, if they are fewer than ``size``."""
    words = text.lower().split() if text else []  # for bytes: A-Z and ASCII white space only
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += values[k : k + len(total)]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(29)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _key(shingles: np.ndarray) -> int:
    """The same number for equal sets; no other sets share it, but for chance."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def shingle_sets(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """``n`` and ``key`` of each text's shingle set, and now and then the ``frequent`` shingles of the texts so far."""

    @F.arrow_udf(returnType="struct<n:long,key:long,frequent:array<struct<shingle:long,n:long>>>")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for column in columns:
            sizes, keys, frequent, waiting, gathered = [], [], [], [], 0
            for row, text in enumerate(texts_as_bytes(column), 1):
                found = _shingles(text, size, hashes)
                sizes.append(len(found))
                keys.append(_key(found))
                waiting.append(found)
                gathered += len(found)
                frequent.append(None)
                if gathered > _GATHERED or row == len(column):
                    shingles, counts = np.unique(np.concatenate(waiting), return_counts=True)
                    often = counts >= FREQUENT
                    pairs = zip(shingles[often].view(np.int64).tolist(), counts[often].tolist())
                    frequent[-1] = [{"shingle": s, "n": n} for s, n in pairs]
                    waiting, gathered = [], 0
            kinds = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))
            arrays = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(frequent, kinds)]
            yield pa.StructArray.from_arrays(arrays, names=["n", "key", "frequent"])

    return sets(text)


def _frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and how often each was counted."""
    counts = sets.select(F.inline("frequent")).groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n")).limit(MAX_FREQUENT).toArrow()
    shingles, n = (top.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], n[order]


class _RareFirst:
    """Puts shingles in ascending order of frequency, then of value."""

    def __init__(self, known: np.ndarray, counts: np.ndarray):
        self.known, self.counts = known, counts
        self.maybe = np.zeros(1 << 24, bool)  # spares most rare shingles the search
        self.maybe[known & np.uint64(0xFFFFFF)] = True

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.maybe[shingles & np.uint64(0xFFFFFF)])
        if not len(maybe):
            return shingles
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        n = np.zeros(len(shingles), np.int64)
        n[maybe] = np.where(self.known[at] == shingles[maybe], self.counts[at], 0)
        return shingles[np.argsort(n, kind="stable")]


def _first_rows(shingles: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(keys), pa.array(at, pa.int32())], ["shingle", "key", "at"])


def _first_shingles(size: int, percent: int, known: np.ndarray, counts: np.ndarray):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each different set, so many of its rarest shingles that a similar set must share one of its own.

        ``at`` is how many shingles of the set are rarer.
        """

        def gathered() -> pa.RecordBatch:
            shingles = np.concatenate([s for s, _ in waiting]) if waiting else np.zeros(0, np.uint64)
            keys = np.repeat(np.array([k for _, k in waiting], np.int64), [len(s) for s, _ in waiting])
            at = np.concatenate([np.arange(len(s)) for s, _ in waiting]) if waiting else np.zeros(0, np.int64)
            return _first_rows(shingles.view(np.int64), keys, at)

        rare_first = _RareFirst(known, counts)
        hashes, seen, waiting, total = _WordHashes(), set(), [], 0
        for batch in batches:
            for text in texts_as_bytes(batch.column("text")):
                found = _shingles(text, size, hashes)
                if not len(found) or (key := _key(found)) in seen:
                    continue
                seen.add(key)
                part = rare_first(found)[: len(found) - -(-percent * len(found) // 100) + 1]
                waiting.append((part, key))
                total += len(part)
                if total > _GATHERED:
                    yield gathered()
                    waiting, total = [], 0
            if len(seen) > 1_000_000:  # sets repeated later are told apart after the shuffle
                seen.clear()
        yield gathered()

    return first


def _held_by_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different (shingle, key, at) rows whose shingle has more than one key. Rows come sorted by shingle and key."""
    # The last row waits for the next batch; ``before`` says whether the row before it had the same shingle.
    rows, before = np.zeros((0, 3), np.int64), False
    for last, batch in _with_last(batches):
        if batch is not None:
            new = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shingle", "key", "at")], axis=1)
            rows = np.concatenate([rows, new])
            rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])] if len(rows) else rows
        if not len(rows):
            continue
        follows = rows[1:, 0] == rows[:-1, 0]
        shared = np.concatenate([[before], follows]) | np.concatenate([follows, [False]])
        done = len(rows) if last else len(rows) - 1
        kept = rows[:done][shared[:done]]
        yield _first_rows(kept[:, 0], kept[:, 1], kept[:, 2])
        before, rows = bool(follows[-1]) if len(follows) else before, rows[done:]


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [_shingles(text, size, hashes) for text in texts_as_bytes(batch.column("text"))]
            keys, data = pa.array([_key(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, data], ["key", "shingles"])

    return rows


# --- comparing sets -----------------------------------------------------------------------------


class _Sets:
    """Several sets, laid out so that one can be compared with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.all = np.concatenate(sets)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])

    def similar(self, one: np.ndarray, percent: int) -> np.ndarray:
        """True for each set with at least ``percent`` of the union with ``one`` in common."""
        at = np.minimum(np.searchsorted(one, self.all), len(one) - 1)
        common = np.add.reduceat((one[at] == self.all).astype(np.int64), self.starts)
        return (100 + percent) * common >= percent * (self.sizes + len(one))


def _link_all(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all similar pairs connect. Takes a reached set at a time and links what is near and not reached yet."""
    keys, sets, links = [r[0] for r in rows], [r[1] for r in rows], []
    left = list(range(len(rows)))
    while left:
        reached = [left.pop()]
        while reached and left:
            one = reached.pop()
            near = _Sets([sets[i] for i in left]).similar(sets[one], percent)
            found = [i for i, hit in zip(left, near) if hit]
            links += [(keys[one], keys[i]) for i in found]
            reached += found
            left = [i for i, hit in zip(left, near) if not hit]
    return links


def _link_queries(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """One link from each query to the group, if one of the group's sets is similar to it.

    The group is opened only if it has enough of the query's shingles, all its sets together.
    """
    members = [r for r in rows if not r[2]]
    if not members:
        return []
    group, links = _Sets([m[1] for m in members]), []
    union = np.unique(group.all)
    for key, shingles, query in rows:
        if query:
            at = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
            if 100 * int((union[at] == shingles).sum()) >= percent * len(shingles):
                near = np.flatnonzero(group.similar(shingles, percent))
                links += [(key, members[near[0]][0])] if len(near) else []
    return links


def _link_units(link: Callable[[list[tuple], int], list[tuple[int, int]]], percent: int):
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by unit, and one unit is held at a time."""
        own, rows = None, []

        def linked() -> pa.RecordBatch:
            pairs = np.array(link(rows, percent) if len(rows) > 1 else [], np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in _UNIT])
            columns = [batch.column(c) for c in ("key", "shingles", "query")]
            for row, unit in enumerate(places):
                if unit != own:
                    if len(rows) > 1:
                        yield linked()
                    own, rows = unit, []
                key, shingles, query = (c[row].as_py() for c in columns)
                rows.append((key, np.frombuffer(shingles, np.uint64), query))
        yield linked()

    return units


def _compared(rows: DataFrame, link: Callable, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the ``rows`` (group, low, high, key, shingles, query) of each unit (group, low, high)."""
    rows = rows.select(*_UNIT, "key", "shingles", "query").repartition(*_UNIT).sortWithinPartitions(*_UNIT)
    return rows.mapInArrow(_link_units(link, percent), "a long, b long")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """How many of their first shingles two similar sets of sizes ``n`` and ``m`` have in common at least.

    What they share lies among the first shingles of both, or after those of the set whose first shingles end
    earlier, which leaves ceil(percent * max(n, m)) - 1 shingles at most.
    """
    return F.ceil(percent * (n + m) / (100 + percent)) - F.ceil(percent * F.greatest(n, m) / 100) + 1


def _likely(firsts: DataFrame, percent: int) -> DataFrame:
    """The ``firsts`` (shingle, key, n) of sets that may be similar to another, judged by common first shingles."""
    counted = firsts.join(firsts.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    few = counted.where(F.col("holders") <= CROWD).select("shingle", "key", "n")
    pairs = few.join(few.withColumnsRenamed({"key": "other", "n": "m"}), "shingle").where("key < other")
    pairs = pairs.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).groupBy("key", "n", "other", "m").agg(F.count("*").alias("common"))
    pairs = pairs.where(F.col("common") >= _needed(F.col("n"), F.col("m"), percent)).select(F.explode(F.array("key", "other")).alias("key"))
    keys = pairs.unionByName(counted.where(F.col("holders") > CROWD).select("key")).distinct()
    return firsts.join(keys, "key", "left_semi")


def _pieces(tokens: Column, piece: int) -> Column:
    return F.ceil(tokens / piece).cast("int")


def _own_piece(pieces: str) -> Column:
    return F.pmod(F.xxhash64("key"), F.col(pieces)).cast("int")


def _within_groups(sets: DataFrame, groups: DataFrame, percent: int, piece: int) -> DataFrame:
    """Links among the sets of each group. Every two pieces of a large group are a unit of their own."""
    crowded = groups.groupBy("group").agg(F.count("*").alias("members"), _pieces(F.sum("n"), piece).alias("pieces"))
    dealt = groups.join(crowded.where("members > 1"), "group").withColumn("own", _own_piece("pieces"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pairs = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"), "query": F.lit(False)})
    return _compared(pairs.select(*_UNIT, "key", "query").join(sets, "key"), _link_all, percent)


def _size_class(n: Column) -> Column:
    """Ascending numbers for sizes; those of one class differ by less than five percent."""
    return F.floor(16 * F.log2(n))


def _with_largest(placed: DataFrame) -> DataFrame:
    """Each group (``one``) with the largest group (``two``) at each of its shingles."""
    sized = placed.select("shingle", F.struct("members", "group").alias("one"))
    return sized.join(sized.groupBy("shingle").agg(F.max("one").alias("two")), "shingle").select("one", "two")


def _within_reach(placed: DataFrame, percent: int) -> DataFrame:
    """Groups (``one`` and ``two``) with a shingle that may be the first one that two similar sets of theirs share.

    What two sets share lies at that shingle or after it in both, which is enough only if neither set is larger than
    the other's ``reach`` there. Sets meet by the size classes of the smaller and the larger one.
    """
    n, reach, least = F.col("n"), F.col("reach"), F.ceil(percent * F.col("n") / 100)
    placed = placed.withColumn("reach", F.floor((100 + percent) * (n - F.col("at")) / percent) - n).where(reach >= least)
    # One row for all sets of a group and size class: the classes of larger sets, then of smaller ones, to meet.
    held = placed.groupBy("shingle", F.struct("members", "group").alias("one"), _size_class(n).alias("own")).agg(
        _size_class(F.max(F.when(reach >= n, reach))).alias("largest"),
        _size_class(F.min(least)).alias("smallest"),
        _size_class(F.max(F.least(n, reach))).alias("below"),
    )
    small = held.where("largest is not null").select("shingle", "one", F.col("own").alias("small"), F.explode(F.sequence("own", "largest")).alias("large"))
    large = held.select("shingle", F.col("one").alias("two"), F.explode(F.sequence("smallest", "below")).alias("small"), F.col("own").alias("large"))
    return small.join(large, ["shingle", "small", "large"]).select("one", "two")


def _across_groups(sets: DataFrame, groups: DataFrame, firsts: DataFrame, percent: int, piece: int, largest: bool) -> DataFrame:
    """Links from sets to other groups that they may be similar to. The smaller group's sets ask the larger one.

    ``sets`` has key and shingles, ``groups`` each set's key, n and group; ``firsts`` has its first
    shingles (shingle, key, at). With ``largest``, groups only meet the largest one at each shingle.
    """
    facts = groups.groupBy("group").agg(
        F.count("*").alias("members"), F.sum("n").alias("tokens"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    placed = firsts.join(groups, "key").join(facts.select("group", "members"), "group")
    several = placed.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    placed = staged(placed.join(several, "shingle", "left_semi"), "between-groups")
    pairs = (_with_largest(placed) if largest else _within_reach(placed, percent)).where("one <> two")
    pairs = pairs.select(F.least("one", "two").alias("small"), F.greatest("one", "two").alias("large"))
    pairs = pairs.select(F.col("small.group").alias("group"), F.col("large.group").alias("other")).distinct()
    asked = placed.select("key", "n", "group", "shingle").join(pairs, "group")
    asked = asked.join(placed.select("shingle", F.col("group").alias("other")).distinct(), ["shingle", "other"])
    asked = asked.groupBy("key", "n", "other").agg(F.count("*").alias("common"))
    # The sizes of a group's sets are within [least, most]; what is needed is smallest at the ends of that range.
    n = F.col("n")
    low, high = F.greatest("least", F.ceil(percent * n / 100)), F.least("most", F.floor(100 * n / percent))
    opened = (
        asked.join(facts.withColumnRenamed("group", "other"), "other")
        .where((low <= high) & (F.col("common") + 1 >= F.least(_needed(n, low, percent), _needed(n, high, percent))))
        .select("key", F.col("other").alias("group"), "n", "tokens")
    )
    queries = opened.groupBy("group").agg(_pieces(F.sum("n"), piece).alias("batches"), _pieces(F.first("tokens"), piece).alias("pieces"))
    asking = opened.select("key", "group").join(queries, "group").withColumn("query", F.lit(True))
    asking = asking.withColumns({"high": _own_piece("batches"), "low": F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))})
    members = groups.select("key", "group").join(queries, "group").withColumn("query", F.lit(False))
    members = members.withColumns({"low": _own_piece("pieces"), "high": F.explode(F.sequence(F.lit(0), F.col("batches") - 1))})
    columns = [*_UNIT, "key", "query"]
    # Only keys are dealt until here; the sets themselves are moved once to them and once to their unit.
    return _compared(asking.select(*columns).unionByName(members.select(*columns)).join(sets, "key"), _link_queries, percent)


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, piece: int = PIECE
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Words are runs without ASCII white space, A-Z lower-cased. A document's set holds its different shingles of
    ``shingle_words`` words; fewer words are one shingle. Two documents are linked if their sets have at least
    ``min_percent`` of their union in common. ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included. Missing texts and texts without words have no shingles and no links.

    Documents with equal sets, repeated rows among them, count as one in the search. A row without ``doc_id``
    takes the component of its set, and has none if no row with an id is reachable. Other columns are ignored.

    Shingles are compared as 64-bit hashes. Only a fifth of them is shuffled; whole sets are only looked at if
    another document shares one of their rarest shingles.
    """
    marked = staged(docs.select("doc_id", shingle_sets(F.col("text"), shingle_words).alias("s")), "sets")
    known, counts = _frequent_shingles(marked.select("s.frequent"))
    marked = marked.select("doc_id", "s.n", "s.key")
    kinds = "shingle long, key long, at int"
    firsts = docs.select("text").mapInArrow(_first_shingles(shingle_words, min_percent, known, counts), kinds)
    firsts = firsts.repartition("shingle").sortWithinPartitions("shingle", "key")
    firsts = staged(firsts.mapInArrow(_held_by_several, kinds), "shared-shingles")
    # One document stands for each set, and only sets that may be similar to another are looked at.
    distinct = staged(marked.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("first")), "distinct")
    firsts = _likely(firsts.join(distinct.select("key", "n"), "key"), min_percent)
    firsts = staged(firsts.select("shingle", "key", "at"), "first-shingles")
    wanted = staged(distinct.join(firsts.groupBy("key").agg(F.min("shingle").alias("group")), "key"), "wanted")
    # Few documents are wanted, so their ids go to the texts. Ids with the same hash only bring a few texts more.
    ids = bounded_broadcast(wanted.select(F.xxhash64("first").alias("id")).distinct(), MAX_BROADCAST_IDS)
    texts = docs.join(ids, F.xxhash64("doc_id") == F.col("id"), "left_semi").select("text")
    sets = staged(texts.mapInArrow(_set_rows(shingle_words), "key long, shingles binary"), "shingle-sets")
    groups = wanted.select("key", "n", "group")
    links = staged(_within_groups(sets, groups, min_percent, piece), "links")
    for largest in (True, False):
        joined = connected_components(links).withColumnRenamed("node", "key")
        groups = groups.join(joined, "key", "left").select("key", "n", F.coalesce("component", "key").alias("group"))
        groups = staged(groups, "groups")
        links = staged(links.unionByName(_across_groups(sets, groups, firsts, min_percent, piece, largest)), "links")
    names = distinct.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
    names = names.select("key", "first", F.coalesce("component", "key").alias("component"))
    smallest = names.groupBy("component").agg(F.min("first").alias("component_id"))
    names = names.join(smallest, "component").select("key", "component_id")
    found = marked.join(names, "key", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
