"""Passages of benchmark items in documents, found with a suffix automaton over words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common

WINDOW = 13
#: A document is contaminated if at least one word in so many belongs to a passage.
ONE_WORD_IN = 20
#: Item words in one automaton. More items are matched in further blocks, each a pass over the documents.
BLOCK_WORDS = 200_000


class SuffixAutomaton:
    """All word sequences of a set of items, with the windows that end at each state.

    ``step`` holds each state's transitions, ``link`` its suffix link and ``length`` its longest sequence.
    ``ends`` lists, longest first, (window length, item numbers) for each window that is a suffix of the
    state's sequences.
    """

    def __init__(self, items: list[list[bytes]], window: int):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.ends: list[tuple[tuple[int, frozenset[int]], ...]] = self._windows(items, window)

    def _new(self, step: dict[bytes, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state``'s longest sequence and ``word``, parted from ``target`` if that has longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(dict(self.step[target]), self.link[target], self.length[state] + 1)
        self.link[target] = part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def _windows(self, items: list[list[bytes]], window: int) -> list[tuple[tuple[int, frozenset[int]], ...]]:
        at: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for number, item in enumerate(items):
            size, state, matched = min(window, len(item)), 0, 0
            for position, word in enumerate(item):
                state, matched = self.step[state][word], min(matched + 1, size)
                while self.length[self.link[state]] >= matched and state:
                    state = self.link[state]
                if position + 1 >= size:
                    at[state][size].add(number)
        ends: list = [()] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            own = tuple((size, frozenset(at[state][size])) for size in sorted(at[state], reverse=True)) if state in at else ()
            ends[state] = own + ends[self.link[state]]
        return ends

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """The (start, end) word spans that windows cover, merged where they overlap, and the items found."""
        step, link, length, ends = self.step, self.link, self.length, self.ends
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0
        for position, word in enumerate(words, 1):
            after = step[state].get(word)
            if after is None:
                while state and after is None:
                    state = link[state]
                    after = step[state].get(word)
                if after is None:
                    matched = 0
                    continue
                matched = length[state]
            state = after
            matched += 1
            if ends[state]:
                for size, items in ends[state]:
                    if size <= matched:
                        found |= items
                        start = position - size
                        while spans and spans[-1][1] > start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, position))
        return spans, found


_TYPE = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _matches(text: Column, block: list[tuple[str, list[bytes]]], window: int) -> Column:
    @F.arrow_udf(returnType=_TYPE)
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = SuffixAutomaton([item for _, item in block], window)
        for column in columns:
            rows = []
            for text in common.texts_as_bytes(column):
                words = common.words(text)
                spans, found = automaton.passages(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted({block[i][0] for i in found})))
            yield common.struct_rows(rows, [("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])

    return match(text)


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, a bounded block at a time; the driver holds one partition of items at most."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        words = common.words((row["text"] or "").encode())
        if words:
            block.append((row["item"] or "", words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(
    text: Column, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> Column:
    """Struct ``n_words``, ``spans``, ``items``, ``n_hit`` and ``contaminated`` for a text column.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. Every ``window``
    consecutive words of an item are one window; a shorter item is one window as a whole, and an item
    without words none. ``spans`` are the word ranges [start, end) of the text that windows cover, those of
    different blocks of items apart; ``n_hit`` counts covered words once, ``items`` names the items found.
    ``contaminated`` is true if at least one word in ``ONE_WORD_IN`` is covered. A missing text has no words.
    """
    parts = [_matches(text, block, window) for block in _blocks(benchmark, block_words)] or [_matches(text, [], window)]
    merge = lambda name: reduce(F.concat, [p[name] for p in parts])
    spans, items = F.array_sort(merge("spans")), F.array_sort(F.array_distinct(merge("items")))
    # Covered words, counted once although spans of different blocks may overlap.
    n_hit = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["upto"]))).alias("n"),
            F.greatest(span["end"], seen["upto"]).alias("upto"),
        ),
    )["n"]
    n_words = parts[0]["n_words"]
    return F.struct(
        n_words.alias("n_words"),
        spans.alias("spans"),
        items.alias("items"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (n_hit * ONE_WORD_IN >= n_words)).alias("contaminated"),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and the fields of ``benchmark_passages`` for every row of ``docs``."""
    found = benchmark_passages(F.col("text"), benchmark, window)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return docs.where(~benchmark_passages(F.col("text"), benchmark, window)["contaminated"])


def _without(text: bytes, spans: list[dict[str, int]]) -> bytes:
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(common.WORD_TABLE))]
    kept, upto = [], 0
    for span in spans:
        kept.append(text[upto : words[span["start"]][0]])
        upto = max(upto, words[span["end"] - 1][1])
    return b"".join(kept) + text[upto:]


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every passage of a benchmark item taken out of ``text``, from its first word to its last."""

    @F.arrow_udf(returnType="string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(common.texts_as_bytes(texts), common.values(spans))
        return pa.array([None if t is None else _without(t, s).decode() for t, s in pairs], pa.string())

    return docs.withColumn("text", cut("text", benchmark_passages(F.col("text"), benchmark, window)["spans"]))
