"""SentencePiece encoding by best total piece score, and decoding, for texts of any length.

A vocabulary gives every piece a score, and a text is encoded as the pieces with the largest total. Long
texts are cut into chunks at fixed places. A piece may cross a cut, so each chunk yields a matrix: the best
score for every number of characters that the piece before takes from the chunk (row) and that its own last
piece takes from the next one (column). Such matrices combine associatively by (max, +), which gives the
best totals at every cut; then each chunk finds its own pieces.

Of equally good encodings, the one with the longest last piece is taken, then with the longest piece before it,
and so on. Chunks follow the same rule, so a text's ids don't depend on where it is cut.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firstweek.llm import common

#: Characters in a chunk. Texts up to this length are encoded in one piece.
CHUNK_CHARS = 32_768
MODEL_FILE = "piece_bpe_32k.model"
#: Segments whose pieces a task remembers, and how long they may be.
_REMEMBERED, _REMEMBERED_CHARS = 50_000, 40
#: Segments that are encoded at once, and texts that are cut into segments at once.
_AT_ONCE, _TEXTS_AT_ONCE = 1 << 12, 64
_NEVER = -(1 << 60)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Codec:
    """Encodes and decodes with one vocabulary.

    Scores are whole numbers, so totals don't depend on the order of adding. A vocabulary of merges only
    ranks its pieces; here a piece of rank r scores -1000 (ln(r + 10) + 5): as its frequency rank suggests, and
    a constant for each piece, so that no more pieces are used than merging would give.
    Characters without a piece become byte pieces. As is usual for such vocabularies, a text is encoded
    with a space before it, which decoding takes off again.
    """

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.ids: dict[str, int] = {}
        #: The score of every piece; beginnings of pieces that are none themselves score ``_NEVER``.
        self.scores: dict[str, int] = {}
        self.byte_ids = [0] * 256
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i).replace("▁", " ")
            if vocabulary.is_byte(i):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = i
                self.bytes_of.append(bytes([byte]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.encode())
                self.ids[piece] = i
                self.scores[piece] = -round(1000 * (math.log(10 - vocabulary.get_score(i)) + 5))
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.packed_bytes = [np.int32(i).tobytes() for i in self.byte_ids]
        self.byte_score = -round(2000 * math.log(10 + len(self.bytes_of)))
        self.longest = max(map(len, self.ids), default=1)
        for piece in self.ids:
            for end in range(1, len(piece)):
                self.scores.setdefault(piece[:end], _NEVER)
        # Pieces never cross the ends of these segments if spaces only begin pieces and no longer piece has
        # a line break.
        crossing = any(" " in p.lstrip(" ") or len(p) > 1 and "\n" in p for p in self.ids)
        self.segment = re.compile(r"[\s\S]+" if crossing else r"\n| +[^ \n]*|[^ \n]+")
        self.known: dict[str, bytes] = {}
        self.pieces = pa.array(self.bytes_of, pa.large_binary())
        self.score_of_id = np.full(len(self.bytes_of), self.byte_score, np.int64)
        for piece, i in self.ids.items():
            self.score_of_id[i] = self.scores[piece]
        # Beginnings of pieces by number, 0 for none. A step leads from one and a further character to the next.
        number = {beginning: n for n, beginning in enumerate(self.scores, 1)}
        steps = sorted((number.get(b[:-1], 0) << 21 | ord(b[-1]), n) for b, n in number.items())
        self.steps, self.leads_to = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        # The last four numbers stand for characters of 1 to 4 bytes without a piece.
        self.number_score = np.array([_NEVER, *self.scores.values(), *[self.byte_score * n for n in (1, 2, 3, 4)]], np.int64)
        self.number_id = np.array([-1, *[self.ids.get(b, -1) for b in self.scores], -1, -1, -1, -1], np.int32)

    def _search(self, text: str, start: int, end: int, entering: list[int] = [0]) -> tuple[list[int], list[int]]:
        """Best totals from ``start`` to each later place, by pieces that begin before ``end``; and their last pieces' begins.

        ``entering`` has the best totals at ``start`` and the places after it by pieces that begin earlier. A
        place that is best reached by such a piece has no begin (-1).
        """
        size = min(len(text), end + self.longest - 1) - start
        total, begin = (entering + [_NEVER] * (size + 1))[: size + 1], [-1] * (size + 1)
        score_of, text = self.scores.get, text[start : start + size]
        for i in range(end - start):
            here = total[i]
            if here == _NEVER:
                continue
            j = i + 1
            score = score_of(text[i])
            if score is None or score == _NEVER:
                fallback = here + self.byte_score * len(text[i].encode())
                if fallback > total[j]:
                    total[j], begin[j] = fallback, i
            while score is not None:
                if here + score > total[j]:
                    total[j], begin[j] = here + score, i
                if j == size:
                    break
                j += 1
                score = score_of(text[i:j])
        return total, begin

    def _pieces(self, text: str, start: int, begin: list[int], end: int) -> tuple[bytes, int]:
        """The packed ids up to ``end``, and how far behind ``start`` the first of these pieces begins."""
        found, size = [], end - start
        while begin[size] >= 0:
            piece = text[start + begin[size] : start + size]
            found.append(self.packed.get(piece) or b"".join([self.packed_bytes[b] for b in piece.encode()]))
            size = begin[size]
        return b"".join(reversed(found)), size

    def _segment(self, segment: str) -> bytes:
        """Packed ids of a segment."""
        return self._pieces(segment, 0, self._search(segment, 0, len(segment))[1], len(segment))[0]

    def _segments(self, segments: list[str]) -> bytes:
        """Packed ids of neighbouring segments."""
        self.remember(segments)
        return b"".join([self.known.get(s) or self._segment(s) for s in segments])

    def remember(self, segments: Iterable[str]) -> None:
        """Encodes the short ones of these segments, unless they are known."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [s for s in set(segments) - self.known.keys() if len(s) <= _REMEMBERED_CHARS]
        for start in range(0, len(new), _AT_ONCE):
            self._encode_together(new[start : start + _AT_ONCE])

    def _encode_together(self, segments: list[str]) -> None:
        """What ``_segment`` does, for many short segments at once: every step is taken in all of them together."""
        text = "\0".join(segments) + "\0" * (self.longest + 1)
        text = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        ends = np.cumsum(sizes + 1) - 1
        # The beginning of a piece, if any, that the characters from each place on are: first one, then two, ...
        begins = np.zeros((self.longest, len(text)), np.int32)
        at, number = np.arange(ends[-1]), np.zeros(ends[-1], np.int64)
        for more in range(self.longest):
            step = number << 21 | text[at + more]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[found] == step
            at, number = at[hit], self.leads_to[found[hit]]
            begins[more, at] = number
        n_bytes = 1 + (text > 0x7F) + (text > 0x7FF) + (text > 0xFFFF)
        begins[0] = np.where(self.number_id[begins[0]] < 0, len(self.number_id) - 5 + n_bytes, begins[0])
        # Best totals and the length of the last piece, for all segments' first place, then for the second, ...
        total, last = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts, falling = (ends - sizes)[order], -sizes[order]
        for size in range(1, int(sizes.max()) + 1):
            here = starts[: np.searchsorted(falling, -size, side="right")] + size
            lengths = np.arange(min(size, self.longest), 0, -1)[:, None]  # of equal totals, the first is taken
            reached = total[here - lengths] + self.number_score[begins[lengths - 1, here - lengths]]
            best = reached.argmax(axis=0)
            total[here], last[here] = reached[best, np.arange(len(here))], lengths[best, 0]
        used, at = np.zeros(len(text), bool), ends
        while len(at):
            used[at] = True
            at = at - last[at]
            at = at[last[at] > 0]
        at = np.flatnonzero(used)
        first = at - last[at]
        ids = self.number_id[begins[last[at] - 1, first]]
        n_ids = np.where(ids < 0, n_bytes[first], 1)
        spelled = text[first[ids < 0]].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, n_ids)
        ids[ids < 0] = np.array(self.byte_ids, np.int32)[np.frombuffer(spelled, np.uint8)]
        stops = (4 * np.cumsum(n_ids)[np.searchsorted(at, ends)]).tolist()
        packed = ids.tobytes()
        self.known.update(zip(segments, [packed[a:b] for a, b in zip([0, *stops], stops)]))

    def encode_all(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of whole texts, as packed 32-bit integers; None for None."""
        cut = [self.segment.findall(" " + text) if text else [] for text in texts]
        self.remember(chain.from_iterable(cut))
        known, segment = self.known, self._segment
        return [None if t is None else b"".join([known.get(s) or segment(s) for s in c]) for t, c in zip(texts, cut)]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as packed 32-bit integers."""
        return self.encode_all([text])[0]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of a column of id lists."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), self.pieces.take(ids.flatten()))
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        texts = pc.binary_replace_slice(joined, 0, 1, b"")
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that stand for no valid text
            texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string())

    # --- chunks: ``text`` goes on behind the chunk's ``size`` characters as far as a piece may reach ---

    def is_free(self, text: str, at: int) -> bool:
        """Whether no piece crosses this place."""
        return at == len(text) or self.segment.pattern[0] == "\\" and ("\n" in text[at - 1 : at + 1] or text[at] == " " != text[at - 1])

    def _last_cut(self, text: str, start: int, size: int) -> int:
        """The last place from ``start`` to ``size`` that no piece crosses, or ``start``."""
        return next((at for at in range(size, start, -1) if self.is_free(text, at)), start)

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The chunk's matrix of best totals by characters taken from it and from the next chunk."""
        width = self.longest
        matrix = np.full((width, width), _NEVER, np.int64)
        cut = self._last_cut(text, min(width, size), size)
        tail = self._search(text, cut, size)[0][size - cut :]
        crossed = self.is_free(text, cut)  # every way through the chunk meets at the cut
        inner = [m.start() for m in self.segment.finditer(text, min(width, size), cut)][1:2] if crossed else []
        first = inner[0] if inner else cut
        middle = int(self.score_of_id[np.frombuffer(self._segments(self.segment.findall(text, first, cut)), np.int32)].sum())
        for taken in range(min(width, size + 1)):
            if crossed:
                head = self._search(text, taken, first)[0][first - taken]
                matrix[taken, : len(tail)] = [head + middle + t if t != _NEVER else _NEVER for t in tail]
            else:
                row = self._search(text, taken, size)[0][size - taken :]
                matrix[taken, : len(row)] = row
        return matrix

    def encode_chunk(self, text: str, size: int, entering: list[int]) -> list[dict]:
        """The chunk's ids for each number of characters that its last piece may take from the next chunk (``leave``).

        ``entering`` has the best totals at the chunk's start by characters taken from it. ``taken`` says which
        of them the ids go on from.
        """
        reached = max(t for t, total in enumerate(entering) if total != _NEVER)
        first = next((at for at in range(reached, size + 1) if at and self.is_free(text, at)), None) if reached else 0
        if first is None:
            last, ids, taken = 0, b"", None
            total, begin = self._search(text, 0, size, entering)
        else:
            ids, taken = self._pieces(text, 0, self._search(text, 0, first, entering)[1], first) if first else (b"", 0)
            last = self._last_cut(text, first, size)
            ids += self._segments(self.segment.findall(text, first, last))
            total, begin = self._search(text, last, size)
        found = []
        for leave in range(len(total) - (size - last)):
            if total[size - last + leave] != _NEVER:
                tail, start = self._pieces(text, last, begin, size + leave)
                found.append({"leave": leave, "taken": start if taken is None else taken, "ids": ids + tail})
        return found


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring stretches as one: their (max, +) product."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), _NEVER)


def cut_totals(matrices: list[np.ndarray]) -> list[list[int]]:
    """For each chunk, the best totals at its start by characters that a piece takes from it.

    Matrices are combined in pairs, level by level, and the totals then handed down to every cut.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combine(*below[i : i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    totals = [np.array([0] + [_NEVER] * (len(matrices[0]) - 1))]
    for below in reversed(levels[:-1]):
        finer = []
        for i, start in enumerate(totals):
            finer.append(start)
            if 2 * i + 1 < len(below):
                finer.append(np.maximum((start[:, None] + below[2 * i]).max(axis=0), _NEVER))
        totals = finer
    # Only differences count, and small numbers stay far from ``_NEVER``.
    return [np.where(t > _NEVER // 2, t - t.max(), _NEVER).tolist() for t in totals]


def join_chunks(chunks: list[list[dict]]) -> bytes:
    """The ids of a text from those of its chunks: the last chunk's end says how the one before must end, and so on."""
    found, leave = [], 0
    for chunk in reversed(chunks):
        way = next(w for w in chunk if w["leave"] == leave)
        found.append(way["ids"])
        leave = way["taken"]
    return b"".join(reversed(found))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _id_lists(packed: list[bytes | None]) -> pa.ListArray:
    sizes = np.array([len(p or b"") // 4 for p in packed], np.int64)
    ids = np.frombuffer(b"".join([p or b"" for p in packed]), np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    missing = pa.array([p is None for p in packed], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)


def _in_parts(column: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``convert`` applied to a few rows at a time, so that only its results are held for the whole column."""
    parts = range(0, max(len(column), 1), _TEXTS_AT_ONCE)
    return pa.concat_arrays([convert(column.slice(start, _TEXTS_AT_ONCE)) for start in parts])


def _encode_short(text: Column, model: bytes) -> Column:
    @F.arrow_udf(returnType="array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for column in columns:
            yield _in_parts(column, lambda part: _id_lists(codec.encode_all(part.to_pylist())))

    return encode(text)


def _cut(text: Column, model: bytes, chunk_chars: int) -> Column:
    """The chunks of a text, each with what a piece may reach behind it."""

    @F.arrow_udf(returnType="array<struct<chunk:int,size:int,part:string>>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        reach = codec.longest - 1
        kind = pa.list_(pa.struct([("chunk", pa.int32()), ("size", pa.int32()), ("part", pa.string())]))
        for column in columns:
            rows = []
            for text in common.values(column):
                text, parts, start = " " + text, [], 0
                while start < len(text) or not parts:
                    # Cut where no piece crosses, if such a place is near. The last chunk takes a short rest
                    # along, so that no piece spans a whole chunk.
                    end = min(start + chunk_chars, len(text))
                    near = max(end - 1_000, start + reach)
                    end = next((at for at in range(end, near, -1) if codec.is_free(text, at)), end)
                    end = len(text) if len(text) - end < reach else end
                    parts.append({"chunk": len(parts), "size": end - start, "part": text[start : end + reach]})
                    start = end
                rows.append(parts)
            yield pa.array(rows, kind)

    return cut(text)


def _encode_long(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``h1``, ``h2`` and ``token_ids`` for every different text of ``texts`` (h1, h2, text)."""

    @F.arrow_udf(returnType="binary")
    def transfer(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for parts, sizes in columns:
            yield pa.array([codec.transfer(p, n).tobytes() for p, n in zip(common.values(parts), common.values(sizes))], pa.binary())

    @F.arrow_udf(returnType="array<array<long>>")
    def totals(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        width = _codec(model).longest
        for column in columns:
            found = [cut_totals([np.frombuffer(m, np.int64).reshape(width, width) for m in row]) for row in common.values(column)]
            yield pa.array(found, pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf(returnType="array<struct<leave:int,taken:int,ids:binary>>")
    def encode(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        codec = _codec(model)
        kind = pa.list_(pa.struct([("leave", pa.int32()), ("taken", pa.int32()), ("ids", pa.binary())]))
        for arrays in columns:
            yield pa.array([codec.encode_chunk(*row) for row in zip(*map(common.values, arrays))], kind)

    @F.arrow_udf(returnType="array<int>")
    def join(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _id_lists([join_chunks(chunks) for row in column for chunks in [row.as_py()]])

    chunks = texts.select("h1", "h2", F.explode(_cut(F.col("text"), model, chunk_chars)).alias("c")).select("h1", "h2", "c.*")
    chunks = common.staged(chunks.dropDuplicates(["h1", "h2", "chunk"]), "chunks")
    in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct("chunk", value))), lambda x: x[value])
    # A text has at most 2^31 bytes, so a few megabytes of matrices.
    matrices = chunks.select("h1", "h2", "chunk", transfer("part", "size").alias("matrix")).groupBy("h1", "h2")
    cuts = matrices.agg(in_order("matrix").alias("matrices")).select("h1", "h2", totals("matrices").alias("totals"))
    placed = chunks.join(cuts, ["h1", "h2"])
    ids = placed.select("h1", "h2", "chunk", encode("part", "size", F.get("totals", F.col("chunk"))).alias("ids"))
    return ids.groupBy("h1", "h2").agg(in_order("ids").alias("chunks")).select("h1", "h2", join("chunks").alias("token_ids"))


def encode_texts(docs: DataFrame, model_file: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Every row of ``docs`` with ``token_ids``, its whole text as ids of the vocabulary in ``model_file``.

    A missing text has null ids and an empty one none. A column named ``token_ids`` is replaced; other
    columns pass through. Texts longer than ``chunk_chars`` are cut into chunks that separate tasks encode;
    copies of such a text are encoded once. The ids are the same whatever ``chunk_chars`` is.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()
    docs = docs.drop("token_ids")
    is_long = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn("token_ids", _encode_short(F.col("text"), model))
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), F.col("text")).alias("h2")]
    long = docs.where(is_long)
    encoded = _encode_long(long.select(*hashes, "text"), model, chunk_chars)
    rows = long.select(F.struct(*docs.columns).alias("row"), *hashes).join(encoded, ["h1", "h2"])
    return short.unionByName(rows.select("row.*", "token_ids"))


def decode_ids(token_ids: Column, model_file: str | None = None) -> Column:
    """The text that ``token_ids`` stand for; null for null."""
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    @F.arrow_udf(returnType="string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for column in columns:
            yield _in_parts(column, codec.decode)

    return decode(token_ids)
