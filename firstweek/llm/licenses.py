"""Licence notices in documents, by an exact set-similarity join of notice templates with blocks of text."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstweek.llm import common

#: Words in a block and words from one block to the next. A passage of up to ``BLOCK - STEP + 1`` words
#: stands in one block as a whole.
BLOCK, STEP = 64, 32
#: Share of a notice's different words that a block must contain.
CONTAINMENT = 0.85
#: Phrases whose words must stand next to one another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual licence notices, in words as ``common.words`` gives them, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
}
#: What tells a label's notices from others that share most of their words. A block must match all patterns of
#: the label; its words are set in single spaces. A combined licence (by-nc-sa) has the label of each part.
TELLING = {
    "mit": (rb" mit | person obtaining ",),
    "apache-2.0": (rb" apache ", rb" (apache|license|version) 2 "),
    "gpl-3.0": (rb"(?<! lesser)(?<! library)(?<! affero) general public license ", rb" (license|version) 3 "),
    "gpl": (rb" general public license ",),
    "cc-by-nc": (rb" by nc ",),
    "cc-by-sa": (rb" by (nc )?sa ",),
    "cc-by": (rb" attribution ",),
    "mpl-2.0": (rb" mozilla ",),
}


@dataclass(frozen=True)
class Template:
    label: str
    #: A phrase's words in order; none for a notice.
    phrase: tuple[bytes, ...]
    #: Different words, the rarest of the corpus first.
    ordered: tuple[bytes, ...]
    #: How many of them a block must contain.
    needed: int
    #: Patterns that a block must match besides.
    telling: tuple[bytes, ...] = ()


def _vocabulary(texts: dict[str, str]) -> set[bytes]:
    return {word for text in texts for word in text.encode().split()}


def _document_counts(vocabulary: set[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in common.texts_as_bytes(batch.column("text")):
                total.update(vocabulary.intersection(common.words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    return count


def order_templates(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT
) -> list[Template]:
    """The templates with their words ordered by how many of all ``docs`` have them."""
    vocabulary = _vocabulary(phrases) | _vocabulary(notices)
    counts = docs.select("text").mapInArrow(_document_counts(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(row["word"]): row["n"] for row in counts.collect()}
    ordered = lambda text: tuple(sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w)))
    exact = [Template(label, tuple(text.encode().split()), ordered(text), len(ordered(text))) for text, label in phrases.items()]
    return exact + [
        Template(label, (), ordered(text), math.ceil(containment * len(ordered(text))), TELLING.get(label, ()))
        for text, label in notices.items()
    ]


class TemplateIndex:
    """Templates by the words of their prefixes.

    A block that contains ``needed`` of a template's n words has one of its n - needed + 1 rarest. Only
    blocks with such a word are looked at.
    """

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(templates):
            for rank, word in enumerate(template.ordered[: len(template.ordered) - template.needed + 1]):
                self.prefixes[word].append((number, rank))

    def matches(self, words: list[bytes]) -> tuple[dict[int, set[int]], dict[int, float]]:
        """The places of each phrase, and the largest containment of each notice that reaches what it needs."""
        places: dict[int, set[int]] = defaultdict(set)
        contained: dict[int, float] = {}
        if self.prefixes.keys().isdisjoint(words):
            return places, contained
        last = max(0, -(-(len(words) - BLOCK) // STEP))
        candidates: dict[int, dict[int, int]] = defaultdict(dict)
        for position, word in enumerate(words):
            for number, rank in self.prefixes.get(word, ()):
                for block in range(max(0, (position - BLOCK) // STEP + 1), min(last, position // STEP) + 1):
                    candidates[block][number] = min(rank, candidates[block].get(number, rank))
        for block, found in candidates.items():
            start = block * STEP
            inside = words[start : start + BLOCK]
            different = set(inside)
            for number, rank in found.items():
                template = self.templates[number]
                # Length filter; position filter: the words before the first shared one are all missing.
                if len(different) < template.needed or len(template.ordered) - rank < template.needed:
                    continue
                shared = sum(word in different for word in template.ordered[rank:])
                if shared < template.needed:
                    continue
                if template.phrase:
                    size = len(template.phrase)
                    at = (i for i, w in enumerate(inside) if w == template.phrase[0] and tuple(inside[i : i + size]) == template.phrase)
                    places[number].update(start + i for i in at)
                elif all(re.search(pattern, b" %b " % b" ".join(inside)) for pattern in template.telling):
                    contained[number] = max(contained.get(number, 0.0), shared / len(template.ordered))
        return places, contained


_FIELDS = [
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.int64())),
    ("phrase_labels", pa.list_(pa.string())),
    ("labels", pa.list_(pa.string())),
    ("score", pa.float64()),
]
_TYPE = "n_words long, places array<long>, phrase_labels array<string>, labels array<string>, score double"


def licenses_of(text: Column, templates: list[Template]) -> Column:
    """Struct of what ``find_licenses`` returns for a text column."""

    @F.arrow_udf(returnType=_TYPE)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TemplateIndex(templates)
        for column in columns:
            rows = []
            for text in common.texts_as_bytes(column):
                words = common.words(text)
                places, contained = index.matches(words)
                found = {templates[number].label for number, at in places.items() if at}
                starts = sorted(start for at in places.values() for start in at)
                every = found | {templates[number].label for number in contained}
                rows.append((len(words), starts, sorted(found), sorted(every), 1.0 if found else max(contained.values(), default=0.0)))
            yield common.struct_rows(rows, _FIELDS)

    return scan(text)


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """``doc_id`` and the licence notices of its whole text, for every row of ``docs``.

    ``places`` are the words (from 0) at which phrases start, one entry for each phrase and place;
    ``phrase_labels`` name them. ``labels`` also has those of notices whose different words a block of
    ``BLOCK`` words contains to ``CONTAINMENT`` or more, with what ``TELLING`` asks for. ``score`` is the largest such share, 1 for a phrase
    and 0 without any. A missing text has no words.
    """
    found = licenses_of(F.col("text"), templates or order_templates(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
