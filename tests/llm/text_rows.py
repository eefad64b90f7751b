"""Small made-up documents, and words as the text operators take them."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, first_id=1):
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
