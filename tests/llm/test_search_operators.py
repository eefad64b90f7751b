"""Near spellings, similar documents and hard negatives against plain Python versions, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from firstweek.llm import hard_negatives as mining
from firstweek.llm import jaccard_groups, spelling
from text_rows import docs_of

# --- spellings ----------------------------------------------------------------------------------


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, min_chars, min_count, dominance=2):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_chars and k >= min_count}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    form = {w: min(o, key=lambda x: (-n[x], x)) for w, o in near.items() if o}
    form = {w: o for w, o in form.items() if n[o] >= dominance * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, k, len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w, k in n.items()}


def test_spellings_match_a_plain_version(spark):
    rng = random.Random(3)
    # made up: few letters, so that near words and long chains of forms are common
    words = ["".join(rng.choice("abgàÉz") for _ in range(rng.randint(2, 6))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(250)], k=60)) for _ in range(60)]
    texts += [None, "", "12 œuf—Straße’s ÷×", "Straße STRAßE strasse straße strase", "x" * 70 + " " + "x" * 71, texts[0]]
    docs = docs_of(spark, texts).withColumnRenamed("source", "word").withColumnRenamed("lang", "n")
    for min_chars, min_count in [(1, 1), (3, 2)]:
        found = spelling.spelling_variants(docs, min_chars, min_count)
        assert {tuple(r) for r in found.collect()} == variants(texts, min_chars, min_count)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


# --- similar documents --------------------------------------------------------------------------


def word_sets(texts, size):
    sets = []
    for text in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").strip(" \t\n\x0b\x0c\r")
        words = re.split("[ \t\n\x0b\x0c\r]+", words) if words else []
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return sets


def groups(ids, sets, percent):
    smallest = {i: i for i in range(len(ids))}
    linked = [
        (a, b)
        for a, b in itertools.combinations(range(len(ids)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in ids:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b], key=lambda i: ids[i])
    return sorted((ids[i], len(sets[i]), ids[smallest[i]]) for i in range(len(ids)))


@pytest.mark.parametrize("piece", [jaccard_groups.PIECE, 60])
def test_similar_documents_match_all_pairs(spark, piece):
    rng = random.Random(5)
    passage = " ".join(f"common{k}" for k in range(12))
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", "É é", "é é"]
    for k in range(14):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([6, 12, 30, 60]))]
        for _ in range(rng.choice([1, 2, 6])):  # near copies, some at the limit
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            texts.append(" ".join(copy + ["end"] * rng.randint(0, 2)))
            texts.append(passage + " " + " ".join(copy[:4]))
    texts += [passage, passage.upper(), texts[9] + " " + "long " * 300]
    ids = list(range(500, 500 - len(texts), -1))
    rows = [(i, t, 1, "clash") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, key string").repartition(5)
    for size, percent in [(5, 80), (2, 60)]:
        found = jaccard_groups.similar_documents(docs, size, percent, piece)
        assert sorted(map(tuple, found.collect())) == groups(ids, word_sets(texts, size), percent)


def test_similar_documents_pick_texts_without_moving_them(spark, monkeypatch):
    """Sets are made where their texts are read, even if nothing is small enough to be broadcast by default."""
    plans, staged = {}, jaccard_groups.staged

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(jaccard_groups, "staged", noted)
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i j k l")], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jaccard_groups.similar_documents(docs).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.component_id for r in found} == {1}
    assert "BroadcastHashJoin" in plans["shingle-sets"] and "SortMergeJoin" not in plans["shingle-sets"]


def joined_rows(plan):
    """Rows that each join below ``plan`` has made."""
    made = [plan.metrics().apply("numOutputRows").value()] if "Join" in plan.nodeName() else []
    children = plan.children()
    return made + [n for k in range(children.size()) for n in joined_rows(children.apply(k))]


@pytest.mark.parametrize("fewest", [3, 2])
def test_differing_copies_of_one_text_are_not_paired_with_each_other(spark, monkeypatch, fewest):
    """Each copy is similar to the text or to nothing, so rows grow with the copies, not with their pairs."""
    rng, copies = random.Random(8), 150
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words)]
    for k in range(copies):  # made up: two to four words of each copy are its own, so any two copies are far apart
        copy = list(words)
        for at in rng.sample(range(5, 95, 6), fewest + k % 2):
            copy[at] = f"own{k}"
        texts.append(" ".join(copy))
    seen, across = [], jaccard_groups._across_groups
    monkeypatch.setattr(jaccard_groups, "_across_groups", lambda *args: seen.append(across(*args)) or seen[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_groups.similar_documents(docs)
    assert sorted(map(tuple, found.collect())) == groups(range(len(texts)), word_sets(texts, 5), 80)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for links in seen:
            links = links.select("a", "b")
            links.collect()
            assert max(joined_rows(links._jdf.queryExecution().executedPlan())) < 30 * copies
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_similar_documents_of_odd_rows(spark):
    text = "a text that two rows without an id and one with an id have"
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "another text of the same id, that stands alone"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_groups.similar_documents(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == Counter(
        {(None, 10, 7): 2, (7, 10, 7): 2, (7, 5, 7): 1, (None, 1, None): 1, (None, 0, None): 1}
    )
    assert jaccard_groups.similar_documents(docs.limit(0)).count() == 0


# --- hard negatives -----------------------------------------------------------------------------


def mined(rows, every, positives=5, negatives=3):
    """The docstring's rule, with whole numbers of any size."""
    good = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and good(v)]
    result = []
    for a, (anchor, label, vector) in enumerate(rows):
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, own) for b, (i, own, v) in enumerate(rows) if a != b]
        for score, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            window = sorted(s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score)
            result += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(window[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("block_rows", [7, mining.BLOCK_ROWS])
def test_hard_negatives_match_a_plain_version(spark, block_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = []
    for i in range(160):
        vector = (centres[i % 4] + rng.normal(size=6) * 0.6).round(1).astype(np.float32).tolist()
        rows.append((i, int(rng.integers(0, 3)), vector))
    rows += [rows[10], rows[20], (200, 1, rows[3][2]), (201, 2, rows[3][2]), (210, 0, [0.0] * 6), (220, 1, rows[5][2][:4]), (230, 2, [])]
    rows += [(None, 1, rows[1][2]), (240, None, rows[1][2]), (250, 1, None), (260, 1, [1.0, None]), (270, 1, [float("nan")] * 6)]
    rows += [(280, 1, [float("inf")] * 6), (290, 2, [3000.0, -2000.0, 0.5, 1.0, 1.0, 1.0]), (300, 1, [2999.0, -2100.0, 0.5, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(3)
    found = mining.hard_negatives(table, every=10, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == mined(rows, 10)
    assert mining.hard_negatives(table.limit(0)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in [(2, 3), (3, 2), (5, 2)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = mining.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
