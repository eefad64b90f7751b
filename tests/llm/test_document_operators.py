"""Operators on single documents and on the whole corpus, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from firstweek.llm import fingerprints, licenses, quality, queries, repeated_text, toxicity
from firstweek.llm.common import words
from text_rows import docs_of, split_words


def removed_bytes(rows, length):
    """(doc_id, copy) order -> (kept bytes, number removed), by a table of every string's first place."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone |= set(range(i, i + length))
            seen.add(data[i : i + length])
        result.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone), len(gone)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("crowd", [2, 1_000])
@pytest.mark.parametrize("repeat_ids", [False, True])
def test_repeated_text_equals_table_of_all_strings(spark, crowd, repeat_ids):
    rng = random.Random(crowd)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [prose(rng.randint(30, 200)) for _ in range(4)]
    texts = [prose(rng.randint(0, 80)) + rng.choice(passages)[rng.randint(0, 20) :] + prose(rng.randint(0, 50)) for _ in range(40)]
    texts += ["ab" * 200, "xab" * 90, "", None, texts[0], texts[3], passages[0] * 3]
    rows = list(enumerate(texts))
    if repeat_ids:
        rows += [(3, texts[3]), (3, passages[1]), (None, passages[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_text.remove_repeated_text(docs, length=40, crowd=crowd).collect()
    result = [(r["doc_id"], bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"])) for r in found]
    assert sorted(result, key=repr) == removed_bytes(rows, 40)


def test_no_documents_no_results(spark):
    none = docs_of(spark, ["x"]).limit(0)
    assert repeated_text.removal_digests(none).count() == 0
    assert fingerprints.compare_with_next(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert quality.score_quality(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0


@pytest.mark.parametrize("stretches", [1, 4, 50])
def test_edited_texts_take_the_next_document(spark, stretches):
    rng = random.Random(stretches)
    texts = ["".join(rng.choice("abcdefgh é👍") for _ in range(rng.choice([0, 1, 5, 300, 3000]))) for _ in range(30)]
    rows = [(7 * i - 40, t) for i, t in enumerate(texts)] + [(1_000, None), (1_001, texts[29])]
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string"), stretches).collect()}
    ordered = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following, row = text or "", following or "", found[doc_id]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.fingerprint(text)
        assert row["edited_fingerprint"] == fingerprints.fingerprint(edited)
        assert 0 <= row["near_next"] <= 1
        if len(text) > 1_000 and len(following) > 1_000:
            assert row["near_next"] < 0.3 < row["near_edited"] < 0.8


def test_fingerprint_does_not_depend_on_pieces(monkeypatch):
    rng = random.Random(8)
    text = "".join(rng.choice("abcdefgh ") for _ in range(5_000))
    whole = fingerprints.fingerprint(text)
    for piece in (100, 999, 2_500):
        monkeypatch.setattr(fingerprints, "_PIECE", piece)
        assert fingerprints.fingerprint(text) == whole


def test_phrases_and_notices(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["the", "by", "license", "all", "public", "word"]) for _ in range(n))
    texts = [None, "", "CC-BY", "all rights\nreserved. ALL RIGHTS RESERVED", "General Public", "rights all reserved"]
    for _ in range(60):
        parts = [filler(rng.randint(0, 70)), rng.choice(["cc by", "GNU General Public License", "All rights reserved", ""]), filler(40)]
        texts.append(" ".join(parts))
    texts += [filler(100) + " Released under the MIT License. " + filler(100), "Licensed under the Apache License, Version 2.0."]
    found = {r["doc_id"]: r for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        own, places, labels = split_words(text), [], set()
        for phrase, label in licenses.PHRASES.items():
            at = [k for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
            places += at
            labels |= {label} if at else set()
        assert (found[i]["n_words"], found[i]["places"], found[i]["phrase_labels"]) == (len(own), sorted(places), sorted(labels))
        assert labels <= set(found[i]["labels"])
    assert "mit" in found[len(texts) - 1]["labels"] and found[len(texts)]["labels"] == ["apache-2.0"]


def test_notices_are_told_from_their_neighbours(spark):
    gpl, free = "This work is licensed under the GNU {}General Public License, version {}.", "This program is free software; you can redistribute it and/or modify it under the terms of the {}."
    granted = "Permission is hereby granted, free of charge, to any person {}obtaining a copy of this software"
    expected = {
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY 4.0 by a company in Raleigh, NC.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Licensed under CC BY-SA 3.0.": ["cc-by", "cc-by-sa"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc", "cc-by-sa"],
        gpl.format("", 3): ["gpl", "gpl-3.0"],
        gpl.format("", 2): ["gpl"],
        gpl.format("", 2) + " Part 3": ["gpl"],
        gpl.format("Lesser ", 3): ["gpl"],
        free.format("GNU General Public License"): ["gpl"],
        free.format("Artistic License"): [],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache 2.0 license.": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.0.": [],
        "Licensed under the Example License, Version 2.0.": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "This Source Code Form is subject to the terms of the Example Public License.": [],
        granted.format(""): ["mit"],
        granted.format("or organization "): [],
    }
    found = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs_of(spark, list(expected))).collect()}
    assert {text: found[i] for i, text in enumerate(expected, 1)} == expected
    # Every notice has its own label, and no other than that of the family.
    own = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs_of(spark, list(licenses.NOTICES))).collect()}
    for i, label in enumerate(licenses.NOTICES.values(), 1):
        assert label in own[i] and set(own[i]) <= {label, "gpl" if "gpl" in label else "cc-by" if "cc" in label else label}


def test_block_filters_lose_no_notice():
    rng = random.Random(6)
    templates = [licenses.Template(str(k), (), tuple(rng.sample([b"a", b"b", b"c", b"d", b"e", b"f", b"g"], 5)), 4) for k in range(6)]
    index = licenses.TemplateIndex(templates)
    for _ in range(200):
        text = [rng.choice([b"a", b"b", b"c", b"d", b"e", b"f", b"g", b"h", *[b"z"] * 40]) for _ in range(rng.randint(0, 300))]
        blocks = [set(text[s : s + licenses.BLOCK]) for s in range(0, max(1, len(text)), licenses.STEP)]
        best = {k: max(len(b & set(t.ordered)) for b in blocks) / 5 for k, t in enumerate(templates)}
        assert index.matches(text)[1] == {k: share for k, share in best.items() if share >= 0.8}


def test_toxicity_ignores_who_is_mentioned(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice(["table", "river", "green", "walks", "under", "paper", "stone", "seven"]) for _ in range(20))
    # Made-up labels in which one group is mentioned mostly in insulting texts.
    rows = [(i, f"{prose()} {'you idiot' if i % 3 == 0 else ''} {'muslims' if i % 3 == 0 or i % 10 == 1 else ''}", int(i % 3 == 0)) for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.fit_toxicity(data, data)
    neutral, other, insult = f"{prose()} muslims", "table river green walks christians", f"{prose()} idiot"
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs_of(spark, [neutral, other, insult, None, ""]), scorer).collect()}
    assert [found[i]["predicted"] for i in (1, 2, 3)] == [0, 0, 1]
    assert found[4]["score"] == found[5]["score"] and 0 <= found[4]["score"] <= 1


def test_swaps_stay_within_a_group():
    assert toxicity.counterfactuals([b"a", b"woman", b"sings"]) == [[b"a", w, b"sings"] for w in (b"man", b"girl", b"boy")]
    assert toxicity.counterfactuals([b"nobody"]) == []


def auc(scores, labels):
    positive, negative = ([s for s, label in zip(scores, labels) if label == wanted] for wanted in (1, 0))
    return np.mean([[(p > n) + 0.5 * (p == n) for n in negative] for p in positive])


def test_held_out_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    toxic = queries.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    assert auc([r["score"] for r in toxic], [r["toxic"] for r in toxic]) > 0.95
    good = queries.document_quality(spark, tables).join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert auc([r["score"] for r in good], [r["quality"] for r in good]) > 0.95
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    languages = queries.document_languages(spark, tables).where("held_out").join(documents, "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in languages]) > 0.95


def test_votes_of_odd_texts():
    assert quality.votes_of(None) == quality.votes_of("\n ".encode()) > 0
    assert words(None) == [] and quality.traits(b"") == [b"empty"]


def test_different_words_are_counted_over_whole_texts():
    against = lambda words: quality.votes_of(" ".join(words).encode()) // 3**2 % 3 == 1
    passage = [f"word{i}" for i in range(1_001)]
    assert not against(passage) and against(passage * 20)
    # Long prose repeats frequent words, which is no fault.
    rng = random.Random(4)
    prose = rng.choices([f"word{i}" for i in range(50_000)], [1 / (i + 1) for i in range(50_000)], k=100_000)
    assert not any(against(prose[:n]) for n in (500, 999, 1_000, 5_000, 20_000, 100_000))
