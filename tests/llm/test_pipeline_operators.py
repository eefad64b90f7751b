"""The operators of the corpus pipeline against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from firstweek.llm import decontamination, language_id, line_dedup, sentencepiece_codec, simhash
from firstweek.llm.components import connected_components
from text_rows import docs_of, split_words

LINE = "A line that is long enough to count"


def dedup_lines(rows, min_chars=20, min_documents=3):
    """(doc_id, text) -> kept text, number dropped; as the operator's docstring says."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and i is not None:
                holders[key(line)].add(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def test_shared_lines_go_except_in_the_largest_id(spark):
    accented = "Ébène et Éclair, une ligne assez longue"
    texts = [
        f"{LINE}\nown one\n{LINE.upper()}",
        f"  {LINE}\t\n\nshort",
        f"{LINE}\r\n{accented}",
        accented.replace("É", "é"),
        f"{accented}\n{LINE}\n{LINE}",
        accented,
        "short\nshort",
        None,
        "",
        "\n\n",
        "x" * 5000 + "\n" + LINE,
    ]
    rows = list(enumerate(texts, 1)) + [(5, texts[4]), (5, "another text\n" + accented), (None, LINE), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string")
    kept = line_dedup.drop_shared_lines(docs)
    assert kept.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
    found = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in kept.collect()]
    assert sorted(found, key=repr) == sorted(dedup_lines(rows), key=repr)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def hits(text, items, window):
    words, hit, found = split_words(text), set(), set()
    for name, item in items:
        item = split_words(item)
        size = min(window, len(item))
        for window_words in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == window_words:
                    hit |= set(range(i, i + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1, 1_000])
def test_benchmark_passages_equal_search_by_every_window(spark, block_words):
    rng = random.Random(3)
    sequence = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, sequence(rng.randint(1, 9))) for i in range(12)] + [(12, None), (13, "..."), (14, "Ça va"), (15, "a-B c.A")]
    texts = [sequence(rng.randint(0, 40)) for _ in range(30)] + [None, "", "ça VA ça va", "!?", "A b\nC a"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs_of(spark, texts).select("doc_id", "text")
    rows = rows.withColumn("found", decontamination.benchmark_passages(rows["text"], benchmark, 5, block_words)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, n_hit, names = hits(row["text"], items, 5)
        result = row["found"]
        assert (result["n_words"], result["n_hit"], result["items"]) == (n, n_hit, names)
        assert result["contaminated"] == (n_hit > 0 and 20 * n_hit >= n)
        covered = {i for span in result["spans"] for i in range(span["start"], span["end"])}
        assert len(covered) == n_hit


def test_passages_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, "été")], "item_id long, text string")
    docs = docs_of(spark, ["É, One-two THREE! End été.", "two three four", "one two", None, ""])
    found = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark, 3).collect()}
    assert found == {1: "É, ! End .", 2: "", 3: "one two", 4: None, 5: ""}


def test_no_items_no_contamination(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    docs = docs_of(spark, ["some words", None])
    assert decontamination.drop_contaminated(docs, benchmark).count() == 2


def fingerprint(text, size=3):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints, distance):
    """(doc_id, fingerprint) -> smallest doc_id reachable, by comparing all pairs."""
    parent = {i: i for i, _ in fingerprints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in fingerprints:
        for j, b in fingerprints:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: top(i) for i, _ in fingerprints}


def test_simhash_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = ["Éa", "b", "C", "dd", "e", "f", "gg"]
    texts = [None, "", " \n", "one", "ONE", "two words", "no break space"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        texts.append("\t".join(base[:-1] + ["changed"]))
    found = simhash.near_duplicates(docs_of(spark, texts)).collect()
    expected = {i: fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == expected
    assert {r["doc_id"]: r["component_id"] for r in found} == components(list(expected.items()), 3)
    one_each = simhash.keep_one_of_each(docs_of(spark, texts))
    assert {r["doc_id"] for r in one_each.collect()} == set(components(list(expected.items()), 3).values())
    assert simhash.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = "a text that is repeated", "another one with other words", "nothing like the others here"
    rows = [(2, one), (1, one), (1, one), (None, one), (None, two), (None, two), (1, three), (None, None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, one), (None, two), (1, three), (None, None)], key=repr)


@pytest.mark.parametrize("distance", [3, 5])
def test_near_fingerprints_connect_every_near_pair(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # chains and clusters, a part of the bits always the same
        value = rng.choice(values)
        for bit in rng.sample(range(40), rng.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fp long"), distance, piece=16).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    numbered = list(enumerate(values))
    number = {v: i for i, v in numbered}
    parent = {i: i for i, _ in numbered}
    for _ in numbered:
        for a, b in links:
            i, j = number[a % 2**64], number[b % 2**64]
            parent[i] = parent[j] = min(parent[i], parent[j])
    assert parent == components(numbered, distance)


def test_components_of_chains_hubs_and_pairs(spark):
    rng = random.Random(3)
    chain = [-5, *rng.sample(range(100, 200), 20)]
    pairs = [*zip(chain, chain[1:]), *((300, n) for n in range(301, 330)), (401, 400), (400, 401), (401, 400), (500, 500)]
    expected = {n: -5 for n in chain[1:]} | {n: 300 for n in range(301, 330)} | {401: 400}
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_thresholds_follow_costs():
    costs = np.array([[0, 9, 99.0], [0, 1, 2.0], [0, 5, 50.0]])
    assert simhash.allocate(costs, 2) == [0, 2, 0]


@pytest.fixture(scope="module")
def codec():
    with open(sentencepiece_codec.default_model(), "rb") as file:
        return sentencepiece_codec.Codec(file.read())


def total_score(codec, ids):
    by_id = {i: codec.scores[p] for p, i in codec.ids.items()}
    return sum(by_id.get(i, codec.byte_score) for i in ids)


ODD_TEXTS = [
    "Hello  world \n\nx\ty ",
    "nospacesatall" * 40,
    "▁ a mark ▁▁",
    "日本語 and emoji 👍🏽 \x00",
    " " * 200 + "far" + "\n" * 50,
    "Éléphant   d'été\r\nfin",
    "a",
    "a  b",
]


def test_encoding_has_the_best_total(codec):
    for text in ["the other", "thth", "  in the end", "日x"]:
        best = {0: 0}
        padded = " " + text
        for end in range(1, len(padded) + 1):
            totals = [best[s] + codec.scores[padded[s:end]] for s in range(end) if padded[s:end] in codec.ids]
            if padded[end - 1] not in codec.ids:
                totals.append(best[end - 1] + codec.byte_score * len(padded[end - 1].encode()))
            best[end] = max(totals)
        assert total_score(codec, np.frombuffer(codec.encode(text), np.int32).tolist()) == best[len(padded)]


def test_segments_encoded_together_have_the_same_ids_as_alone(codec):
    rng = random.Random(4)
    letters = ["a", "e", "n", "t", "h", "ß", "é", "日", "龘", "𝒳", "\0", "=", "1", "the", "ing", " "]
    segments = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 20))) for _ in range(3_000)}
    codec.known.clear()
    codec.remember(segments)
    short = {s for s in segments if len(s) <= 40}
    assert codec.known.keys() == short
    assert all(codec.known[s] == codec._segment(s) for s in short)


@pytest.mark.parametrize("chunk_chars", [17, 64, 100_000])
def test_chunks_encode_as_well_as_whole_texts(spark, codec, chunk_chars):
    texts = ODD_TEXTS + ["".join(ODD_TEXTS), "".join(ODD_TEXTS), None, ""]
    docs = docs_of(spark, texts)
    encoded = sentencepiece_codec.encode_texts(docs, chunk_chars=chunk_chars)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = encoded.withColumn("decoded", sentencepiece_codec.decode_ids(encoded["token_ids"])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["decoded"] == row["text"]
        if row["text"]:
            whole = np.frombuffer(codec.encode(row["text"]), np.int32).tolist()
            assert total_score(codec, row["token_ids"]) == total_score(codec, whole)


@pytest.mark.parametrize("chunk_chars", [17, 97, 1_200])
def test_ids_do_not_depend_on_chunks(spark, codec, chunk_chars):
    rng = random.Random(8)
    words = ["the", "other", "aaaa", "banana", "nnn", "Straße", "日本", "\n", "  ", "=====", "in"]
    texts = [*ODD_TEXTS, "a" * 3_000, "ab" * 900, "=" * 2_500 + " end", "x" + " " * 1_500, "\n" * 400]
    texts += ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(400)) for _ in range(12)]
    encoded = sentencepiece_codec.encode_texts(docs_of(spark, texts), chunk_chars=chunk_chars).collect()
    assert len(encoded) == len(texts)
    for row in encoded:
        assert row["token_ids"] == np.frombuffer(codec.encode(row["text"]), np.int32).tolist()


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    vocabulary = {"en": "the and of that with from this", "de": "der und die nicht mit eine zwischen", "fr": "le est une dans pour avec être"}
    prose = lambda lang, n: " ".join(rng.choice(vocabulary[lang].split()) for _ in range(n))
    rows = [(i, prose(lang, 60), lang) for i, lang in enumerate(list(vocabulary) * 10)]
    model = language_id.learn_languages(spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    texts = [prose("en", 40), prose("de", 40), prose("fr", 300) + prose("de", 100), None, "", "12 - 7", "é"]
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs_of(spark, texts), model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["en", "de", "fr"]
    assert found[1]["languages"] == ["en"] and found[3]["languages"] == ["fr", "de"]
    assert found[3]["score"] == pytest.approx(0.73, abs=0.05)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (4, 5, 6)] == [("und", 0.0)] * 3
    assert found[7]["lang_pred"] in vocabulary
    nothing = language_id.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs_of(spark, texts), nothing).collect()} == {"und"}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    prose = lambda n: " ".join(word() for _ in range(n))
    item, clean, double = prose(20), [prose(80) for _ in range(6)], prose(200)
    texts = [*clean, double, double + " end", f"{prose(50)} {item} {prose(50)}", "1234 !!", None]
    docs_of(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"] for r in docs.collect()} == {1, 2, 3, 4, 5, 6, 7}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 3, 4, 5, 6, 7}


@pytest.mark.parametrize("lang", [None, language_id.UNKNOWN])
def test_texts_without_a_known_language_stay(spark, lang):
    docs = docs_of(spark, ["some words", "é", "1234 !!", "", None]).withColumn("lang", F.lit(lang).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}


def test_missing_languages_are_filled(spark):
    english, german = "the and of that with from this " * 9, "der und die nicht mit eine zwischen " * 9
    rows = [(1, english, "en"), (2, german, "de"), (3, english + "of", None), (4, german + "die", "und"), (5, "12 - 7", "en")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_languages_are_identified_from_every_text(spark):
    english, german = "the and of that with from this " * 9, "der und die nicht mit eine zwischen " * 9
    rows = [(i, *((english, "en") if i % 2 else (german, "de"))) for i in range(1, 21)]
    docs = spark.createDataFrame([*rows, (21, german, "en")], "doc_id long, text string, lang string")  # the last label is wrong
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {i: lang for i, _, lang in rows} | {21: "de"}


def test_shared_lines_go_whatever_other_columns_there_are(spark):
    docs = docs_of(spark, [LINE, LINE, LINE + "\nrest"]).withColumns({"n_lines": F.lit("own"), "rest": F.lit(7), "row": F.lit(8)})
    for given in (docs, docs.drop("n_chars")):
        kept = corpus_pipeline.drop_shared_lines(spark, given, "")
        assert kept.columns == given.columns
        assert {(r["doc_id"], r["text"], r["n_lines"], r["rest"]) for r in kept.collect()} == {
            (1, "", "own", 7), (2, "", "own", 7), (3, LINE + "\nrest", "own", 7)
        }


def test_digest_of_kept_text(spark, tmp_path):
    from firstweek.llm import queries

    docs_of(spark, [LINE, LINE + "\nrest", "é\n" + LINE]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["kept_sha256"] for r in queries.line_dedup_digests(spark, str(tmp_path)).collect()}
    expected = {1: "", 2: "rest", 3: "é\n" + LINE}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in expected.items()}
