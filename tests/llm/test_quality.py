"""Measures against a plain count, and the verdict on texts unlike the trusted ones."""

from __future__ import annotations

import random
import re
from collections import Counter

from climate_spark.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if x.split()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_measures_and_verdict(spark, documents):
    good = [f"the cat number {i} sat on the mat and looked at the dog near the old house {i % 7}" for i in range(60)]
    junk = [" ".join(f"w{i}{k}***" for k in range(20)) for i in range(20)]
    odd = [None, "", " \n\t", "a b c d", "a b c d e " * 3, "é ü\n\né ü\n \x0b\n", "one\n" * 30, "x y " * 20000, good[0]]
    texts = good + junk + odd
    docs = documents([*enumerate(texts), (None, good[0])]).selectExpr("*", "1 AS n_words", "true AS kept")
    trusted = spark.createDataFrame([(i,) for i in (*range(60), None, 9999)], "doc_id long")
    rows = {r["doc_id"]: r for r in quality.rate(docs, quality.fit_log_ratios(docs, trusted)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        own = plain(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == own, text
        assert r["base_failed"] == (own[0] < 10 or 100 * own[4] > 20 * own[0])
    assert all(rows[i]["kept"] for i in (*range(60), len(texts) - 1, None))
    assert not any(rows[i]["kept"] for i in range(60, 80))


def test_without_trusted_documents_only_the_measures_decide(spark, documents):
    docs = documents([(1, "one two three four five six seven eight nine ten"), (2, "short")])
    ratios = quality.fit_log_ratios(docs, spark.createDataFrame([], "doc_id long"))
    assert {r["doc_id"]: r["kept"] for r in quality.rate(docs, ratios).collect()} == {1: True, 2: False}
    assert quality.rate(documents([]), ratios).count() == 0


def test_large_groups_of_clean_near_copies_stay(spark, documents):
    # Made up for the test: prose of few words, and near copies of one text without any label.
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghiklmnoprstuvwy", k=draw.randint(3, 9))) for _ in range(60)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    texts = [" ".join(prose(80)) for _ in range(800)]
    first = prose(80)
    for _ in range(400):
        copy = list(first)
        copy[draw.randrange(80)] = draw.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(first)] * 2
    docs = documents([*enumerate(texts)])
    ratios = quality.fit_log_ratios(docs, spark.range(400).withColumnRenamed("id", "doc_id"))
    kept = {r["doc_id"] for r in quality.rate(docs, ratios).where("kept").collect()}
    assert kept == set(range(len(texts)))


def test_near_copies_weigh_as_one_document_at_every_size(spark, documents):
    # Made up for the test, in three scripts.
    draw = random.Random(7)
    for letters in ("abcdefghiklmnoprstuvwy", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзиклмнопрстуфхцчшыя"):
        word = lambda: "".join(draw.choices(letters, k=draw.randint(3, 9)))
        first = [word() for _ in range(100)]
        for n in (2, 30, 1500):
            copies = [" ".join([*first[:k], word(), *first[k + 1 :]]) for k in draw.choices(range(100), k=n)]
            others = [" ".join(word() for _ in range(100)) for _ in range(20)]
            docs = documents([*enumerate(copies + others)]).selectExpr("text", "doc_id AS _key")
            weights = {r["_key"]: r["weight"] for r in quality.copy_weights(docs).collect()}
            assert weights.keys() == set(range(n))
            assert 0.9 < sum(weights.values()) < 1.5
