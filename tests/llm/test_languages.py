"""Out-of-place distances against a plain count, odd texts, and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter

import numpy as np

from climate_spark.llm import languages


def ranked(text):
    """The n-grams of a text by falling frequency, ties by length and letters."""
    padded = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    padded = " " + " ".join(padded.split()) + " "
    grams = Counter(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    code = lambda g: (len(g), [0 if c == " " else ord(c) + 1 for c in g])
    good = [g for g in grams if g.strip() and not (len(g) == 3 and g[1] == " ")]
    return sorted(good, key=lambda g: (-grams[g], code(g)))[: languages.TOP]


def test_distances_equal_a_plain_count(spark):
    rows = [("en", "The cat and the dog."), ("en", "the hat, the END"), ("fr", "Le chat été là"), (None, "x"), ("fr", None)]
    profiles = languages.fit_profiles(spark.createDataFrame(rows, "lang string, text string"))
    plain = {"en": ranked("The cat and the dog. the hat, the END"), "fr": ranked("Le chat été là")}
    assert {k: len(v) for k, v in profiles.items()}.keys() == plain.keys()
    texts = ["the cat été", "là là", "", None, "123 !?", "zz", "the " * 50000]
    lang, score = languages.nearest(texts, profiles)
    for text, got, own in zip(texts, lang, score):
        mine = ranked(text or "")
        if not mine:
            assert (got, own) == ("und", 0)
            continue
        far = {k: sum(abs(p.index(g) - i) if g in p else languages.TOP for i, g in enumerate(mine)) for k, p in plain.items()}
        assert far[got] == min(far.values())
        assert np.isclose(own, 1 - min(far.values()) / (len(mine) * languages.TOP))


def test_held_out_documents_and_odd_tables(spark, data_dir, documents):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = languages.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held) > 0
    clash = documents([(1, "hello")]).selectExpr("*", "5 AS score", "'x' AS lang_pred")
    assert [r["lang_pred"] for r in languages.identify(clash, {}).collect()] == ["und"]
    assert languages.fit_profiles(documents([])) == {}
