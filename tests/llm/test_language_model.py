"""Counts and base scores against plain Python, model scores against the same formula without a trie."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from climate_spark.llm import language_model as lm
from climate_spark.llm.ngram_trie import EliasFano


def test_successor_search_equals_a_sorted_array(tmp_path):
    rng = np.random.default_rng(4)
    for top in (50, 10**6, 2**63):
        values = np.sort(rng.integers(0, top, 700, dtype=np.uint64))
        sequence = EliasFano(values, str(tmp_path), str(top))
        ask = np.concatenate([values, rng.integers(0, top, 700, dtype=np.uint64), np.array([0, top], np.uint64)])
        at, same = sequence.successor(ask)
        assert (at == np.searchsorted(values, ask)).all() and (same == np.isin(ask, values)).all()
        few, _ = sequence.successor(ask[:2])
        assert (few == np.searchsorted(values, ask[:2])).all()
        assert (sequence[np.arange(700)] == values).all()


def test_scores_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 2000)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "cat", "SAT", "é", "on", *(f"w{i}" for i in range(60))], [60, 9, 9, 5, 5] + [1] * 60, k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", " \n", "unheard of words", "x" * 30000]
    docs = [(i, t, i % 5 != 1) for i, t in enumerate(texts)] + [(None, "the cat", None)]
    token = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""]
    one, two, three, context = Counter(), Counter(), Counter(), Counter()
    for _, t, trained in docs:
        if trained:
            own = token(t)
            one.update(own)
            two.update(zip([""] + own, own))
            three.update(zip(["", ""] + own, [""] + own, own))
            context.update(zip(["", ""] + own, [""] + own[:-1]))
    n, v = sum(one.values()), len(one)
    d = min(sum(c == 1 for c in one.values()) / v, 0.9)

    def model(before, a, b):
        c = context[before, a]
        w = 1 / (1 + c ** 0.1) if c else 1
        return w * after_one(a, b) + ((1 - w) * three[before, a, b] / c if c else 0)

    def after_one(a, b):
        own = (one[b] - d if one[b] else d * v) / n
        w = 1 / (1 + one[a] ** 0.1) if one[a] else 1
        return w * own + ((1 - w) * two[a, b] / one[a] if one[a] else 0)

    got = {r["doc_id"]: r for r in lm.score_texts(spark.createDataFrame(docs, "doc_id long, text string, trained boolean")).collect()}
    assert len(got) == len(docs)
    for i, t, _ in docs:
        own, r = token(t), got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(one[w] > 0 for w in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((one[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert abs(r["score"] - sum(math.log10(model(*x)) for x in zip(["", ""] + own, [""] + own, own))) < 2e-4 * len(own)


def test_shuffled_texts_and_counts_are_compressed_without_loss():
    texts = ["the cat sat on the mat " * 50, None, "", "é\x00"]
    sent = pa.Table.from_batches(lm._squeeze_texts(iter([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])])))
    assert sent.nbytes < 200
    assert lm._texts(sent).to_pylist() == [t or "" for t in texts]
    counts = np.array([1, 1, 2, 1, 3] * 2000, np.uint32)
    assert len(lm._packed(counts)) < 1000
    assert (lm._unpacked(pa.scalar(lm._packed(counts)), np.uint32) == counts).all()


def test_an_empty_table_and_one_without_training_texts(documents):
    assert lm.score_texts(documents([]).selectExpr("*", "true AS trained")).count() == 0
    assert [r["score"] for r in lm.score_texts(documents([(1, "a b")]).selectExpr("*", "false AS trained")).collect()] == [0.0]
