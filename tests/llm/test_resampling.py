"""Drawing towards a target against a plain calculation, and checksums against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from climate_spark.llm import resampling as rs


def test_checksums_equal_zlib():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    starts = np.random.default_rng(2).integers(0, 4000, 600)
    ends = starts + np.arange(600)
    assert rs.checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def features(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(own), Counter(zlib.crc32(" ".join(own[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(own) - n + 1))


def plain(rows, targets, percent=5):
    """What the operator returns, by its definition."""
    own = {i: features(t) for i, t in rows}
    s, t = Counter(), Counter()
    for _, f in own.values():
        s.update(f)
    for x in targets:
        t.update(features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = {}
    for i, (n, f) in own.items():
        weight = sum(gain(b) * k for b, k in f.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for k, i in enumerate(able[: len(able) * percent // 100]):
        out[i][3] = k + 1
    return out


def test_draw_equals_a_plain_calculation(spark, documents, monkeypatch):
    monkeypatch.setattr(rs, "STRETCH", 50)
    draw = random.Random(3)
    vocabulary = ["Ärger", "don't", "x1", "ÉTÉ", "a-b", "ZEBRA", "日本", "12.5", "w" * 300, *(f"w{i}" for i in range(60))]
    rows = [(i, draw.choice([" ", "\n", "--"]).join(draw.choices(vocabulary, k=draw.choice([1, 2, 19, 20, 21, 90])))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "?! ..."), (1003, rows[5][1]), (1004, "many words " * 20000)]
    targets = [" ".join(draw.choices(vocabulary[:20], k=50)) for _ in range(20)] + [None]
    got = rs.resample(documents(rows), spark.createDataFrame([(t,) for t in targets], "text string"), percent=40)
    assert {r["doc_id"]: list(r)[1:] for r in got.collect()} == plain(rows, targets, 40)


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    text = " ".join(f"w{i}" for i in range(25))
    none = spark.createDataFrame([], "text string")
    got = rs.resample(documents([(3, text), (3, text), (None, text), (1, text)]), none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert rs.resample(documents([]), none).count() == 0
