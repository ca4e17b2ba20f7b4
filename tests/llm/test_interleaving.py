"""Shards of equal size and mixture."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from climate_spark.llm import interleaving


def test_every_shard_has_the_mixture_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(interleaving, "SLICE_ROWS", 50)
    rows = [(i, f"té {i}", "big" if i % 3 else f"s{i % 5}") for i in range(1000)]
    rows += [(2000, None, None), (2001, "", None), (2001, "", None), (None, "x", "big"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as shard", "2 as slice")
    out = interleaving.interleave(docs, 7, seed=3).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(c[k] for k in range(7)) - min(c[k] for k in range(7)) <= 4 for c in mixture.values())
    again = interleaving.interleave(docs.repartition(5), 7, seed=3).collect()
    key = lambda r: str(tuple(r))
    assert sorted(map(key, out)) == sorted(map(key, again))


def test_an_empty_table_gives_no_rows(documents):
    assert interleaving.interleave(documents([]), 4).count() == 0
