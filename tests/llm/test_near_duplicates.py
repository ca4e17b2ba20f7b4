"""Groups of near copies against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

from climate_spark.llm import near_duplicates as nd
from climate_spark.llm.components import components
from climate_spark.llm.staging import Staging


def shingles(text, n):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs(rows, n, percent):
    """Smallest reachable id and set size of every document, from all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    low = {i: i for i in sets}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                low[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def made_up(seed=5):
    """Invented texts: chains of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(300)]
    rows, i = [], 0
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 90]))
        for _ in range(rng.choice([1, 2, 8])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((i, rng.choice([" ", "\n", " \t"]).join(words).upper() if i % 3 else " ".join(words)))
            i += 1
            base = words
    return rows + [(i, None), (i + 1, ""), (i + 2, " \n"), (i + 3, None), (i + 4, "one"), (i + 5, "ONE"), (i + 6, "x" * 50000)]


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rows = [(i, t and t.replace("É", "é").replace("W", "w")) for i, t in made_up()]
    got = found(nd.near_duplicates(documents(rows), shingle_words=4))
    assert got == all_pairs(rows, 4, 80)


def test_a_large_neighbourhood_cut_into_parts_gives_the_same_groups(documents, monkeypatch):
    monkeypatch.setattr(nd, "TOGETHER", 6)
    rows = [(i, t and t.replace("É", "é").replace("W", "w")) for i, t in made_up(6)]
    assert found(nd.near_duplicates(documents(rows))) == all_pairs(rows, 5, 80)


def test_rows_without_id_repeated_rows_and_an_empty_table(documents):
    text = "a b c d e f g h"
    out = nd.near_duplicates(documents([(None, text), (4, text), (4, text), (2, text), (9, None)])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in out) == [
        (-1, -1, True), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)]
    assert nd.near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7), (None, 3), (60, 59), (60, 59)]
    got = components(spark.createDataFrame(links, "u long, v long"), Staging(spark, "test"))
    want = {i: 10 for i in range(10, 31)} | {i: 50 for i in range(50, 61)}
    rows = [tuple(r) for r in got.collect()]
    assert dict(rows) == want and len(rows) == len(want)
