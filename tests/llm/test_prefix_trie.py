"""The trie of prefixes against nested dictionaries, and slots against their promises."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from climate_spark.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(convs):
    """All nodes of {id: [(role, text)]}, by their definitions."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up():
    """Invented conversations that share starts, with equal ones, empty ones and one without turns."""
    draw, convs = random.Random(4), {3: [], 5: [("", "")], 8: [("", ""), ("", "")]}
    for c in range(10, 90):
        start = convs[draw.choice([*convs])]
        convs[c] = start[: draw.randrange(6)] + [(draw.choice("ua"), draw.choice(["hé", "ok", "why?"])) for _ in range(draw.randrange(4))]
    convs[200] = convs[201] = convs[17] + [("u", str(i)) for i in range(40)]
    return convs


@pytest.mark.parametrize(("popular", "nodes", "turns"), [(5000, 50_000, 4096), (6, 10, 3)])
def test_nodes_equal_those_of_a_plain_search(spark, monkeypatch, popular, nodes, turns):
    for name, value in (("POPULAR", popular), ("SHARD_NODES", nodes), ("SLICE_TURNS", turns)):
        monkeypatch.setattr(pt, name, value)
    convs = made_up()
    rows = [(c, i or None, r or None, t or None) for c, own in convs.items() for i, (r, t) in enumerate(own)]
    random.Random(1).shuffle(rows)
    got = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in convs] + [(10,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(convs)


def test_no_conversations_and_none_with_turns(spark):
    turns, ids = spark.createDataFrame([], SCHEMA), lambda rows: spark.createDataFrame(rows, "conv_id long")
    assert pt.prefix_trie(turns, ids([])).count() == 0
    assert [tuple(r)[:7] for r in pt.prefix_trie(turns, ids([(4,), (2,)])).collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_slots_have_no_gaps_and_notice_strangers():
    a, b = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, (2, 5000))
    slots = pt.Slots(a[:4000], b[:4000])
    assert sorted(slots(a[:4000], b[:4000]).tolist()) == list(range(4000))
    assert (slots(a[4000:], b[4000:]) == -1).all()
