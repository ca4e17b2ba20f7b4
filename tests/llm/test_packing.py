"""Packed pieces against the tokenizer's own ids, and the capacities of best fit."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from climate_spark.llm import packing, words
from climate_spark.llm.chunks import WordIds


def test_pieces_cover_documents_and_fill_sequences_without_gaps(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = [None, "", "It's  ÉTÉ\tnow\n<|endoftext|>", "end", ".start, e.g. a.b,c!?", "a", "?", *(f"word{i} here***\x1cand " * (i % 90) for i in range(300))]
    docs = documents([*enumerate(texts), (None, "no id"), (None, "no id")]).selectExpr("*", "1 AS piece", "2 AS length", "3 AS id")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, tokens=64).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        cuts = [ids[a : a + 64] for a in range(0, len(ids), 64)]
        assert sorted(pieces[i]) == [(k, 64 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)]
    assert len(pieces[None]) == 2
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(n for own in places.values() for _, n in own)
    assert len(places) <= 1.02 * total / 64 + 1
    assert packing.pack(documents([]), path).count() == 0


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 101, 2000)
    sequence, offset = packing.best_fit(lengths, (100, 3, 10_000))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000
    plain, _ = packing.best_fit(lengths, (100, 100, 10_000))
    assert plain.max() + 1 <= 1.01 * lengths.sum() / 100 + 1


def test_attention_cost_refuses_what_tokens_allow():
    # 60 + 40 tokens fit, but not their squares; a piece of 90 costs too much for any company.
    sequence, offset = packing.best_fit(np.array([60, 40, 90, 5]), (100, 100, 5000))
    assert len({sequence[0], sequence[1], sequence[2]}) == 3 and sequence[3] != sequence[2]
    assert offset[:3].tolist() == [0, 0, 0]


def test_words_that_share_a_hash_end_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(WordIds, "SLOTS", 4)
    ids = WordIds(lambda fresh: (np.array([int(w) for w in fresh for _ in w], np.int32), np.array([len(w) for w in fresh])), limit=60)
    for lot in (range(50), range(40, 120), range(50)):
        data, at = words.buffers(pa.array([" ".join(map(str, lot))]))
        starts, ends, _ = words.words(data, at)
        found, counts = ids(data, starts, ends)
        assert found.tolist() == [i for i in lot for _ in str(i)] and counts.tolist() == [len(str(i)) for i in lot]
