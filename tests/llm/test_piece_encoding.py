"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random
import string

from sentencepiece import SentencePieceProcessor

from climate_spark.llm import piece_encoding as pe

PARTS = ["a", "the", " ", "  ", "\n", "é", "漢", "xxxxx", " " * 17, " " * 40, "aaaa", "\t", "▁", "𝄞", "'s", "ing", "ll", "lll", "----", "\x00", "<s>", "<0x0A>", "00"]


def test_ids_and_text_equal_the_library(spark, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=model), random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 60000 + "b", "=-" * 2000, "\n" * 300, "", "word " * 30000]
    texts += ["".join(rng.choices(letters, k=300_000)) for letters in (string.ascii_letters + string.digits + "+/", string.ascii_lowercase + "é漢")]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").selectExpr("*", "1 AS ids")
    rows = {r["doc_id"]: r for r in pe.encode_documents(docs, model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text)
        assert (rows[i]["ids"], rows[i]["decoded"]) == (ids, library.decode(ids)), text[:80]
    assert (rows[None]["ids"], rows[None]["n_tokens"]) == ([], 0)
    assert pe.encode_documents(docs.limit(0), model).count() == 0


def test_forgetting_chunks_changes_nothing(tokenizers):
    vocabulary = pe.PieceVocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    small, large = (pe.ChunkIds(vocabulary.encode, limit) for limit in (3, 1000))
    for chunks in (["▁one", "▁two", "▁one"], ["▁three", "▁one", "▁four", "▁five"], ["▁one"]):
        assert [x.tolist() for x in small(chunks)] == [x.tolist() for x in large(chunks)]
