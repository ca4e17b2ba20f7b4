"""Scoring texts with a trigram model of the corpus, kept in tries that tasks share out among them.

Documents are dealt into blocks.  A block sends each distinct word, pair and triple
of words once to the shard that owns it, with its count in training texts.  A triple
belongs with its first two words, so the pairs that begin with a frequent word are
spread over all shards.  A shard adds up the counts of all blocks, builds the trie of
its pairs and their successors and answers every block.  The block then scores its
documents.  No task holds the whole model.

A word's probability mixes the share of its count after the two words before it,
that after the one word before it and its own discounted share; unseen words get what discounting takes away.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.ngram_trie import Trie, probability
from climate_spark.llm.staging import small_batches
from climate_spark.sources.tables import read_table

# Text that one task holds with all its n-grams, and text for each shard of the model.
BLOCK_BYTES, SHARD_BYTES = 14 << 20, 16 << 20
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for what is before its first word
START = np.uint64(0xC2B2AE3D27D4EB4F)  # stands for the pair of words before a text's first word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text closed by END, and where each text begins."""
    tokens, begins, n = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in words.slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        data, at = words.buffers(part.column("text"), lower=True)
        starts, ends, first = words.words(data, at)
        begin = first + np.arange(len(first))
        out = np.full(begin[-1], END)
        stay = np.ones(len(out), bool)
        stay[begin[1:] - 1] = False
        out[stay] = words.hashes(data, starts, ends)
        tokens.append(out)
        begins.append(begin[1:] + n)
        n += len(out)
    return np.concatenate(tokens), np.concatenate(begins)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])
    for batch in batches:
        for part in words.slices(batch):
            more, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            word, back = np.unique(np.concatenate([word, more]), return_inverse=True)
            n = np.bincount(back, np.concatenate([n, counts]), len(word)).astype(np.int64)
            if len(word) > 1_000_000:
                yield rows()
                word, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    yield rows()


def _squeezed(data: bytes) -> bytes:
    """The bytes compressed, behind their length.  Texts and small numbers take far less disk so than by Spark's own compression."""
    return len(data).to_bytes(8, "little") + (pa.compress(data, codec="zstd", asbytes=True) if data else b"")


def _restored(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""


def _squeeze_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("")
        texts = pa.array([_squeezed(x.as_buffer().to_pybytes()) for x in texts], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _texts(table: pa.Table) -> pa.Array:
    """The whole texts of a block."""
    return pa.array([_restored(x) for x in table.column("text").to_pylist()], pa.binary()).view(pa.string())


def _packed(values: np.ndarray) -> bytes:
    """The first byte of every value, then the second of each and so on, which compresses far better."""
    return _squeezed(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(_restored(data.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their distances."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


class _Grams:
    """Distinct words, pairs and triples of a block with their training counts, and those that every token ends.

    All are sorted by key.  A triple's key is the place of its first two words
    among the pairs and half the hash of its last, so it stands with its pair.
    """

    def __init__(self, table: pa.Table):
        token, self.begin = _tokens(_texts(table))
        texts_trained = table.column("trained").to_numpy()
        trained = np.repeat(texts_trained, np.diff(self.begin))
        self.word, word_of = np.unique(token, return_inverse=True)
        self.word_of = word_of.astype(np.int32)
        self.word_count = np.bincount(word_of, trained, len(self.word)).astype(np.uint32)
        del word_of

        # Every text ends with END, so the token before a text's first word is END too.
        # 56 bits tell pairs apart.
        pair = np.append(words.mix(words.mix(np.roll(token, 1)) + token), START) & ~np.uint64(0xFF)
        self.pair, pair_of = np.unique(pair, return_inverse=True)
        del pair
        start, self.pair_of = pair_of[-1], pair_of[:-1].astype(np.int32)
        self.pair_count = np.bincount(pair_of[:-1], trained, len(self.pair)).astype(np.uint32)
        self.pair_count[start] = texts_trained.sum()
        del pair_of

        self.context_of = np.roll(self.pair_of, 1)
        self.context_of[self.begin[:-1]] = start
        triple, triple_of = np.unique((self.context_of.astype(np.uint64) << np.uint64(32)) | (token >> np.uint64(32)), return_inverse=True)
        self.triple_of = triple_of.astype(np.int32)
        self.triple_count = np.bincount(triple_of, trained, len(triple)).astype(np.uint32)
        self.successor = triple.astype(np.uint32)
        self.fan = np.bincount((triple >> np.uint64(32)).astype(np.int64), minlength=len(self.pair)).astype(np.uint32)

    def parts(self, shards: int) -> Iterator[tuple[int, slice, slice, slice]]:
        """For every shard where its words, pairs and triples lie in this block; a shard owns a range of keys."""
        cuts = []
        for keys in (self.word, self.pair):
            shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
            cuts.append(np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64)))
        cuts.append(np.append(0, np.cumsum(self.fan, dtype=np.int64))[cuts[1]])
        for s in np.flatnonzero((np.diff(cuts[0]) > 0) | (np.diff(cuts[1]) > 0)).tolist():
            yield s, *(slice(c[s], c[s + 1]) for c in cuts)


ASKED = ("words", "word_counts", "pairs", "pair_counts", "fans", "successors", "triple_counts")
ANSWERED = ("word_counts", "pair_codes", "triple_codes")


def _messages(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = [("block", pa.int64()), ("shard", pa.int64()), *((x, pa.binary()) for x in names)]
    return pa.table([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), kinds)], schema=pa.schema(kinds))


def _ask(shards: int):
    def run(table: pa.Table) -> pa.Table:
        grams, block = _Grams(table), table.column("block")[0].as_py()
        return _messages([
            (block, shard, _packed_keys(grams.word[w]), _packed(grams.word_count[w]), _packed_keys(grams.pair[p]), _packed(grams.pair_count[p]),
             _packed(grams.fan[p]), _packed(grams.successor[t]), _packed(grams.triple_count[t]))
            for shard, w, p, t in grams.parts(shards)
        ], ASKED)

    return run


def _own_weight(count: np.ndarray) -> np.ndarray:
    """Weight of the shorter context's share after a context seen ``count`` times."""
    return np.where(count > 0, 1 / (1 + np.asarray(count, float) ** 0.1), 1.0)


def _answer(n: int):
    def run(table: pa.Table) -> pa.Table:
        get = lambda name: [_unpacked(x, np.uint32) for x in table.column(name)]
        asked = [_unpacked_keys(x) for x in table.column("words")]
        word, back = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(back, np.concatenate(get("word_counts")), len(word)).astype(np.int64)
        counts = [_packed(total[np.searchsorted(word, w)]) for w in asked]

        pairs, fans, successors = [_unpacked_keys(x) for x in table.column("pairs")], get("fans"), get("successors")
        pair, back = np.unique(np.concatenate(pairs), return_inverse=True)
        seen = np.bincount(back, np.concatenate(get("pair_counts")), len(pair))
        # Only what training texts hold goes into the trie.
        rank = np.cumsum(seen > 0) - 1
        count = np.concatenate(get("triple_counts"))
        own = count > 0
        key = (rank[np.repeat(back, np.concatenate(fans))][own].astype(np.uint64) << np.uint64(32)) | np.concatenate(successors)[own]
        count = count[own]
        key, back = np.unique(key, return_inverse=True)
        count = np.bincount(back, count, len(key))
        del back, own, rank
        pair, seen = pair[seen > 0], seen[seen > 0]
        of = (key >> np.uint64(32)).astype(np.int64)
        share = ((1 - _own_weight(seen)) / np.maximum(seen, 1))[of] * count

        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(pair, seen / max(n, 1), of, key.astype(np.uint32), share, folder)
            del key, of, share, count
            rows = []
            for block, shard, c, *ask in zip(table.column("block").to_pylist(), table.column("shard").to_pylist(), counts, pairs, fans, successors):
                rows.append((block, shard, c, *(_packed(x) for x in trie.look_up(*ask))))
            del trie
        return _messages(rows, ANSWERED)

    return run


def _score(shards: int, n: int, distinct: int, once: int):
    discount = min(once / max(distinct, 1), 0.9)

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(table)
        count = np.zeros(len(grams.word), np.int64)
        pair, triple = np.zeros(len(grams.pair), np.uint16), np.zeros(len(grams.successor), np.uint16)
        place = {s: i for i, s in enumerate(answers.column("shard").to_pylist())}
        for shard, w, p, t in grams.parts(shards):
            for out, name, at in zip((count, pair, triple), ANSWERED, (w, p, t)):
                out[at] = _unpacked(answers.column(name)[place[shard]], out.dtype)

        own = np.where(count > 0, count - discount, discount * distinct) / n if n else np.ones(len(count))
        before, token = np.roll(grams.word_of, 1), grams.word_of
        seen = probability(pair) * n
        weight = _own_weight(count)
        after_one = ((1 - weight) / np.maximum(count, 1))[before] * seen[grams.pair_of] + weight[before] * own[token]
        log = np.log10(probability(triple)[grams.triple_of] + _own_weight(seen)[grams.context_of] * after_one)
        base = np.log10((count + 0.5) / (n + 0.5 * (distinct + 1)))[token]
        add = lambda x: np.add.reduceat(x, grams.begin[:-1])
        return pa.table({
            "id": table.column("id"), "n_tokens": np.diff(grams.begin), "n_known": add((count > 0)[token].astype(np.int64)),
            "base_score": add(base), "score": add(log),
        })

    return run


def score_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", trained_col: str = "trained") -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score and score, both log10.

    The model learns from rows whose ``trained_col`` is true.  A-Z count as lower
    case; every text ends with a token of its own, so a null or empty text has
    one.  ``base_score`` takes words for independent, with half a count added to
    each.  Rows without id and repeated rows are scored each.  Words are told
    apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(trained_col, F.lit(False)).alias("trained"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.where("trained").select("text").mapInArrow(_count_words, "word long, n long")
    vocabulary = counted.groupBy("word").agg(F.sum("n").alias("n"))
    n, distinct, once = vocabulary.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(size // BLOCK_BYTES + 1)))
    blocks = blocks.mapInArrow(_squeeze_texts, f"id {kind}, text binary, trained boolean, block long")
    binary = lambda names: ", ".join(["block long, shard long", *(f"{x} binary" for x in names)])
    asked = blocks.groupBy("block").applyInArrow(_ask(shards), binary(ASKED))
    answers = asked.groupBy("shard").applyInArrow(_answer(n or 0), binary(ANSWERED))
    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(shards, n or 0, distinct, once), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n or 0).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    return score_texts(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
