"""Byte-pair encoding with a sentencepiece vocabulary, on flat arrays of many words at once.

Every round finds the best-ranked pair of neighbouring symbols in each word,
merges it in all words together and drops words in which no pair remains.
Within a word a merge may happen at all its places at once unless a piece of the
same or a better rank begins or ends with the merged one; then only the leftmost
place merges, as taking one merge after another would have it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.chunks import ChunkIds
from climate_spark.llm.staging import small_batches
from climate_spark.sources.tables import read_table

GAP = "▁"  # stands for a space inside pieces
_NONE = np.int64(1) << 40
# Chunks merged at once, few enough for their arrays to stay in the processor's cache.
BLOCK = 10_000
# Characters from which a chunk is cut where its pieces must end.
LONG = 200
_CHUNK = re.compile(r" *[^ \n]+|\n| +")


class PieceVocabulary:
    """Pieces, ranks and merges of a model with byte fallback, a leading gap and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.piece_size())
        names = [model.id_to_piece(i) for i in every]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in every]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        own = {p: i for i, p in enumerate(names) if not special[i]}
        if any(GAP in p.lstrip(GAP) or (len(p) > 1 and "\n" in p) for p in own):
            raise ValueError("pieces that cross words or lines aren't supported")
        self.size = len(names)
        # Best first; pieces of one score share a rank.
        scores = np.array([model.get_score(i) for i in every])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)

        self.char = {p: i for p, i in own.items() if len(p) == 1}
        symbol = lambda s: own.get(s, self.size + ord(s) if len(s) == 1 else None)
        pairs, self.apart = {}, np.zeros(self.size, bool)
        for p, i in own.items():
            for k in range(1, len(p)):
                left, right = symbol(p[:k]), symbol(p[k:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = i
                for part in (left, right):
                    if part is not None and part < self.size and self.rank[i] <= self.rank[part]:
                        self.apart[part] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        inside = {(ord(a) << 32) | ord(b) for p in own for a, b in pairwise(p.replace(GAP, " "))}
        self.inside = np.array(sorted(inside), np.int64)  # neighbouring characters within any piece
        self.gaps = max((len(p) for p in own if not p.strip(GAP)), default=1)
        # Whether a long run of gaps gives the longest such piece again and again, after all other merges.
        last = all(self.rank[i] == self.rank.max() for p, i in own.items() if len(p) > 1 and not p.strip(GAP))
        self.gaps_last = last and self.encode([GAP * self.gaps * 3])[0].tolist() == [own[GAP * self.gaps]] * 3

        text = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else p.replace(GAP, " ").encode() for i, p in enumerate(names)]
        text[model.unk_id()] = " ⁇ ".encode()
        self.bytes = np.array(text, object)
        self.digits = np.array([b"%d" % i for i in every], object)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges to, or -1."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks (spaces written as gaps) on end, and how many each has."""
        blocks = [self._merge(chunks[i : i + BLOCK]) for i in range(0, len(chunks), BLOCK)]
        return tuple(map(np.concatenate, zip(*blocks)))

    def _merge(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64)
        distinct, back = np.unique(points, return_inverse=True)
        sym = np.array([self.char.get(chr(c), self.size + c) for c in distinct.tolist()], np.int64)[back]
        word = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def look(at: np.ndarray) -> None:
            """Renew what symbols merge to with their right neighbours."""
            at = at[(at >= 0) & (at < len(sym) - 1)]
            piece = np.where(word[at] == word[at + 1], self._pairs(sym[at], sym[at + 1]), -1)
            to[at], rank[at] = piece, np.where(piece >= 0, self.rank[piece], _NONE)

        to, rank = np.full(len(sym), -1), np.full(len(sym), _NONE)
        look(np.arange(len(sym)))
        while len(sym):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(sym)))
            best = np.minimum.reduceat(rank, first)
            if not (best < _NONE).all():
                over = np.repeat(best == _NONE, size)
                done.append((word[over], sym[over]))
                sym, word, to, rank = sym[~over], word[~over], to[~over], rank[~over]
                size, best = size[best < _NONE], best[best < _NONE]
                if not len(sym):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            new = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])  # the leftmost place of each word
            # Of places that overlap, every second one merges.
            run = np.concatenate([[True], at[1:] != at[:-1] + 1])
            begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[new | (~self.apart[to[at]] & ((np.arange(len(at)) - begin) % 2 == 0) & ~self._mixed(to[at], word[at], new))]
            sym[at] = to[at]
            stay = np.ones(len(sym), bool)
            stay[at + 1] = False
            moved = at - np.arange(len(at))
            sym, word, to, rank = sym[stay], word[stay], to[stay], rank[stay]
            to[moved], rank[moved] = -1, _NONE
            look(np.concatenate([moved - 1, moved]))
        word, sym = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._fall_back(word[order], sym[order], len(chunks))

    def _mixed(self, to: np.ndarray, word: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Places of words whose leftmost merge isn't free to happen everywhere."""
        lead = np.maximum.accumulate(np.where(new, np.arange(len(to)), 0))
        return self.apart[to[lead]]

    def _fall_back(self, word: np.ndarray, sym: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(sym >= self.size)
        raw = [chr(c).encode() for c in (sym[odd] - self.size).tolist()]
        width = np.ones(len(sym), np.int64)
        width[odd] = [len(r) for r in raw]
        ids = np.repeat(sym, width).astype(np.int32)
        if len(odd):
            ids[np.repeat(sym >= self.size, width)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.bincount(np.repeat(word, width), minlength=n)

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that no piece crosses; none for an empty text."""
        if not text:
            return []
        found = _CHUNK.findall(" " + text.replace(GAP, " "))
        if self.gaps_last and " " * (self.gaps + 1) in text.replace(GAP, " "):
            found = [part for c in found for part in self._long_gaps(c)]
        if any(len(c) > LONG for c in found):
            found = [part for c in found for part in (self._cut(c) if len(c) > LONG else [c])]
        return found

    def _cut(self, chunk: str) -> list[str]:
        """Cut a chunk between characters that are neighbours in no piece, so that no merge can join them."""
        points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.int64)
        key = (points[:-1] << 32) | points[1:]
        at = np.minimum(np.searchsorted(self.inside, key), len(self.inside) - 1)
        ends = [0, *(np.flatnonzero(self.inside[at] != key) + 1).tolist(), len(chunk)]
        return [chunk[a:b] for a, b in pairwise(ends)]

    def _long_gaps(self, chunk: str) -> list[str]:
        """Cut full pieces of gaps off the front; the last gap may still merge with the word behind it."""
        n = (len(chunk) - len(chunk.lstrip(" ")) - 1) // self.gaps if chunk[0] == " " else 0
        return [" " * self.gaps] * n + [chunk[n * self.gaps :]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the leading gap that encoding adds."""
        raw = b"".join(self.bytes[ids].tolist())
        return raw[raw[:1] == b" " :].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[PieceVocabulary, ChunkIds]:
    vocabulary = PieceVocabulary(path)
    return vocabulary, ChunkIds(lambda chunks: vocabulary.encode([c.replace(" ", GAP) for c in chunks]))


def encode(texts: list[str | None], path: str) -> Iterator[np.ndarray]:
    """The ids of every text; none for a null or empty one."""
    vocabulary, ids_of = _loaded(path)
    chunks = [vocabulary.chunks(t or "") for t in texts]
    ids, counts = ids_of([c for own in chunks for c in own])
    ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, chunks)])]
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        yield ids[a:b]


def _run(path: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _loaded(path)
        for batch in batches:
            for part in words.slices(batch):
                n, digest, back, out = [], [], [], []
                for ids in encode(part.column("text").to_pylist(), path):
                    n.append(len(ids))
                    digest.append(hashlib.sha256(b",".join(vocabulary.digits[ids].tolist())).hexdigest())
                    text = vocabulary.decode(ids)
                    back.append(text if with_ids else hashlib.sha256(text.encode()).hexdigest())
                    if with_ids:
                        out.append(ids)
                columns = {"id": part.column("id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(digest, pa.string())}
                columns |= {"decoded": pa.array(back, pa.string()), "ids": pa.array(out, pa.list_(pa.int32()))} if with_ids else {"decoded_sha256": pa.array(back, pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_documents(docs: DataFrame, model: str, *, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids_sha256``, ``decoded`` and ``ids``.

    ``decoded`` is the text read back from the ids.  With ``with_ids`` off, its
    digest ``decoded_sha256`` stands for both.  A null text counts as empty and
    has no ids.  Other columns aren't looked at; repeated rows stay.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rest = "decoded string, ids array<int>" if with_ids else "decoded_sha256 string"
    out = rows.mapInArrow(_run(model, with_ids), f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, {rest}")
    return out.withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document; TOKENIZER_DIR names the models' folder."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), model, with_ids=False)
