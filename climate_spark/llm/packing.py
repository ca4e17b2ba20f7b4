"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Pieces go largest first, each into the sequence that can
hold it under every capacity and has the smallest weighted norm of what would
remain.  Only documents longer than a sequence are cut.

Pieces are dealt at random into groups that one task packs.  Each group ends
with about one sequence that isn't full, so the groups' size, not their number,
decides how much room is lost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.chunks import WordIds
from climate_spark.llm.staging import Staging, small_batches
from climate_spark.sources.tables import read_table

GROUP_PIECES = 20_000
# Weights of tokens, documents and attention cost in the norm of the remaining room.
WEIGHTS = (1.0, 0.001, 0.001)
# Letters of ASCII, and marks that often end a word.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK[[ord(c) for c in ",.;:!?"]] = True
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        parts = [chunks[i : i + 100] for i in range(0, len(chunks), 100)]
        for part, found in zip(parts, tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
            begin = np.cumsum([0, *(len(c) + 1 for c in part)])
            ids.append(np.array(found.ids, np.int32))
            own = np.array([a for a, _ in found.offsets], np.int64)
            counts.append(np.bincount(np.searchsorted(begin, own, "right") - 1, minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    return WordIds(encode)


def token_ids(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of every text by the word tokenizer in ``path``, which drops white space, then ``end_id``."""
    data, at = words.buffers(texts)
    starts, ends, first = words.words(data, at)
    # The tokenizer parts a letter from a mark after it anyway, and words without marks are fewer.
    marks = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    marks = marks[ends[np.searchsorted(starts, marks) - 1] > marks]  # not those that begin another text
    first = first + np.searchsorted(marks, at)
    starts, ends = np.sort(np.concatenate([starts, marks])), np.sort(np.concatenate([ends, marks]))
    ids, counts = _word_tokenizer(path)(data, starts, ends)
    cuts = np.concatenate([[0], np.cumsum(counts)])[first]
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        yield np.append(ids[a:b], np.int32(end_id))


def _cut(path: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                row, piece, start, length, crc = [], [], [], [], []
                for k, ids in enumerate(token_ids(part.column("text"), path, end_id)):
                    for n, a in enumerate(range(0, len(ids), size)):
                        own = ids[a : a + size]
                        row.append(k)
                        piece.append(n)
                        start.append(a)
                        length.append(len(own))
                        crc.append(zlib.crc32(own.astype("<u4").tobytes()))
                columns = [part.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.int64()) for x in (start, length, crc))], ["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset of every piece.  A piece has its length, one document and its length squared."""
    full = np.array(capacities, float)
    weights = np.array(WEIGHTS) / full**2
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths.min()) if len(lengths) else 0
    left, name = np.zeros((3, 64)), np.zeros(64, np.int64)
    n = made = 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in order.tolist():
        size = int(lengths[i])
        need = np.array([size, 1, size * size], float)
        rest = left[:, :n] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            b = int(fits[np.argmin(weights @ rest[:, fits] ** 2)])
        else:
            if n == left.shape[1]:
                left, name = np.concatenate([left, left], axis=1), np.concatenate([name, name])
            b, name[n] = n, made
            left[:, b] = full
            n, made = n + 1, made + 1
        sequence[i], offset[i] = name[b], capacities[0] - left[0, b]
        left[:, b] -= need
        if left[0, b] < smallest or left[1, b] < 1 or left[2, b] < smallest**2:  # nothing fits any more
            n -= 1
            left[:, b], name[b] = left[:, n], name[n]
    return sequence, offset


def _pack(capacities: tuple[int, int, int]):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacities)
        first = int(group["group"].iloc[0]) << 32
        return group.drop(columns="group").assign(sequence_id=first + sequence, offset=offset)

    return run


def pack(
    docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", tokens: int = 4096,
    documents: int | None = None, attention: int | None = None, end_id: int = 1,
) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Every document ends with ``end_id``, so a null or empty text is one token
    long.  ``documents`` and ``attention`` bound a sequence's pieces and the sum
    of their squared lengths; by default only ``tokens`` does.  A piece that costs
    more than ``attention`` by itself has a sequence of its own.  Repeated rows are
    packed each, and rows without an id as well.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = Staging(spark, "packing").keep(rows.mapInArrow(_cut(tokenizer, end_id, tokens), f"id {kind}, {PIECE_COLUMNS}"))
    groups = pieces.count() // GROUP_PIECES + 1
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "length", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(_pack((tokens, documents or tokens, attention or tokens**2)), f"id {kind}, {PIECE_COLUMNS}, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in sequences of at most 4096 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path)
