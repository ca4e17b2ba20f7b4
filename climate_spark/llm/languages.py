"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams (one to three letters, words
set apart by gaps) by rank.  A document belongs to the language whose profile
its own ranking fits best: the out-of-place distance sums how far each of its
most frequent n-grams stands from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spark.llm import words
from climate_spark.llm.staging import small_batches
from climate_spark.sources.tables import read_table

TOP = 300
UNKNOWN = "und"
# Below this score a text fits no profile.  Clean texts of a learned language reach 0.44 from five words on; most
# texts in other languages stay below 0.33, and so do dumps of a few hundred characters.
LEAST_SCORE = 0.35
# A key holds three letters of 16 bits and the n-gram's length; the text's number stands above it.
_TEXT_BIT = np.int64(50)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its 16-bit letter code, 0 for what isn't a letter."""
    points = np.arange(0x110000)
    alpha = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(alpha, points % 65535 + 1, 0).astype(np.int64)


def _grams(texts: list[str | None], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys (the text's ``group`` above the n-gram) and how often each occurs."""
    low = [f" {t.lower()} " if t else " " for t in texts]
    code = _letters()[np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(group.astype(np.int64) << _TEXT_BIT, [len(t) for t in low])
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (text[1:] != text[:-1])
    code, text = code[keep], text[keep]
    one = code > 0
    two = (text[1:] == text[:-1]) & (one[1:] | one[:-1])
    three = (text[2:] == text[:-2]) & one[1:-1]
    pair = (code[:-1] << 16) | code[1:]
    keys = np.concatenate([
        (text | code | (np.int64(1) << 48))[one],
        (text[1:] | pair | (np.int64(2) << 48))[two],
        (text[2:] | (pair[:-1] << 16) | code[2:] | (np.int64(3) << 48))[three],
    ])
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, summed over the whole task."""
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        lang = pa.array(list(names), pa.string()).take(pa.array(keys >> _TEXT_BIT))
        return pa.RecordBatch.from_arrays([lang, pa.array(keys & ((1 << 50) - 1)), pa.array(counts)], ["lang", "gram", "n"])

    for batch in batches:
        for part in words.slices(batch):
            group = np.array([names.setdefault(x, len(names)) for x in part.column("lang").to_pylist()], np.int64)
            more, n = _grams(part.column("text").to_pylist(), group)
            both, back = np.unique(np.concatenate([keys, more]), return_inverse=True)
            keys, counts = both, np.bincount(back, np.concatenate([counts, n]), len(both)).astype(np.int64)
            if len(keys) > 2_000_000 or len(names) > 4000:
                yield rows()
                names, keys, counts = {}, np.zeros(0, np.int64), np.zeros(0, np.int64)
    yield rows()


def fit_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The ``TOP`` most frequent n-grams of each language, from all rows of text and lang that have both."""
    small_batches(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= TOP).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def nearest(texts: list[str | None], profiles: dict[str, list[int]]) -> tuple[list[str], np.ndarray]:
    """The language of every text, and a score from 0 (no n-gram in common) to 1 (ranks equal)."""
    keys, counts = _grams(texts, np.arange(len(texts)))
    text = keys >> _TEXT_BIT
    order = np.lexsort((keys, -counts, text))
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    rank = np.arange(len(keys)) - np.repeat(begin[:-1], np.diff(begin))
    top = rank < TOP
    gram, text, rank = (keys & ((1 << 50) - 1))[order][top], text[top], rank[top]
    names = sorted(profiles)
    if not names or not len(gram):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))

    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in names]))
    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    found = known[at] == gram
    distance = np.empty((len(names), len(texts)))
    for k, name in enumerate(names):
        place = np.full(len(known), -1)
        place[np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
        own = np.where(found, place[at], -1)
        distance[k] = np.bincount(text, np.where(own >= 0, np.abs(own - rank), TOP), len(texts))
    size = np.bincount(text, minlength=len(texts))
    best = distance.argmin(axis=0)
    score = np.where(size > 0, 1 - distance.min(axis=0) / np.maximum(size * TOP, 1), 0.0)
    return [names[b] if n else UNKNOWN for b, n in zip(best, size)], score


def identify(docs: DataFrame, profiles: dict[str, list[int]], *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    A text that is null or has no letter gets ``und`` and the score 0, as does
    every text when there are no profiles.  Only the text is looked at.
    """
    small_batches(docs.sparkSession)
    plain = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text_col):
                lang, score = nearest(part.column(text_col).to_pylist(), profiles)
                yield part.append_column("lang_pred", pa.array(lang, pa.string())).append_column("score", pa.array(score, pa.float64()))

    more = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*plain.schema.fields, *more])
    return plain.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with profiles learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = fit_profiles(docs.where(~held_out))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify(rows, profiles).select("doc_id", "held_out", "lang_pred", "score")
