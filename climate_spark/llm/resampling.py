"""Importance resampling: draw the documents that look most like a target corpus.

Every text becomes a bag of hashed n-grams, and so do both corpora as wholes.  A
bucket's gain is the log ratio of its share in the target to its share in all
documents; a document's weight is the sum over its n-grams.  Gumbel noise on the
weights makes the highest scores a weighted draw without replacement.

Buckets come from the CRC-32 of an n-gram's bytes.  Each distinct n-gram of a
stretch of text is hashed once: those of equal length form a matrix of bytes,
and one pass over its columns brings all their checksums forward together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.staging import Staging, settings
from climate_spark.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3  # words in an n-gram
# Words whose n-grams are in memory at once, and bytes of one matrix.
STRETCH, MATRIX_BYTES = 400_000, 8 << 20
# Longer n-grams are too few of a length for a matrix to pay.
LONG_BYTES = 200
BATCH_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}

# Everything but digits, lower-case letters and bytes beyond ASCII parts words.
_APART = np.ones(256, bool)
_APART[0x30:0x3A] = _APART[0x61:0x7B] = _APART[0x80:] = False


def _crc_table() -> np.ndarray:
    """What CRC-32 adds for each low byte, from its reversed polynomial."""
    row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        row = np.where(row & 1, (row >> 1) ^ np.uint32(0xEDB88320), row >> 1)
    return row


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes between each start and end."""
    size, out = ends - starts, np.zeros(len(starts), np.uint32)
    order = np.argsort(size, kind="stable")
    lengths, first = np.unique(size[order], return_index=True)
    for n, a, b in zip(lengths.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]):
        if n > LONG_BYTES:
            for i in order[a:b].tolist():
                out[i] = zlib.crc32(data[starts[i] : ends[i]])
            continue
        if n == 0:
            continue
        rows, step = np.lib.stride_tricks.sliding_window_view(data, n), MATRIX_BYTES // n
        for k in range(a, b, step):
            own = order[k : min(k + step, b)]
            crc = np.full(len(own), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(rows[starts[own]].T):
                crc = _CRC[crc.astype(np.uint8) ^ column] ^ (crc >> np.uint32(8))
            out[own] = ~crc
    return out


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each begins there (one more entry than words)."""
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    source = np.repeat(starts - at[:-1], np.diff(at)) + np.arange(at[-1])
    out = np.append(data, np.uint8(0x20))[source] if len(starts) else np.zeros(0, np.uint8)
    out[at[1:] - 1] = 0x20
    return out, at


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every run of 1 to 3 words inside one text, and the index of its text, a stretch of words at a time.

    A-Z count as lower case.  n-grams are told apart by 64-bit hashes before their bytes are hashed.
    """
    data, at = words.buffers(texts, lower=True)
    starts, ends, first = words.words(data, at, _APART)
    hashed = words.hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    last = np.repeat(first[1:], np.diff(first))
    data, at = _joined(data, starts, ends)
    for a in range(0, len(starts), STRETCH):
        own = np.arange(a, min(a + STRETCH, len(starts)))
        keys, begins, stops, of = [], [], [], []
        run = np.zeros(len(own), np.uint64)
        for n in range(1, LONGEST + 1):
            stay = own + n <= last[own]
            own, run = own[stay], run[stay]
            run = words.mix(run * np.uint64(3) + hashed[own + n - 1])
            keys.append(run)
            begins.append(at[own])
            stops.append(at[own + n] - 1)
            of.append(text[own])
        _, one, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        crc = checksums(data, np.concatenate(begins)[one], np.concatenate(stops)[one])
        yield (crc % np.uint32(buckets)).astype(np.int64)[back], np.concatenate(of)


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in words.slices(batch):
                for bucket, _ in ngram_buckets(part.column("text"), buckets):
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """n-grams in each bucket over all of column ``text``; every task sends one row a bucket at most."""
    with settings(texts.sparkSession, BATCH_ROWS):
        rows = texts.select("text").mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = dict(map(tuple, rows))
    return [found.get(b, 0) for b in range(buckets)]


def gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the natural log of each bucket's share in the target over that in the source, one added to all counts."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source, target)]


def _weigh(gain: list[int]) -> Callable:
    gain = np.array(gain, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                texts, n = part.column("text"), part.num_rows
                features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for bucket, of in ngram_buckets(texts, len(gain)):
                    features += np.bincount(of, minlength=n)
                    np.add.at(weight, of, gain[bucket])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(features), pa.array(weight)], ["id", "n_features", "weight"])

    return run


def _ranked(rows: DataFrame, staging: Staging) -> DataFrame:
    """Add ``rank``, from 1 by falling score and then id.

    Rows are dealt to ranges of scores and sorted there.  The table is written
    with each row's range and place, so both stay as they are if a task is lost,
    and the counts of the ranges give the ranks.
    """
    ranges = rows.repartitionByRange(F.desc("score"), F.asc("id")).sortWithinPartitions(F.desc("score"), F.asc("id"))
    # An id of this kind is the number of the partition and the place in it, in 33 bits.
    ranges = staging.keep(ranges.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = ranges.groupBy(part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.withColumn("part", part).join(sizes, "part").withColumn("rank", F.col("before") + place + 1).drop("part", "before", "at")


def resample(
    docs: DataFrame, target: DataFrame, *, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS,
    id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred
    are drawn, ranked by falling score; ties go to the smaller id.  The noise of a
    score depends on seed and id alone.  A null text has no words, and weight 0.
    A row without an id has the noise of an empty one.  Repeated rows count each,
    and other columns aren't looked at.  Empty tables are empty corpora.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "resampling")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gain = gains(bucket_counts(rows, buckets), bucket_counts(target.select(F.col(target_col).alias("text")), buckets))
    kind = rows.schema["id"].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    with settings(spark, BATCH_ROWS):
        weighed = staging.keep(rows.mapInArrow(_weigh(gain), f"id {kind}, n_features long, weight long").withColumn("score", F.col("weight") + noise))
    # n words have 3n - 3 n-grams if there are two at least.
    able = F.col("n_features") >= sum(max(0, least_words - k) for k in range(LONGEST))
    wanted = weighed.where(able).count() * percent // 100
    ranked = _ranked(weighed.where(able), staging)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(weighed.where(~able), allowMissingColumns=True).withColumnRenamed("id", id_col)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents towards the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
