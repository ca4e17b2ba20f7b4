"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Every text becomes a set of hashed word shingles, and the set a signature of
   minima under many universal hash functions, cut into bands.
2. Documents with equal sets form one class, represented by its smallest id.
   Classes that share a band are linked to the band's smallest member, and the
   components of these links are the neighbourhoods in which pairs can lie.
3. Inside a neighbourhood, signatures are compared first and full sets decide.
   Only links that join something new are kept, never all pairs.  A large
   neighbourhood is cut into parts, and every two parts meet in one task.
4. The components of the confirmed links are the groups of near copies.

With 40 bands of 6 minima, a pair of similarity 0.8 misses every band with
probability 5e-6, and more similar pairs far less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.components import components
from climate_spark.llm.staging import Staging, small_batches
from climate_spark.sources.tables import read_table

BANDS, BAND_ROWS = 40, 6
# Documents that one task compares with one another.
TOGETHER = 1500
# Share of equal minima, in standard deviations below the threshold, under which a pair isn't confirmed.
MARGIN = 5.0


def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``n`` universal hash functions on 32 bits, the same in every task."""
    draw = np.random.default_rng(20240229).integers(0, 1 << 32, (2, n), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of a non-empty set under every hash function of the family."""
    a, b = family
    x, out = (shingles >> np.uint64(32)).astype(np.uint32), None
    for k in range(0, len(x), 4096):
        low = (x[None, k : k + 4096] * a[:, None] + b[:, None]).min(axis=1)
        out = low if out is None else np.minimum(out, low)
    return out


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed shingles of every text; A-Z count as lower case."""
    data, at = words.buffers(texts, lower=True)
    starts, ends, first = words.words(data, at)
    runs, begin = words.windows(words.hashes(data, starts, ends), first, n)
    for a, b in zip(begin.tolist(), begin[1:].tolist()):
        yield np.unique(runs[a:b])


def _sketch(n: int):
    family = _hash_family(BANDS * BAND_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                size, digest, bands = [], [], []
                for own in shingle_sets(part.column("text"), n):
                    size.append(len(own))
                    digest.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                    if len(own):
                        rows = signature(own, family).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                        key = np.arange(BANDS, dtype=np.uint64)
                        for k in range(BAND_ROWS):
                            key = words.mix(key * np.uint64(3) + rows[:, k])
                        bands.append(key.view(np.int64))
                    else:
                        bands.append(None)
                columns = [part.column("id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "bands"])

    return run


def joined(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that connect all sets which pairs of at least ``percent`` similarity connect.

    A search outwards from one set after another, which compares each set only
    with those not reached yet.
    """
    family = _hash_family(BANDS * BAND_ROWS)
    marks = np.array([signature(s, family) for s in sets])
    sizes = np.array([len(s) for s in sets], np.int64)
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / marks.shape[1]) ** 0.5
    left, todo = np.arange(len(sets)), []
    rest = marks
    while len(left):
        if not todo:
            todo.append(int(left[0]))
            left, rest = left[1:], rest[1:]
        u = todo.pop()
        fits = (100 * sizes[left] >= percent * sizes[u]) & (100 * sizes[u] >= percent * sizes[left])
        near = np.flatnonzero(fits)
        near = near[(rest[near] == marks[u]).mean(axis=1) >= least]
        found = []
        for k in near.tolist():
            v = int(left[k])
            both = len(np.intersect1d(sets[u], sets[v], assume_unique=True))
            if 100 * both >= percent * (sizes[u] + sizes[v] - both):
                found.append(k)
                todo.append(v)
                yield u, v
        if found:
            stay = np.ones(len(left), bool)
            stay[found] = False
            left, rest = left[stay], rest[stay]


def _confirm(n: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(group["text"], pa.string()), n))
        pairs = np.array([*joined(sets, percent)], np.int64).reshape(-1, 2)
        ids = group["id"].to_numpy()
        return pd.DataFrame({"u": ids[pairs[:, 0]], "v": ids[pairs[:, 1]]})

    return run


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more.  ``component_id`` is the smallest id reachable by
    links; that document is kept.  A text with fewer words than a shingle is one
    shingle; a null text or one without words has none, is linked with nothing
    and kept.  Rows that share an id count as one document.  A row without an id
    is kept, unlinked, with a null component.  Other columns aren't looked at.
    """
    spark = docs.sparkSession
    small_batches(spark)
    staging = Staging(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = staging.keep(
        texts.mapInArrow(_sketch(shingle_words), f"id {kind}, n_shingles long, digest binary, bands array<long>")
    )

    classes = sketches.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    classes = staging.keep(classes)
    banded = sketches.join(classes, "digest").where("id = first").select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("v"), F.max("id").alias("top")).where("top > v")
    near = staging.keep(components(banded.join(heads, "band").select(F.col("id").alias("u"), "v"), staging))

    sizes = near.groupBy("component").agg(F.count("*").alias("members"))
    slots = max(1, near.count() // TOGETHER)
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    place = lambda a, i, j: F.struct(a.cast("string").alias("at"), i.alias("i"), j.alias("j"))
    meet = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")),
        lambda other: place(F.col("component"), F.least("part", other), F.greatest("part", other)),
    )
    alone = F.array(place(F.pmod(F.xxhash64("component"), F.lit(slots)), F.lit(-1), F.lit(-1)))
    placed = (
        near.join(sizes, "component")
        .withColumn("parts", F.greatest(F.lit(2), F.ceil(F.col("members") * 2 / TOGETHER).cast("int")))
        .withColumn("part", part)
        .select("node", F.when(F.col("members") <= TOGETHER, alone).otherwise(meet).alias("places"))
    )
    links = (
        texts.join(placed.hint("shuffle_hash"), texts["id"] == placed["node"])
        .select("id", "text", F.explode("places").alias("place"))
        .groupBy("place")
        .applyInPandas(_confirm(shingle_words, percent), f"u {kind}, v {kind}")
    )
    groups = components(links, staging)

    heads = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("head")
    )
    # Rows of one id can lie in several classes; the smallest component joins them.
    return sketches.join(heads, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("head", "id")).alias("component_id"),
        F.coalesce(F.col("head") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in the documents table, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
