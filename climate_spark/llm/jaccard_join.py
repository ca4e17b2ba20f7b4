"""Similarity join on word shingles with prefixes of adaptive length.

Put the tokens (hashed shingles) of two sets in one common order.  If the sets
are similar enough, any prefixes that are long enough share a token, and
prefixes longer by k share k more.  A longer prefix thus meets more sets, but
asks for more before a pair is compared.

1. A first pass over all texts sends only the start of each set, in order of
   hashes, and shortens the hashes.  Texts read together are compared on the
   spot.  Sets that share too few of these tokens can't have a partner.
2. For the others, tokens are counted and put in order from rare to common.
   Tokens that no second set has count towards the prefix but aren't sent.
   Each set then takes the prefix length of the least estimated cost: entries
   met there, and whole sets to compare, fewer as more matches are required.
3. In each token's list, every set is compared with the list's most typical one.
   Sets that are fairly close to a common one are neighbours.  Whole
   neighbourhoods, such as a group of near copies, are compared in one task by
   matrix products, so their pairs are counted but never become rows.  Lists that
   hold several neighbourhoods give the remaining pairs.

A neighbourhood too large for a task is cut into parts, and every two parts meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spark.llm import words
from climate_spark.llm.components import components
from climate_spark.llm.near_duplicates import shingle_sets
from climate_spark.llm.staging import Staging, settings
from climate_spark.sources.tables import read_table

# In the first pass, one more match is required for every so many tokens of a set.
FIRST_PASS = 10
# Tokens of a set that are compared in the time in which one entry of a list is met.
TOKENS_AN_ENTRY = 20
# Percent of similarity to a common set that makes neighbours.
CLOSE = 60
# Sets, and their tokens, that one task compares with one another.
TOGETHER, TOKENS_TOGETHER = 1000, 5_000_000
BATCH_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}
# The first pass leaves out the low bits of a token.  The lowest one marks a token that several sets are known to have.
SHORT, MARK = np.uint64(0xFFFF_FFFF_FFFF_0000), np.uint64(1)
# Bits an id in the filter that keeps most texts out of a shuffle, and the most that Spark lets such a filter have.
ID_BITS, MOST_BITS = 16, 1 << 26


def least_shared(n, percent: int):
    """Tokens that a set of ``n`` shares at least with any set of ``percent`` similarity."""
    return -(-n * percent // 100)


def _key(own: np.ndarray) -> int | None:
    """A hash of a whole set; an empty one has none."""
    return int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little", signed=True) if len(own) else None


def _lists(tokens: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(tokens.view(np.int64)))


def _starts(n_words: int, percent: int):
    """Arrow function: id, size and key of every text's set, and the first tokens that other texts must be asked for.

    Tokens that several sets of one slice have are counted as ``known``.  One of
    these sets sends them, marked, so a token of very many texts is sent seldom.
    Of equal sets in a slice, the first one stands for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                size, key, first, met = [], [], [], {None}
                for own, has_id in zip(shingle_sets(part.column("text"), n_words), part.column("id").is_valid().to_pylist()):
                    n = len(own)
                    size.append(n)
                    key.append(_key(own))
                    new = has_id and key[-1] not in met
                    first.append(own[: n - least_shared(n, percent) + 1 + n // FIRST_PASS if new else 0] & SHORT)
                    if new:
                        met.add(key[-1])
                of, tokens = np.repeat(np.arange(len(first)), [len(t) for t in first]), np.concatenate(first)
                _, at, inverse, counts = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
                several = counts[inverse] > 1
                send = ~several
                send[at] = True
                tokens = np.where(several, tokens | MARK, tokens)[send]
                known, lengths = (np.bincount(of[x], minlength=len(first)) for x in (several, send))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size, pa.int64()), pa.array(key, pa.int64()), pa.array(known, pa.int64()), _lists(tokens, lengths)],
                    ["id", "n", "key", "known", "tokens"])

    return run


def _whole(n_words: int):
    """Arrow function: the whole sets of texts whose key is the wanted one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                sets = [*shingle_sets(part.column("text"), n_words)]
                right = np.array([_key(own) == key for own, key in zip(sets, part.column("key").to_pylist())], bool)
                sets = [own for own, keep in zip(sets, right) if keep]
                size = np.array([len(own) for own in sets], np.int64)
                part = part.filter(pa.array(right))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(size), part.column("copies"), _lists(np.concatenate([np.zeros(0, np.uint64), *sets]), size)],
                    ["key", "n", "copies", "tokens"])

    return run


def _hopeful(sketches: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The classes that share enough of their first tokens with others to have a partner."""
    # Half a key is enough here: where two are equal, both sets only seem to share more.
    half = F.col("key").bitwiseAND(F.lit(0xFFFF_FFFF))
    sent = sketches.select(half.alias("half"), F.explode("tokens").alias("token"))
    sent = sent.select(F.when(F.col("token").bitwiseAND(F.lit(int(MARK))) == 0, F.col("half")).otherwise(-1).alias("half"),
                       F.col("token").bitwiseAND(F.lit(SHORT.astype(np.int64).item())).alias("token"))
    same = Window.partitionBy("token")
    shared = sent.select("half", (F.min("half").over(same) < F.max("half").over(same)).alias("shared")).where("shared and half >= 0")
    shared = shared.groupBy("half").agg(F.count("*").alias("shared"))
    # A partner can be smaller, and then requires fewer matches.
    needed = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / FIRST_PASS)
    return classes.withColumn("half", half).join(shared, "half", "left").where(F.col("known") + F.coalesce("shared", F.lit(0)) >= needed)


def _id_filter(ids: int) -> dict[str, str]:
    """Settings by which Spark drops most rows without a partner before it shuffles them for a join with so many ids, if a condition is set on these."""
    name = "spark.sql.optimizer.runtime.bloomFilter."
    return {f"{name}enabled": "true", f"{name}applicationSideScanSizeThreshold": "0", f"{name}creationSideThreshold": "100g",
            f"{name}expectedNumItems": str(max(1, min(ids, MOST_BITS // ID_BITS))), f"{name}numBits": str(min(max(ids, 64) * ID_BITS, MOST_BITS))}


def prefix_length(counts: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """Length of the prefix of least estimated cost, and the matches that it requires.

    ``counts`` tells in how many sets each token lies, in ascending order, of the
    tokens that are in more than one.  A prefix that requires k matches meets as
    many entries as its counts add up to.  One in k of them, at most, is a pair
    to compare, at the cost of reading the set's tokens.
    """
    least = int(least_shared(n, percent))
    required = np.arange(1, least + 1)
    met = np.cumsum(counts)[len(counts) - least :]
    k = int(np.argmin(met * (1 + n / TOKENS_AN_ENTRY / required)))
    return len(counts) - least + k + 1, k + 1


def _prefixes(percent: int):
    """Arrow function: the prefix of every set, the matches that it requires, and how common the set's tokens are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths, required, typical = [np.zeros(0, np.int64)], [], [], []
            for own, counts, n in zip(batch.column("tokens"), batch.column("counts"), batch.column("n").to_pylist()):
                counts = counts.values.to_numpy()
                length, k = prefix_length(counts, n, percent)
                tokens.append(own.values.to_numpy()[:length])
                lengths.append(length)
                required.append(k)
                typical.append(counts.sum() / n)
            columns = [batch.column("key"), batch.column("n"), pa.array(required, pa.int64()), pa.array(typical, pa.float64())]
            yield pa.RecordBatch.from_arrays([*columns, _lists(np.concatenate(tokens), np.array(lengths, np.int64))], ["key", "n", "required", "typical", "tokens"])

    return run


def _alike(x: Column, y: Column, both: Column, percent: int) -> Column:
    return both * 100 >= (x + y - both) * percent


def _confirmed(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole sets are similar, with the copies of each.  Tokens that only one set has can't be in both."""
    side = lambda name: profiles.select(F.col("key").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n", "copies", "tokens")])
    both = F.size(F.array_intersect("tokens_u", "tokens_v"))
    return pairs.join(side("u"), "u").join(side("v"), "v").where(_alike(F.col("n_u"), F.col("n_v"), both, percent)).select("u", "v", "copies_u", "copies_v")


def _alike_sets(tokens: pa.ListArray, size: np.ndarray, percent: int) -> np.ndarray:
    """A matrix that tells which two different sets have a similarity of at least ``percent``."""
    of = np.repeat(np.arange(len(size)), np.diff(tokens.offsets.to_numpy()))
    word, inverse, counts = np.unique(tokens.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    column = (np.cumsum(counts > 1) - 1)[inverse[shared]]
    order = np.argsort(column, kind="stable")
    of, column = of[shared][order], column[order]
    both, width = np.zeros((len(size), len(size)), np.float32), 4096
    cuts = np.searchsorted(column, np.arange(0, len(word) + width, width))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if j > i:
            has = np.zeros((len(size), width), np.float32)
            has[of[i:j], column[i:j] - k * width] = 1
            both += has @ has.T
    # Hundredfold counts of long texts are beyond the whole numbers that 32-bit floats hold.
    alike = both.astype(np.float64) * 100 >= (size[:, None] + size - both) * percent
    np.fill_diagonal(alike, False)
    return alike


def _reached_from(alike: np.ndarray) -> np.ndarray:
    """For every set one that it is linked with, so that these links connect all that can be reached; itself for the first of each group."""
    source, left = np.arange(len(alike)), np.ones(len(alike), bool)
    for start in range(len(alike)):
        todo = [start] if left[start] else []
        left[start] = False
        while todo:
            u = todo.pop()
            new = np.flatnonzero(alike[u] & left)
            left[new], source[new] = False, u
            todo.extend(new.tolist())
    return source


def _compared(percent: int):
    """Arrow function: every set with one that it is linked with, and the number of documents that it is linked with here."""

    def run(table: pa.Table) -> pa.Table:
        table, u, v, linked = table.sort_by("component").combine_chunks(), [], [], []
        component = table.column("component").to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]])).tolist()
        for i, j in zip(cuts, cuts[1:]):
            sets = table.slice(i, j - i).combine_chunks()
            key, copies, part, inner = (sets.column(c).to_numpy() for c in ("key", "copies", "part", "inner"))
            alike = _alike_sets(sets.column("tokens").chunk(0), sets.column("n").to_numpy(), percent)
            u.append(key)
            v.append(key[_reached_from(alike)])
            linked.append((alike & (inner[:, None] | (part[:, None] != part))) @ copies)
        return pa.table({name: pa.array(np.concatenate(c), pa.int64()) for name, c in (("u", u), ("v", v), ("linked", linked))})

    return run


def _inside(near: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Links inside each neighbourhood (``key``, ``component``), as ``_links`` gives them."""
    # How often a neighbourhood is too large for one task, and all of them together.
    times = lambda n: F.greatest(F.count("*") / TOGETHER, F.sum(n) / TOKENS_TOGETHER)
    sizes = near.join(profiles.select("key", "n"), "key").groupBy("component").agg(times("n").alias("times"))
    slots = int(sizes.agg(F.sum("times")).first()[0] or 0) + 1
    parts = F.ceil(F.col("times") * 2).cast("int")
    place = lambda a, i, j, inner: F.struct(F.struct(a.alias("at"), i.cast("int").alias("i"), j.cast("int").alias("j")).cast("string").alias("place"), inner.alias("inner"))
    # A part meets every other one.  Pairs inside it are counted where it meets the next.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("part"))
    meet = F.transform(others, lambda k: place(F.col("component"), F.least("part", k), F.greatest("part", k), k == F.pmod(F.col("part") + 1, "parts")))
    alone = F.array(place(F.pmod(F.xxhash64("component"), F.lit(slots)), F.lit(-1), F.lit(-1), F.lit(True)))
    dealt = near.join(sizes.withColumn("parts", parts), "component").withColumn("part", F.pmod(F.xxhash64("key"), F.greatest("parts", F.lit(1))).cast("int"))
    dealt = dealt.select("key", "component", "part", F.when(F.col("times") > 1, meet).otherwise(alone).alias("places"))
    # The tokens come last, so that they are shuffled for this join and for the tasks alone.
    dealt = dealt.join(profiles.select("key", "n", "copies", "tokens"), "key").select("key", "n", "copies", "tokens", "component", "part", F.inline("places"))
    return dealt.groupBy("place").applyInArrow(_compared(percent), "u long, v long, linked long")


def _links(profiles: DataFrame, entries: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """Links (u, v) that connect all sets which similar pairs connect.

    ``linked`` adds up, over a set's rows as ``u``, to the documents with other sets that it is linked with.
    """
    fits = lambda least: _alike(F.col("n"), F.col("other_n"), F.least("n", "other_n"), least)
    close = min(CLOSE, percent)

    # Every set of a list with the one whose tokens are in most sets.
    middle = entries.groupBy("token").agg(F.max(F.struct("typical", "key", "n")).alias("m"), F.count("*").alias("members"))
    middle = middle.where("members > 1").select("token", F.col("m.key").alias("v"), F.col("m.n").alias("other_n"))
    pairs = entries.withColumnRenamed("key", "u").join(middle, "token").where((F.col("u") != F.col("v")) & fits(close)).select("u", "v").distinct()
    near = staging.keep(components(_confirmed(pairs, profiles, close), staging).withColumnRenamed("node", "key"))
    inside = staging.keep(_inside(near, profiles, percent))

    # Pairs that aren't neighbours, from lists with several neighbourhoods.
    placed = entries.join(near, "key", "left").withColumn("component", F.coalesce("component", "key"))
    placed = staging.keep(placed.drop("typical"))
    lists = placed.select("token", "component").distinct()
    meet = lists.join(lists.withColumnRenamed("component", "other"), "token").where("component < other")
    one = placed.withColumnRenamed("key", "u")
    two = placed.select("token", F.col("component").alias("other"), F.col("key").alias("v"), F.col("n").alias("other_n"), F.col("required").alias("other_required"))
    rest = meet.join(one, ["token", "component"]).join(two, ["token", "other"]).where(fits(percent))
    enough = F.count("*") >= F.least(F.first("required"), F.first("other_required"))
    rest = staging.keep(rest.groupBy("u", "v").agg(enough.alias("enough")).where("enough").select("u", "v"))
    with settings(staging.spark, _id_filter(rest.count())):
        across = staging.keep(_confirmed(rest.where("u <> v"), profiles, percent))
    return inside.unionByName(across.select("u", "v", F.col("copies_v").alias("linked"))).unionByName(
        across.select(F.col("v").alias("u"), F.col("u").alias("v"), F.col("copies_u").alias("linked")))


def similarity_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Documents are linked when their sets of word shingles have a Jaccard
    similarity of ``percent`` or more; A-Z count as lower case.
    ``component_id`` is the smallest id reachable by links.  ``n_links`` is the
    number of other documents that the document is linked with, copies included.

    A text with fewer words than a shingle is one shingle.  A null text or one
    without words has no set and is linked with nothing, and so is a row without
    an id, whose component is null.  Repeated rows stay.  Shingles, and sets, are
    told apart by 64-bit hashes.  Other columns aren't looked at.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "jaccard_join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    with settings(spark, BATCH_ROWS):
        sketches = staging.keep(texts.mapInArrow(_starts(shingle_words, percent), f"id {kind}, n long, key long, known long, tokens array<long>"))
        classes = sketches.where("id is not null and key is not null").groupBy("key").agg(
            F.min("id").alias("id"), F.first("n").alias("n"), F.count("*").alias("copies"), F.sum("known").alias("known"))
        wanted = staging.keep(_hopeful(sketches, classes, percent).select("id", "key", "copies"))

        # Few texts are wanted.
        chosen = texts.join(wanted.where("copies > 0"), "id").select("text", "key", "copies")
        sets = chosen.mapInArrow(_whole(shingle_words), "key long, n long, copies long, tokens array<long>")
        if not sketches.where("id is not null").groupBy("id").count().where("count > 1").isEmpty():
            sets = sets.dropDuplicates(["key"])
        with settings(spark, _id_filter(wanted.count())):
            sets = staging.keep(sets)

        tokens = sets.select("key", "n", "copies", F.explode("tokens").alias("token"))
        counted = tokens.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1")
        ranked = counted.groupBy("key", "n", "copies").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("ranked"))
        ranked = ranked.where(F.size("ranked") * 100 >= F.col("n") * percent)
        profiles = staging.keep(ranked.select("key", "n", "copies", F.col("ranked.token").alias("tokens"), F.col("ranked.sets").alias("counts")))
        prefixes = profiles.select("key", "n", "tokens", "counts").mapInArrow(_prefixes(percent), "key long, n long, required long, typical double, tokens array<long>")
        entries = staging.keep(prefixes.select("key", "n", "required", "typical", F.explode("tokens").alias("token")))

    links = staging.keep(_links(profiles, entries, percent, staging))

    groups = components(links, staging).withColumnRenamed("node", "key").join(classes.select("key", "id"), "key")
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    ends = links.groupBy(F.col("u").alias("key")).agg(F.sum("linked").alias("linked"))
    found = classes.select("key", F.col("id").alias("own"), "copies").join(groups.select("key", "component").join(smallest, "component"), "key", "left").join(ends, "key", "left")
    found = found.select("key", F.coalesce("component_id", "own").alias("component_id"),
                         (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return sketches.select("id", "n", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents in the documents table, on shingles of five words."""
    return similarity_groups(read_table(spark, tables_dir, "documents"))
