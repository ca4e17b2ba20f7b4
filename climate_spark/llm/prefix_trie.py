"""The trie of conversation prefixes: which conversations begin alike, and what sharing their starts saves.

Every prefix of a conversation gets a digest, the XOR of the digests of its turns
with their places.  Distinct digests are the trie's nodes.  Counts of a node come
from aggregations.  Totals over whole subtrees are added up in shards: each shard
gives its nodes slots by a minimal perfect hash, scatters the counts into flat
arrays, and adds each slot to its parent's slot, deepest nodes first.

Prefixes of very many conversations lie above the shards, in a small trie of
their own.  Nodes of a single conversation need no adding up and stay out.  So
no shard grows with a popular start or a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climate_spark.llm.staging import Staging
from climate_spark.llm.words import mix

# A prefix of more conversations than this lies above the shards.
POPULAR = 5000
SHARD_NODES = 50_000
# Turns of one conversation that are put in order together.
SLICE_TURNS = 4096

_DIGEST = ("a", "b")
_PARENT = ("pa", "pb")


def numbered(turns: DataFrame, order: list[str], name: str = "place") -> DataFrame:
    """Add ``name``, each turn's place from 0 in its conversation by ``turn`` (missing ones first), then ``order``.

    Columns ``conv`` and ``turn`` are needed.  A long conversation is numbered in slices.
    """
    sliced = turns.withColumn("slice", F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-(1 << 62))))
    before = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("conv", "slice").agg(F.count("*").alias("n"))
    counts = counts.select("conv", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv", "slice").orderBy(F.asc_nulls_first("turn"), *order)) - 1
    return sliced.withColumn("inside", inside).join(counts, ["conv", "slice"]).withColumn(name, F.col("before") + F.col("inside")).drop("slice", "before", "inside")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the digest of the prefix that it ends, and that of the prefix before."""
    said = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in ((11, "a"), (12, "b"))]
    rows = numbered(turns.select("conv", "turn", *said, F.octet_length("text").cast("long").alias("bytes")), ["a", "b"])
    rows = rows.select(
        "conv", "bytes", (F.col("place") + 1).alias("depth"), F.floor(F.col("place") / SLICE_TURNS).alias("slice"),
        *[F.xxhash64(F.lit(seed), "place", "a", "b").alias(name) for seed, name in ((13, "a"), (14, "b"))])
    # A running XOR inside each slice, and that of all slices before it.
    before = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("conv", "slice").agg(*[F.bit_xor(c).alias(c) for c in _DIGEST], F.max("depth").alias("top"))
    slices = slices.select("conv", "slice", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in _DIGEST],
                           F.max("top").over(Window.partitionBy("conv")).alias("turns"))
    until = Window.partitionBy("conv", "slice").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select("conv", "slice", "depth", "bytes", *_DIGEST, *[F.bit_xor(c).over(until).alias(f"{c}1") for c in _DIGEST])
    whole = running.join(slices, ["conv", "slice"]).withColumns({f"{c}1": F.col(f"{c}1").bitwiseXOR(F.col(f"{c}0")) for c in _DIGEST})
    return whole.select(
        "conv", "depth", "bytes", (F.col("depth") == F.col("turns")).alias("last"), F.col("a1").alias("a"), F.col("b1").alias("b"),
        F.col("a1").bitwiseXOR(F.col("a")).alias("pa"), F.col("b1").bitwiseXOR(F.col("b")).alias("pb"))


class Slots:
    """A minimal perfect hash: every digest of a set has a slot of its own, from 0 without gaps.

    Digests are thrown at a row of bits.  Those that land alone have their slot,
    the number of such bits before it; the others go on to another row.  The
    digest is kept in its slot, so a look-up of anything else is noticed.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, left, self.a, self.b = [], np.arange(len(a)), np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        before = 0
        while len(left):
            at = self._throw(a[left], b[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(at, minlength=2 * len(left) + 1) == 1
            ranks = before + np.cumsum(alone) - 1
            self.levels.append((alone, ranks))
            own = alone[at]
            self.a[ranks[at[own]]], self.b[ranks[at[own]]] = a[left[own]], b[left[own]]
            before, left = before + int(own.sum()), left[~own]

    @staticmethod
    def _throw(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(np.uint64) + mix(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of every digest, -1 for those not in the set."""
        out, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, ranks) in enumerate(self.levels):
            at = self._throw(a[left], b[left], level, len(alone))
            own = alone[at]
            out[left[own]] = ranks[at[own]]
            left = left[~own]
        found = np.flatnonzero(out >= 0)
        wrong = found[(self.a[out[found]] != a[found]) | (self.b[out[found]] != b[found])]
        out[wrong] = -1
        return out


def _subtrees(table: pa.Table) -> pa.Table:
    """Children, leaves and saved bytes of all nodes of a shard, from what each node has outside it."""
    get = lambda c: table.column(c).to_numpy()
    slots = Slots(get("a"), get("b"))
    slot, parent = slots(get("a"), get("b")), slots(get("pa"), get("pb"))
    own = lambda values: values[np.argsort(slot)]  # slots have no gaps
    children, leaves, saved, depth, parent = (own(x) for x in (get("children").copy(), get("leaves").copy(), get("saved").copy(), get("depth"), parent))
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
    for i, j in zip(cuts, cuts[1:]):
        level = order[i:j]
        leaves[level[children[level] == 0]] = 1
        inside = level[parent[level] >= 0]
        for total, part in ((children, 1), (leaves, leaves[inside]), (saved, saved[inside])):
            np.add.at(total, parent[inside], part)
    return pa.table({
        "a": slots.a, "b": slots.b, "pa": own(get("pa")), "pb": own(get("pb")),
        "children": children, "leaves": leaves, "saved": saved, "entry": parent < 0})


_SUBTREES = "a long, b long, pa long, pb long, children long, leaves long, saved long, entry boolean"


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas, from rows sorted by node and id; holds one batch at a time."""
    node, state = None, None
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        ids = batch.column("conv").cast(pa.string()).to_pylist()
        cuts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])).tolist() if len(a) else []
        done = []
        for i, j in zip(cuts, [*cuts[1:], len(a)]):
            text = ",".join(ids[i:j]).encode()
            if (a[i], b[i]) == node:
                state.update(b"," + text)
                continue
            if state:
                done.append((*node, state.hexdigest()))
            node, state = (a[i], b[i]), hashlib.sha256(text)
        yield _digests(done)
    if state:
        yield _digests([(*node, state.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["a", "b", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` has ``id_col`` (long), turn, role and text.  A missing role or text
    is empty, a missing turn number comes first, and turns of one number are
    ordered by a hash.  ``conversations`` lists the ids, repeated or not, so that
    one without turns counts; other turns are ignored.  Without conversations
    there is no row.

    Columns: ``id_col``, the smallest id among the prefix's conversations;
    ``depth``, its turns; ``parent_`` and ``id_col``, that of the prefix one turn
    shorter; ``n_convs``, conversations that begin with it; ``n_children``;
    ``n_leaves``, prefixes below it (or itself) that none continues;
    ``saved_tokens``, the bytes of turns below it that needn't be stored or
    computed again, because a prefix is shared; ``ends_sha256``, the digest of
    the ids, ascending and joined by commas, of conversations that end there.
    """
    staging = Staging(turns.sparkSession, "prefix_trie")
    ids = conversations.select(F.col(id_col).alias("conv")).where("conv is not null").distinct()
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    own = turns.select(F.col(id_col).alias("conv"), "turn", text("role"), text("text")).join(ids, "conv", "left_semi")
    rows = staging.keep(_prefixes(own))

    first = lambda c: F.min_by(c, "conv").alias(c)
    below = rows.groupBy(*_DIGEST).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n"), F.count_if("last").alias("n_ends"), *[first(c) for c in ("depth", "bytes", *_PARENT)])
    told = ids.join(rows.select("conv", F.lit(True).alias("speaks")).distinct(), "conv", "left")
    silent = told.where("speaks is null").select("conv")
    root = told.agg(F.min("conv").alias("conv"), F.count("*").alias("n"), F.count_if(F.col("speaks").isNull()).alias("n_ends")).where("n > 0")
    root = root.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv", "n", "n_ends",
                       F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), *[F.lit(None).cast("long").alias(c) for c in _PARENT])
    nodes = staging.keep(below.unionByName(root))

    totals = _totals(rows, nodes, staging)
    # Conversations that end at one node.  A digest of a list is made in its order, so a node's ids go through one task, a batch at a time.
    ends = rows.where("last").select("a", "b", "conv").unionByName(silent.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv"))
    several = nodes.where("n_ends > 1").select(*_DIGEST)
    lists = ends.join(several, [*_DIGEST], "left_semi").repartition(*_DIGEST).sortWithinPartitions(*_DIGEST, "conv")
    lists = lists.mapInArrow(_digest_lists, "a long, b long, ends string")
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent"))

    alone = F.col("children").isNull()  # a prefix of one conversation
    plain = F.sha2(F.when(F.col("n_ends") == 1, F.col("end").cast("string")).otherwise(""), 256)
    single = ends.join(nodes.where("n_ends = 1 AND n > 1").select(*_DIGEST), [*_DIGEST], "left_semi").select(*_DIGEST, F.col("conv").alias("end"))
    found = nodes.join(totals, [*_DIGEST], "left").join(lists, [*_DIGEST], "left").join(single, [*_DIGEST], "left").join(parents, [*_PARENT], "left")
    return found.withColumn("end", F.coalesce("end", "conv")).select(
        F.col("conv").alias(id_col), "depth", F.col("parent").alias(f"parent_{id_col}"), F.col("n").alias("n_convs"),
        F.when(alone, 1 - F.col("n_ends")).otherwise(F.col("children")).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends", plain).alias("ends_sha256"))


def _totals(rows: DataFrame, nodes: DataFrame, staging: Staging) -> DataFrame:
    """Children, leaves and saved bytes in the subtree of the root and every node of several conversations."""
    sum_of = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    popular = (F.col("n") > POPULAR) | (F.col("depth") == 0)
    key: list[Column] = [F.col(p).alias(c) for p, c in zip(_PARENT, _DIGEST)]
    singles = nodes.where("n = 1 AND depth > 0").groupBy(*key).agg(F.count("*").alias("children"))
    shared = nodes.where("n > 1 OR depth = 0").join(singles, [*_DIGEST], "left").withColumn("children", F.coalesce("children", F.lit(0)))
    shared = staging.keep(shared.select(
        *_DIGEST, *_PARENT, "conv", "depth", "n", "children", F.col("children").alias("leaves"), ((F.col("n") - 1) * F.col("bytes")).alias("saved")))

    # A shard holds whole subtrees: a node goes where the first prefix on its way that isn't popular goes.
    above = shared.where(popular)
    entry = rows.join(above.select(*_DIGEST), [*_DIGEST], "left_anti").groupBy("conv").agg(F.min_by("a", "depth").alias("entry"))
    low = shared.where(~popular).join(entry, "conv")
    shards = low.count() // SHARD_NODES + 1
    columns = [*_DIGEST, *_PARENT, "depth", "children", "leaves", "saved"]
    low = low.select(*columns, F.pmod(F.xxhash64("entry"), F.lit(shards)).alias("shard")).groupBy("shard").applyInArrow(_subtrees, _SUBTREES)
    low = staging.keep(low)

    gained = low.where("entry").groupBy(*key).agg(F.count("*").alias("more"), sum_of("leaves").alias("more_leaves"), sum_of("saved").alias("more_saved"))
    add = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    high = above.join(gained, [*_DIGEST], "left").select(
        *_DIGEST, *[F.coalesce(c, F.lit(-1)).alias(c) for c in _PARENT], "depth", add("children", "more"), add("leaves", "more_leaves"), add("saved", "more_saved"),
        F.lit(0).alias("shard"))
    # Few: all turns over POPULAR at most, besides the root.
    high = high.groupBy("shard").applyInArrow(_subtrees, _SUBTREES)
    return low.unionByName(high).select(*_DIGEST, "children", "leaves", "saved")
