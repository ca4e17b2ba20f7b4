"""An n-gram trie in compact, memory-mapped levels.

The first level holds the contexts, each with a quantised log probability of its own.
A level of pointers tells where each context's successors begin, and the last
level holds the successors relative to their context, with theirs.  All three are
monotone sequences in Elias-Fano form: low bits as they are, high bits in unary.
"""

from __future__ import annotations

import os

import numpy as np

# A probability p is kept as 1 + round(-log10(p) * STEPS); 0 stands for none.
STEPS = 5000


class EliasFano:
    """A non-decreasing sequence of 64-bit numbers, kept in ``folder`` and mapped into memory."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = max(0, (top // max(self.n, 1)).bit_length() - 1)
        shift = np.uint64(self.low_bits)
        high = (values >> shift).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.n else 0
        bits = np.zeros((self.n + self.buckets) // 64 * 64 + 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if self.low_bits <= np.iinfo(k).bits)
        self._keep("low", (values & ((np.uint64(1) << shift) - np.uint64(1))).astype(kind), folder, name)
        self._keep("high", np.packbits(bits, bitorder="little"), folder, name)
        # Zeros before each 64 bits.
        self._keep("zeros", np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))]), folder, name)

    def _keep(self, part: str, values: np.ndarray, folder: str, name: str) -> None:
        path = os.path.join(folder, f"{name}.{part}")
        values.tofile(path)
        setattr(self, part, np.memmap(path, values.dtype, "r") if len(values) else values)

    def _ends(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie in buckets up to each given one: the place of its closing zero, less the zeros before."""
        word = np.searchsorted(self.zeros, bucket, "right") - 1
        bits = np.unpackbits(np.asarray(self.high).reshape(-1, 8)[word], axis=1, bitorder="little")
        seen = np.cumsum(1 - bits, axis=1, dtype=np.uint8)
        return word * 64 + (seen <= (bucket - self.zeros[word])[:, None]).sum(axis=1) - bucket

    def successor(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first value not below each x (``n`` if there is none), and whether it equals x."""
        at, same = np.full(len(x), self.n), np.zeros(len(x), bool)
        if not self.n:
            return at, same
        ends = self._ends
        if len(x) * 16 > self.buckets:  # so many at once read the unary part through
            bits = np.unpackbits(np.asarray(self.high), count=self.n + self.buckets, bitorder="little")
            ends = (np.flatnonzero(bits == 0) - np.arange(self.buckets)).__getitem__
        for a in range(0, len(x), 1 << 16):
            part = x[a : a + (1 << 16)]
            bucket = (part >> np.uint64(self.low_bits)).astype(np.int64)
            inside = np.flatnonzero(bucket < self.buckets)
            bucket = bucket[inside]
            low = part[inside] & ((np.uint64(1) << np.uint64(self.low_bits)) - np.uint64(1))
            begin = np.where(bucket > 0, ends(np.maximum(bucket - 1, 0)), 0)
            end = ends(bucket)
            stop = end.copy()
            while (go := begin < end).any():  # halve what is left of each bucket
                middle = (begin + end) // 2
                less = go & (self.low[np.minimum(middle, self.n - 1)] < low)
                begin, end = np.where(less, middle + 1, begin), np.where(go & ~less, middle, end)
            at[a + inside] = begin
            same[a + inside] = (begin < stop) & (self.low[np.minimum(begin, self.n - 1)] == low)
        return at, same

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        low = self.low[i].astype(np.uint64)
        if len(i) * 16 > self.n:  # so many at once read the unary part through
            place = np.flatnonzero(np.unpackbits(np.asarray(self.high), count=self.n + self.buckets, bitorder="little"))[i]
            return ((place - i).astype(np.uint64) << np.uint64(self.low_bits)) | low
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, i, "right") - 1
        bits = np.unpackbits(np.asarray(self.high).reshape(-1, 8)[word], axis=1, bitorder="little")
        place = word * 64 + (np.cumsum(bits, axis=1, dtype=np.uint8) <= (i - ones[word])[:, None]).sum(axis=1)
        return ((place - i).astype(np.uint64) << np.uint64(self.low_bits)) | low


class Trie:
    """Contexts and their successors, both with quantised probabilities."""

    def __init__(self, context: np.ndarray, own: np.ndarray, of: np.ndarray, successor: np.ndarray, share: np.ndarray, folder: str):
        """Distinct sorted contexts (64 bits) with a probability each, and their successors (32 bits) with theirs.

        ``of`` is the place of each successor's context; successors are sorted by it and then by value.
        """
        self.contexts = EliasFano(context, folder, "contexts")
        self.pointers = EliasFano(np.searchsorted(of, np.arange(len(context) + 1)).astype(np.uint64), folder, "pointers")
        self.successors = EliasFano((of.astype(np.uint64) << np.uint64(32)) | successor, folder, "successors")
        self.own, self.codes = self._codes(own, folder, "own"), self._codes(share, folder, "codes")

    @staticmethod
    def _codes(probability: np.ndarray, folder: str, name: str) -> np.ndarray:
        codes = np.minimum(1 + np.rint(-np.log10(np.maximum(probability, 1e-13)) * STEPS), 65535).astype(np.uint16)
        codes.tofile(os.path.join(folder, name))
        return np.memmap(os.path.join(folder, name), np.uint16, "r") if len(codes) else codes

    def look_up(self, context: np.ndarray, fan: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of contexts and of successors, ``fan`` of them for each context; 0 where the trie has none."""
        own, out = np.zeros(len(context), np.uint16), np.zeros(len(successor), np.uint16)
        rank, known = self.contexts.successor(context)
        own[known] = self.own[rank[known]]
        begin, end = np.zeros(len(context), np.int64), np.zeros(len(context), np.int64)
        begin[known], end[known] = self.pointers[rank[known]], self.pointers[rank[known] + 1]
        of = np.repeat(np.arange(len(context)), fan)
        asked = np.flatnonzero((begin < end)[of])  # others have no successors
        of = of[asked]
        at, same = self.successors.successor((rank[of].astype(np.uint64) << np.uint64(32)) | successor[asked])
        same &= at < end[of]
        out[asked[same]] = self.codes[at[same]]
        return own, out


def probability(codes: np.ndarray) -> np.ndarray:
    """The probabilities that codes stand for."""
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)
