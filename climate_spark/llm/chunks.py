"""Token ids of texts, encoding every distinct chunk of text once.

Tokenizers whose pieces never cross a gap between words give a text the ids of
its chunks on end.  A task therefore keeps the ids of chunks it has met.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from climate_spark.llm import words


class ChunkIds:
    """Ids by chunk, in one flat array.  Forgets everything beyond ``limit`` chunks, which bounds its memory."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        """``encode`` gives the ids of all its chunks on end, and how many each has."""
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.counts = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    @staticmethod
    def _room(array: np.ndarray, size: int) -> np.ndarray:
        return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, len(array) // 2), array.dtype)])

    def _learn(self, fresh: list[str]) -> None:
        ids, counts = self.encode(fresh)
        have, more = len(self.place), len(self.place) + len(fresh)
        self.ids = self._room(self.ids, self.used + len(ids))
        self.starts, self.counts = self._room(self.starts, more), self._room(self.counts, more)
        self.ids[self.used : self.used + len(ids)] = ids
        self.counts[have:more] = counts
        self.starts[have:more] = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        self.place.update(zip(fresh, range(have, more)))

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks on end, and how many each chunk has."""
        fresh = list(set(chunks).difference(self.place))
        if len(self.place) + len(fresh) > self.limit and self.place:
            self._clear()
            fresh = list(set(chunks))
        if fresh:
            self._learn(fresh)
        at = np.fromiter(map(self.place.__getitem__, chunks), np.int64, len(chunks))
        counts = self.counts[at]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[at] - ends + counts, counts) + np.arange(total)], counts


class WordIds:
    """Ids by word, found by the word's 64-bit hash without making a string of it.

    A table of hash ends leads to a known word at once; the few words that share
    an end are searched for among all known hashes.
    """

    SLOTS = 1 << 23

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        """``encode`` gives the ids of all its words on end, and how many each has.  Beyond ``limit`` words all are forgotten."""
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.order, self.table = np.zeros(0, np.int64), np.zeros(self.SLOTS, np.int32)

    def _find(self, hashed: np.ndarray) -> np.ndarray:
        """Number of every known word, -1 for the others."""
        if not len(self.hashes):
            return np.full(len(hashed), -1)
        at = self.table[hashed & np.uint64(self.SLOTS - 1)]
        other = np.flatnonzero(self.hashes[at] != hashed)
        if len(other):
            near = self.order[np.minimum(np.searchsorted(self.hashes, hashed[other], sorter=self.order), len(self.order) - 1)]
            at[other] = np.where(self.hashes[near] == hashed[other], near, -1)
        return at

    def _learn(self, hashed: np.ndarray, fresh: list[str]) -> None:
        ids, counts = self.encode(fresh)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts, self.ids = np.concatenate([self.counts, counts]), np.concatenate([self.ids, ids])
        self.hashes = np.concatenate([self.hashes, hashed])
        self.order = np.argsort(self.hashes)
        self.table[hashed & np.uint64(self.SLOTS - 1)] = np.arange(len(self.hashes) - len(hashed), len(self.hashes))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on end, and how many each word has."""
        hashed = words.hashes(data, starts, ends)
        at = self._find(hashed)
        if (at < 0).any():
            if len(self.hashes) > self.limit:
                self._clear()
                at = np.full(len(hashed), -1)
            miss = np.flatnonzero(at < 0)
            new, first = np.unique(hashed[miss], return_index=True)
            self._learn(new, [data[starts[i] : ends[i]].tobytes().decode() for i in miss[first].tolist()])
            at[miss] = self._find(hashed[miss])
        counts = self.counts[at]
        stop = np.cumsum(counts)
        total = int(stop[-1]) if len(stop) else 0
        return self.ids[np.repeat(self.starts[at] - stop + counts, counts) + np.arange(total)], counts
