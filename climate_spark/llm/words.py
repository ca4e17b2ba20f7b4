"""Words of many texts at once, found and hashed on the flat buffers of an Arrow column.

A word is a run of bytes other than space and U+0009 to U+000D.  Nothing here
knows Spark; the functions run inside Arrow-fed tasks, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)

# Bytes of text worked on at once, which bounds a task's memory and keeps arrays small enough to be reused.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= _M1
    x ^= x >> np.uint64(33)
    x *= _M2
    x ^= x >> np.uint64(33)
    return x


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, and one row at least."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def buffers(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each begins (one more entry than texts); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    own = np.frombuffer(data, np.uint8, at[-1] - at[0], at[0])
    return (_LOWER[own] if lower else own), at - at[0]


def words(data: np.ndarray, at: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more entry than texts).

    ``apart`` tells for each byte whether it parts words.
    """
    solid = ~apart[data]
    edge = at[(at > 0) & (at < len(data))]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[edge] = solid[edge]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[edge - 1] = solid[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes, eight bytes at a step."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    left = ends - starts
    load = lambda at, n: eights[at].view("<u8")[:, 0] & _KEEP[np.minimum(n, 8)]
    out = mix(load(starts, left) + left.astype(np.uint64) * _M2)
    more = np.flatnonzero(left > 8)
    at, left = starts[more] + 8, left[more] - 8
    while len(more):
        out[more] = mix(out[more] * np.uint64(5) + load(at, left))
        go = left > 8
        more, at, left = more[go], at[go] + 8, left[go] - 8
    return out


def windows(hashed: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words inside one text, and the index of each text's first run.

    A text of fewer words, but one at least, has its whole word sequence as its one run.
    """
    count = np.diff(first)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    out = np.zeros(len(start), np.uint64)
    short = np.repeat((count < n) & (count > 0), runs)
    size = np.repeat(np.minimum(count, n), runs)
    for k in range(n):
        add = hashed[np.minimum(start + k, len(hashed) - 1)] if len(hashed) else out
        out = np.where(size > k, mix(out * np.uint64(3) + add), out) if short.any() else mix(out * np.uint64(3) + add)
    return out, at
