"""Words of whole texts as numpy arrays, straight from Arrow string buffers.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
No Python string is made per word: boundaries and 64-bit word hashes come from
vector operations on the UTF-8 bytes, so a task needs memory in proportion to
one slice of documents and not to its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words as a regular expression, for Spark's and Python's engines.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of some documents: ``bounds[i]:bounds[i + 1]`` are those of document i."""

    data: np.ndarray  # UTF-8 bytes of the documents, each followed by one space
    doc_start: np.ndarray  # first byte of each document, and the end of the last
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with a space after each, and where each begins; null counts as empty."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), space, empty)
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of ``texts``; with ``lower`` the letters A-Z count as a-z."""
    data, doc_start = utf8(texts)
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    # Every document ends in a space, so a word never runs into the next document.
    start, end = edge[0::2], edge[1::2]
    if len(start):
        length = np.diff(start, append=len(data))
        place = np.arange(start[0], len(data), dtype=np.int64) - np.repeat(start, length)
        value = _BYTE_VALUES[data[start[0] :]] * powers(_STEP, int(length.max()))[place]
        value[space[start[0] :]] = 0
        hashed = mix(np.add.reduceat(value, start - start[0]))
    else:
        hashed = np.zeros(0, np.uint64)
    return Words(data, doc_start, start, end, hashed, np.searchsorted(start, doc_start))


def windows(hashed: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive items; item i stands for items i .. i + size - 1."""
    n = len(hashed) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + hashed[k : k + n]
    return mix(out)


def take_runs(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``flat[start[0]:start[0] + length[0]]``, then the next run, and so on."""
    ends = np.cumsum(length)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``most`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Neighbouring rows with equal ``key`` as one table each, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)
