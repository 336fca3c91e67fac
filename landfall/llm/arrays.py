"""Numpy views of Arrow text columns and the vectorised word and hash steps built on them.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D), which never
cuts a UTF-8 character. Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_A, MIX_B, MIX_C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xBF58476D1CE4E5B9)
#: Texts are worked on in runs of about so many bytes, which keeps the arrays in the processor's cache.
CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def hand_back_memory() -> None:
    """Returns freed memory to the system: Python workers are reused, and would keep what earlier tasks needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each one; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together; a longer text stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(count, max(first + 1, last))
        yield first, last
        first = last


def spaced(data: np.ndarray, offsets: np.ndarray, before: int = 0, after: int = 1, fill: int = 0x20) -> tuple[np.ndarray, np.ndarray]:
    """Copies texts into one array with filler bytes around each; returns it and where each text starts."""
    count = len(offsets) - 1
    lengths = np.diff(offsets)
    starts = offsets[:-1] - offsets[0] + np.arange(count) * (before + after) + before
    out = np.full(len(data) + count * (before + after), fill, np.uint8)
    if count == 1:
        out[before : before + len(data)] = data
    else:
        keep = np.ones(len(out), bool)
        for i in range(before):
            keep[starts - 1 - i] = False
        for i in range(after):
            keep[starts + lengths + i] = False
        out[keep] = data
    return out, starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = x * MIX_A
    x ^= x >> np.uint64(32)
    x *= MIX_B
    x ^= x >> np.uint64(29)
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two hashes, in this order."""
    x = a * MIX_C
    x ^= x >> np.uint64(31)
    return mix(x + b)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for spans that don't overlap and ascend.

    Eight bytes at a time: short spans take one or two steps, long ones as many as they need.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    lengths = ends - starts
    out = lengths.astype(np.uint64) * MIX_B
    live, at = np.arange(len(starts)), starts.copy()
    while len(live):
        left = ends[live] - at
        value = np.ascontiguousarray(words[at]).view("<u8").ravel()
        short = np.minimum(left, 8).astype(np.uint64)
        value &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short * np.uint64(8))
        out[live] = pair(out[live], value)
        more = left > 8
        live, at = live[more], at[more] + 8
    return out


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array that begins anywhere and ends with white space."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    ordered = np.sort(values)
    if not len(ordered):
        return ordered, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.diff(np.append(first, len(ordered)))


class HashTable:
    """A fixed map from 64-bit keys to values, looked up for whole arrays at once."""

    EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, self.EMPTY, np.uint64), np.zeros(1 << bits, values.dtype)
        at, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at] == self.EMPTY
            self.keys[at[free]] = keys[left[free]]
            done = self.keys[at] == keys[left]
            self.values[at[done]] = values[left[done]]
            at, left = (at[~done] + 1) & self.mask, left[~done]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MIX_A ^ (keys >> np.uint64(29)) * MIX_B) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray, default) -> np.ndarray:
        at = self._slot(keys)
        out, found = self.values[at], self.keys[at]
        left = np.flatnonzero(found != keys)
        at, found = at[left], found[left]
        while len(left):
            gone = found == self.EMPTY
            out[left[gone]] = default
            left, at = left[~gone], (at[~gone] + 1) & self.mask
            found = self.keys[at]
            hit = found == keys[left]
            out[left[hit]] = self.values[at[hit]]
            left, at, found = left[~hit], at[~hit], found[~hit]
        return out
