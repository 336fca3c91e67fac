"""Encoding many texts into one array of byte-level BPE ids.

Texts are worked on together as arrays: where pre-tokens begin, a hash for each, and ids for the distinct ones that
are new, merged row by row as in :mod:`landfall.llm.bpe`. A worker keeps the ids of pre-tokens it has seen, also from one task to the
next, in a few flat arrays of bounded size. The ids are those of the tokenizers library for the same definition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from landfall.llm.arrays import span_hashes
from landfall.llm.bpe import SHORT, Vocabulary, merge_long, merge_rows
from landfall.llm.words import BLANK, WHITE, groups

#: Characters of text worked on together, and distinct pre-tokens whose ids a worker remembers.
GROUP_CHARS, REMEMBERED = 1 << 20, 600_000
#: Letters that may follow an apostrophe as one pre-token.
SHORT_FORMS = {"s", "t", "m", "d", "re", "ve", "ll"}


def word_starts(codes: np.ndarray, begins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in texts of code points that begin at ``begins``."""
    of = classes[codes]
    kind = np.minimum(of, WHITE)
    start = np.ones(len(codes), bool)
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    edge = np.zeros(len(codes), bool)
    edge[begins] = True
    # The last white character before other text stands alone; a blank joins what follows.
    after = np.flatnonzero(start[1:] & (kind[:-1] == WHITE) & ~edge[1:]) + 1
    start[after - 1] = True
    start[after] = of[after - 1] != BLANK
    start |= edge
    marks = np.flatnonzero(start & (codes == 0x27))
    if len(marks):
        ends = np.append(begins, len(codes))[np.searchsorted(begins, marks, "right")]
        for i, end in zip(marks.tolist(), ends.tolist()):
            next_two = "".join(map(chr, codes[i + 1 : min(i + 3, end)].tolist()))
            size = next((n for n in (2, 1) if len(next_two) >= n and next_two[:n] in SHORT_FORMS), 0)
            if size:
                start[i + 1 : i + 1 + size] = False
                if i + 1 + size < len(codes):
                    start[i + 1 + size] = True
    return np.flatnonzero(start)


def gathered(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[first[i]:first[i] + counts[i]] for all i, one after another."""
    ends = np.cumsum(counts)
    return values[np.repeat(first - ends + counts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)]


class ArrayEncoder:
    """Encodes texts with a tokenizer definition; ``classes`` are those of :func:`landfall.llm.words.character_classes`."""

    def __init__(self, definition: str, classes: np.ndarray):
        self.vocabulary, self.classes = Vocabulary(definition), classes
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _merged(self, data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-tokens data[first:first + size], and how many each has."""
        counts, rows_of = np.zeros(len(first), np.int32), []
        order = np.argsort(sizes, kind="stable")
        ends = np.flatnonzero(np.diff(sizes[order], append=-1)) + 1
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            own, size = order[a:b], int(sizes[order[a]])
            parts = self.vocabulary.first[data[first[own][:, None] + np.arange(size)]]
            if size > SHORT:
                done = [(np.array([k]), merge_long(row, self.vocabulary.pairs)[None]) for k, row in enumerate(parts)]
            else:
                done = merge_rows(parts, self.vocabulary.pairs)
            for rows, ids in done:
                counts[own[rows]] = ids.shape[1]
                rows_of.append((own[rows], ids))
        at = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.uint32)
        for rows, ids in rows_of:
            out[at[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out, counts

    def _learn(self, hashes: np.ndarray, data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> None:
        """Adds pre-tokens that aren't known yet."""
        ids, counts = self._merged(data, first, sizes)
        at = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes, self.first, self.counts = every[order], np.concatenate([self.first, at])[order], np.concatenate([self.counts, counts])[order]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        lengths = np.array([len(t) for t in texts], np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        if not joined:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        start = word_starts(codes, bounds[:-1][lengths > 0], self.classes)
        data, first = np.frombuffer(joined.encode(), np.uint8), start
        if len(data) > len(codes):
            width = np.ones(len(codes), np.int8)
            for least in (0x80, 0x800, 0x10000):
                width += codes >= least
            first = (np.cumsum(width, dtype=np.int64) - width)[start]
        sizes = np.diff(np.append(first, len(data)))
        hashes, example, word = np.unique(span_hashes(data, first, first + sizes), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = self.hashes[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if len(self.hashes) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(hashes[new], data, first[example[new]], sizes[example[new]])
            at = np.searchsorted(self.hashes, hashes)
        counts = self.counts[at][word].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(counts)])
        return gathered(self.ids, self.first[at][word], counts), total[np.searchsorted(start, bounds)]

    def encode(self, texts: Iterable[str | None], end_id: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts the ids of all, and where each text's begin and end. ``end_id`` is put after every text; a null text is empty."""
        for group in groups(texts, GROUP_CHARS):
            if self.cut and any(mark in text for mark in self.vocabulary.special for text in group):
                # Special tokens are cut out of a text before anything else.
                parts = [self.cut.split(text) for text in group]
                ids, bounds = self._encode([p for own in parts for k, p in enumerate(own) if not k % 2])
                marks = [[self.vocabulary.special[p] for p in own[1::2]] for own in parts]
                inner = np.concatenate([[0], np.cumsum([len(m) + 1 for m in marks])])
                places = np.concatenate([bounds[a + 1 : b] for a, b in zip(inner, inner[1:])])
                ids = np.insert(ids, places, [i for own in marks for i in own])
                bounds = bounds[inner] + np.concatenate([[0], np.cumsum([len(m) for m in marks])])
            else:
                ids, bounds = self._encode(group)
            if end_id is not None:
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            yield ids.astype("<u4", copy=False), bounds


@lru_cache(1)
def shared_encoder(definition: str, classes: bytes) -> ArrayEncoder:
    """The encoder of this worker, which later tasks find again with all it remembers."""
    return ArrayEncoder(definition, np.frombuffer(classes, np.uint8))


def binary_ids(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of an id array that follow each other, each as bytes (32-bit little-endian)."""
    offsets = np.append(starts, ends[-1:] if len(ends) else 0).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])
