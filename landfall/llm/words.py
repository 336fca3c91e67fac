"""Splitting text into the pre-tokens of byte-level BPE, and encoding by distinct pre-token.

The split follows the usual pattern for these vocabularies (contractions; an optional blank
before a run of letters, digits or other marks; white space), worked out on whole arrays of
code points. BPE never merges across pre-tokens, so each distinct one is encoded once a task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import hand_back_memory

#: Characters of text worked on together, and distinct pre-tokens remembered by a task.
GROUP_CHARS, REMEMBERED = 1 << 20, 400_000
#: Documents whose results a task holds before it hands them on.
HANDED_ON = 1000
OTHER, LETTER, DIGIT, WHITE, BLANK = range(5)


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file, read where the job is planned; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library sees it (its Unicode version counts)."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)])
    every = "".join(map(chr, points.tolist()))
    out = np.full(0x110000, WHITE, np.uint8)
    for _, (first, end) in split(every):  # characters of one class stand together
        for kind, before in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
            if len(split(before + every[end - 1])) == 1:
                out[points[first:end]] = kind
    out[0x20] = BLANK
    return out


def split_words(text: str, classes: np.ndarray) -> list[str]:
    """The pre-tokens of a text, in order; joined they are the text."""
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    of = classes[codes]
    kind = np.minimum(of, WHITE)
    start = np.ones(len(codes), bool)
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    after_white = np.flatnonzero(start[1:] & (kind[:-1] == WHITE)) + 1
    start[after_white - 1] = True
    start[after_white] = of[after_white - 1] != BLANK
    for i in np.flatnonzero(start & (codes == 0x27)).tolist():
        size = 2 if text[i + 1 : i + 3] in ("re", "ve", "ll") else 1 if text[i + 1 : i + 2] in ("s", "t", "m", "d") else 0
        if size:
            start[i + 1] = False
            start[i + 1 + size : i + 2 + size] = True
    mark = next(c for c in map(chr, range(0x110000)) if c not in text)
    out = np.full(len(codes) + int(start.sum()), ord(mark), "<u4")
    out[np.arange(len(codes)) + np.cumsum(start)] = codes
    return out.tobytes().decode("utf-32-le").split(mark)[1:]


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches. A task begins here, so what earlier ones freed is handed back first."""
    hand_back_memory()
    for batch in batches:
        for first in range(0, batch.num_rows, HANDED_ON):
            yield batch.slice(first, HANDED_ON)


def with_row(docs: DataFrame, carry: Sequence[str]) -> tuple[DataFrame, str]:
    """doc_id and the struct ``row`` of the text and the columns to carry, so that a text is sent once; and how a result declares it."""
    docs = docs.select(F.col("doc_id").cast("long"), F.struct("text", *(c for c in carry if c != "text")).alias("row"))
    return docs, f", carried {docs.schema['row'].dataType.simpleString()}" if carry else ""


def groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Texts in lists of about ``chars`` characters; a null is an empty text."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, looking each distinct pre-token up once.

    ``learn`` gets new pre-tokens and returns the ids of each as bytes. ``special`` maps the added
    tokens, which are cut out of a text before anything else.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], special: dict[str, int], classes: np.ndarray):
        self.learn, self.classes = learn, classes
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if self.cut and any(s in text for s in self.special):
            return [w for i, part in enumerate(self.cut.split(text)) for w in ([(part,)] if i % 2 else split_words(part, self.classes))]
        return split_words(text, self.classes)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for group in groups(texts):
            words = [self._split(t) for t in group]
            new = set().union(*words).difference(self.known)
            for mark in [w for w in new if isinstance(w, tuple)]:
                self.known[mark] = self.special[mark[0]]
                new.discard(mark)
            if new:
                new = list(new)
                self.known.update(zip(new, self.learn(new)))
            get = self.known.__getitem__
            for w in words:
                yield b"".join(map(get, w))
            if len(self.known) > REMEMBERED:
                self.known.clear()
