"""Byte-level BPE encoding and decoding over contiguous arrays of pair ranks.

A short word holds its parts and the ranks of adjacent pairs side by side. The smallest rank is
found by a scan, the boundary it stands for is deleted, and only the ranks beside it are looked up
again. Words of one length are worked on together as the rows of an array, which keeps every row
contiguous. Long words keep the same order of merges with a queue instead of scans.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import HashTable
from landfall.llm.words import WordEncoder, character_classes, slices, tokenizer_json

#: Words of more bytes than this are merged with a queue.
SHORT = 64
NO_RANK = np.int64(1 << 62)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Ids, merges and special tokens of a byte-level BPE definition (the JSON of a tokenizer file)."""

    def __init__(self, definition: str):
        model, of = json.loads(definition), byte_characters()
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for text, i in ids.items():
            self.bytes[i] = bytes(of[c] for c in text) if text not in self.special else text.encode()
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.first = np.array([ids[c] for _, c in sorted((b, c) for c, b in of.items())], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.uint64)
        # A pair's value orders by rank and carries the id it merges into.
        self.pairs = HashTable(pairs, np.array([rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)], np.int64))


def _look_up(pairs: HashTable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    return pairs.get(keys.ravel(), NO_RANK).reshape(keys.shape)


def merge_rows(parts: np.ndarray, pairs: HashTable) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merges words of one length (rows of part ids); returns (row numbers, their final ids) by final length."""
    rows, done = np.arange(len(parts)), []
    ranks = _look_up(pairs, parts[:, :-1], parts[:, 1:])
    while parts.shape[1] > 1 and len(rows):
        n, width = parts.shape
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(n), at]
        live = best < NO_RANK
        if not live.all():
            done.append((rows[~live], parts[~live]))
            rows, parts, ranks, at, best = rows[live], parts[live], ranks[live], at[live], best[live]
            n = len(rows)
            if not n:
                break
        each = np.arange(n)
        parts[each, at] = best & 0xFFFFFFFF
        keep = np.ones((n, width), bool)
        keep[each, at + 1] = False
        parts = parts[keep].reshape(n, width - 1)
        keep = np.ones((n, width - 1), bool)
        keep[each, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
        ranks[before, at[before] - 1] = _look_up(pairs, parts[before, at[before] - 1], parts[before, at[before]])
        ranks[after, at[after]] = _look_up(pairs, parts[after, at[after]], parts[after, at[after] + 1])
    if len(rows):
        done.append((rows, parts))
    return done


def merge_long(parts: np.ndarray, pairs: HashTable) -> np.ndarray:
    """Merges one long word: the same merges in the same order, from a queue of (rank, place)."""
    size, ids = len(parts), parts.tolist()
    after, before, gone = [*range(1, size + 1)], [*range(-1, size - 1)], [False] * size
    start = _look_up(pairs, parts[:-1], parts[1:])
    queue = [(v, i, ids[i], ids[i + 1]) for i, v in enumerate(start.tolist()) if v < NO_RANK]
    heapq.heapify(queue)
    known: dict[tuple[int, int], int] = {}
    while queue:
        value, i, a, b = heapq.heappop(queue)
        j = after[i]
        if gone[i] or j >= size or ids[i] != a or ids[j] != b:
            continue
        ids[i], gone[j], after[i] = value & 0xFFFFFFFF, True, after[j]
        if after[j] < size:
            before[after[j]] = i
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < size:
                key = (ids[x], ids[y])
                if key not in known:
                    known[key] = int(_look_up(pairs, np.array([key[0]]), np.array([key[1]]))[0])
                if known[key] < NO_RANK:
                    heapq.heappush(queue, (known[key], x, *key))
    return np.array([t for t, off in zip(ids, gone) if not off], np.int64)


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each pre-token, 32-bit little-endian."""
    raw = [w.encode() for w in words]
    out: list[bytes] = [b""] * len(raw)
    lengths = np.array([len(w) for w in raw])
    order = np.argsort(lengths, kind="stable")
    ends = np.flatnonzero(np.diff(lengths[order], append=-1)) + 1
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        of = order[a:b].tolist()
        size = len(raw[of[0]])
        parts = vocabulary.first[np.frombuffer(b"".join([raw[i] for i in of]), np.uint8)].reshape(len(of), size)
        if size > SHORT:
            for i, row in zip(of, parts):
                out[i] = merge_long(row, vocabulary.pairs).astype("<u4").tobytes()
            continue
        for rows, ids in merge_rows(parts, vocabulary.pairs):
            flat, step = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
            for k, row in enumerate(rows.tolist()):
                out[of[row]] = flat[k * step : (k + 1) * step]
    return out


def encoder(vocabulary: Vocabulary, classes: np.ndarray) -> WordEncoder:
    return WordEncoder(lambda words: encode_words(words, vocabulary), vocabulary.special, classes)


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ids, special tokens included; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(vocabulary.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Encodes whole texts and decodes the ids again: doc_id, n_tokens, ids_text (decimal ids joined by commas), decoded.

    A null or empty text has no ids and decodes to an empty text. Other columns of ``docs`` are not read.
    """
    classes = character_classes()

    def run(batches):
        vocabulary = Vocabulary(definition)
        encode, decimal = encoder(vocabulary, classes).encode, [str(i) for i in range(len(vocabulary.bytes))]
        for batch in slices(batches):
            counts, written, decoded = [], [], []
            for raw in encode(batch["text"].to_pylist()):
                ids = np.frombuffer(raw, "<u4")
                counts.append(len(ids))
                written.append(",".join(map(decimal.__getitem__, ids.tolist())))
                decoded.append(decode(ids, vocabulary))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_text", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_text string, decoded string")


def encoded_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_json())
    return coded.select("doc_id", "n_tokens", F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
