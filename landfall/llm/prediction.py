"""Scoring documents by prediction by partial matching (PPM) over bytes.

The context trie holds, for each context of up to ORDER bytes, how often each byte followed it in the training
documents. A byte is coded in the longest context that has seen it. Each context passed on the way costs an
escape, estimated from its number of different followers, and the followers it has seen are excluded below it.

The trie may outgrow any machine, so it stays dealt by the two bytes nearest to the coded byte: longer contexts
that end in them are all in one place. Parts of the corpus ask for the code lengths of their distinct contexts only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import LOWER, HashTable, chunks, span_hashes, spaced, sums, text_buffers, word_spans
from landfall.llm.keyed import answers, as_table, ask, ask_rows, part_count, spread

ORDER = 6
#: Share of one sighting that each follower of a context gives up to the escape.
DISCOUNT = 0.4
#: Text in a part; the trie is dealt into as many key ranges as there are parts.
PART_BYTES = 8 << 20
#: 0xFF is in no UTF-8 text: it stands before and after each document.
EDGE = 0xFF
END_OF_TEXT = 0x5851F42D4C957F2C
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte and each end of text: its context, nearest byte first, then itself. Also each text's bounds."""
    text, starts = spaced(data, offsets, before=ORDER, after=1, fill=EDGE)
    wide = text.astype(np.uint64)
    keys = wide[ORDER:] << np.uint64(56 - 8 * ORDER)
    for k in range(1, ORDER + 1):
        keys |= wide[ORDER - k : -k] << np.uint64(64 - 8 * k)
    lengths = np.diff(offsets) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    if len(lengths) > 1:
        own = np.ones(len(keys), bool)
        for k in range(ORDER):
            own[starts[1:] - ORDER - 1 - k] = False
        keys = keys[own]
    return keys, bounds


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Even hashes of the lower-cased words of each text, with each text's bounds."""
    text, starts = spaced(LOWER[data], offsets)
    first, end = word_spans(text)
    return span_hashes(text, first, end) & ~np.uint64(1), np.searchsorted(first, np.append(starts, len(text)))


def _groups(values: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for each distinct value, and how many there are."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[False], values[order][1:] != values[order][:-1]])
    out = np.empty(len(values), np.int64)
    out[order] = np.cumsum(new)
    return out, int(new.sum()) + 1


def code_lengths(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each key's byte in its context.

    ``keys`` hold all contexts that share their two nearest bytes; ``pairs[a, b]`` counts b after a everywhere.
    """
    byte = keys >> np.uint64(56 - 8 * ORDER) & np.uint64(0xFF)
    out, coded = np.zeros(len(keys)), np.zeros(len(keys), bool)

    def step(seen: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Codes what this context has seen, else adds its escape; total and kinds are without the excluded bytes."""
        nonlocal coded
        now = ~coded & (seen > 0)
        out[now] += np.log10((seen[now] - DISCOUNT) / total[now])
        escape = ~coded & (seen == 0) & (total > 0)
        out[escape] += np.log10(DISCOUNT * kinds[escape] / total[escape])
        coded |= now

    longer_kinds, longer_of, shown = np.zeros(len(keys)), None, None
    for order in range(ORDER, 1, -1):
        context = keys >> np.uint64(64 - 8 * order)
        of, n = _groups(context)
        follower, pairs_here = _groups(context << np.uint64(8) | byte)
        count = np.bincount(follower, counts, pairs_here)
        one = np.empty(pairs_here, np.int64)
        one[follower] = np.arange(len(keys))
        one = one[count > 0]
        seen, total, kinds = count[follower], np.bincount(of, counts, n)[of], np.bincount(of[one], minlength=n)[of]
        excluded = 0 if longer_of is None else np.bincount(longer_of[shown], seen[shown], longer_of.max() + 1)[longer_of]
        step(seen, total - excluded, kinds - longer_kinds)
        longer_kinds, longer_of, shown = kinds, of, one
        # Below the longest, a byte counts once for each longer context it was new in (update exclusion).
        counts = np.zeros(len(keys), np.int64)
        counts[one] = 1
    near, byte = (keys >> np.uint64(56)).astype(np.int64), byte.astype(np.int64)
    seen = pairs[near, byte].astype(float)
    excluded = np.bincount(longer_of[shown], seen[shown], longer_of.max() + 1)[longer_of]
    kinds = (pairs > 0).sum(1)[near]
    step(seen, pairs.sum(1)[near] - excluded, kinds - longer_kinds)
    alone = pairs.sum(0)
    step(alone[byte].astype(float), alone.sum() - ((pairs > 0) * alone).sum(1)[near], (alone > 0).sum() - kinds)
    out[~coded] -= np.log10(max(1, 256 - int((alone > 0).sum())))
    return out


def _distinct(docs: pa.Table, of, once: int | None = None, extra: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part, with their counts in its training documents. Keys are even.

    ``once`` is a key that each document has once; ``extra`` keys are asked about besides.
    """
    data, offsets = text_buffers(docs["text"])
    held = docs["held_out"].to_numpy()
    found = [extra | np.uint64(1)]
    if once is not None:
        found.append(np.uint64(once) | held)
    for a, b in chunks(offsets):
        keys, bounds = of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        # The lowest bit marks what isn't learned from, so that one sort serves both.
        found.append(keys | np.repeat(held[a:b], np.diff(bounds)))
    keys = np.concatenate(found)
    found.clear()
    keys.sort()
    new = np.ones(len(keys), bool)
    np.greater(keys[1:] ^ keys[:-1], 1, out=new[1:])
    at = np.flatnonzero(new)
    learned = np.zeros(len(keys) + 1, np.uint32)
    np.cumsum(keys & np.uint64(1) == 0, out=learned[1:])
    return keys[at] & ~np.uint64(1), np.diff(learned[np.append(at, len(keys))]).astype(np.int64)


def _roll_call(buckets: int) -> np.ndarray:
    """Two keys of each key range, by which a part learns the range's distinct words and their total."""
    of = spread(np.arange(1 << 16, dtype=np.uint64) << np.uint64(48), buckets)
    _, first = np.unique(of, return_index=True)
    return np.sort(np.concatenate([first.astype(np.uint64) << np.uint64(48), (first.astype(np.uint64) << np.uint64(48)) + np.uint64(2)]))


def byte_pairs(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the training documents: 65,536 sums."""

    def run(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for a, b in chunks(offsets):
                text, _ = spaced(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], before=1, after=1, fill=EDGE)
                total += np.bincount(text[:-1].astype(np.int64) << 8 | text[1:], minlength=1 << 16)
                total[-1] -= b - a - 1  # the edges of neighbouring texts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    out = np.zeros(1 << 16, np.int64)
    for pair, n in docs.where("not held_out").select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(256, 256)


def score(docs: DataFrame) -> DataFrame:
    """Scores whole texts by a model of those rows of (doc_id, text, held_out) that aren't held out.

    ``score`` is the model's log10 probability of the text and its end. ``base_score`` is that of a plain
    word count with one added everywhere. A null text is an empty one. Without training rows, every byte is equally likely.
    """
    parts = part_count(docs, PART_BYTES)
    docs = docs.select(F.col("doc_id").cast("long"), "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    pairs, calls = byte_pairs(docs), _roll_call(parts)

    def distinct_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _distinct(table, words, END_OF_TEXT, calls)

    def request(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        both = [ask_rows(part, *_distinct(table, contexts), parts), ask_rows(part, *distinct_words(table), parts, first=parts)]
        return as_table({k: both[0][k] + both[1][k] for k in both[0]}, "part long, bucket long, keys binary, amounts binary")

    def finish(bucket: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if bucket < parts:
            return code_lengths(keys, counts, pairs).astype("<f4")
        facts, own = counts.astype("<i8"), np.searchsorted(calls, keys)
        at = np.flatnonzero(calls[np.minimum(own, len(calls) - 1)] == keys)
        facts[at[keys[at] & np.uint64(2) == 0]] = (counts > 0).sum()
        facts[at[keys[at] & np.uint64(2) > 0]] = counts.sum()
        return facts

    def results(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _ = _distinct(table, contexts)
        code = HashTable(keys, answers(replies, keys, parts, "<f4"))
        keys, _ = distinct_words(table)
        count = answers(replies, keys, parts, "<i8", first=parts)
        called = count[np.searchsorted(keys, calls)]
        kinds, total = int(called[calls & np.uint64(2) == 0].sum()), int(called[calls & np.uint64(2) > 0].sum())
        known = HashTable(keys, count)
        ends = count[np.searchsorted(keys, np.uint64(END_OF_TEXT))]
        data, offsets = text_buffers(table["text"])
        out = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        for a, b in chunks(offsets):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            keys, bounds = contexts(part, own)
            out["score"].append(sums(code.get(keys, 0).astype(np.float64), bounds))
            keys, bounds = words(part, own)
            counts = known.get(keys, 0)
            out["n_tokens"].append(np.diff(bounds) + 1)
            out["n_known"].append(sums(counts > 0, bounds) + (ends > 0))
            out["base_score"].append(sums(np.log10((counts + 1) / (total + kinds + 1)), bounds) + np.log10((ends + 1) / (total + kinds + 1)))
        columns = {k: pa.array(np.concatenate(v)) for k, v in out.items()}
        columns |= {"doc_id": table["doc_id"], "held_out": table["held_out"], "train_tokens": pa.array(np.full(table.num_rows, total))}
        return pa.table({f.split()[0]: columns[f.split()[0]] for f in SCORED.split(", ")})

    replies = ask(docs.groupBy("part").applyInArrow(request, "part long, bucket long, keys binary, amounts binary"), "sum", finish, lambda part, facts: facts, parts)
    return docs.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(results, SCORED)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document; those whose id has checksum 2 modulo 7 are held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score(docs.select("doc_id", "text", held_out.alias("held_out")))
