"""Removing passages that repeat across or within documents, by hashes of fixed-length strings.

No suffixes are sorted, and only the strings that may repeat are hashed and compared across the corpus, in three rounds of ever
finer keys, which are the same in every task:

1. *Stretches*: neighbouring strings that share the 32-byte seed with the smallest mark. A stretch whose whole text occurs
   earlier is settled with one name.
2. *Seeds*: that seed itself, for stretches not settled. If no other one has it, its strings are unique.
3. *Strings*: every single string of the remaining stretches, which are those at the edges of repeated passages. They are put
   in buckets by their first bytes, and the depth is doubled step by step: the bucket at depth 2h is named by a hash of the
   buckets at depth h here and h bytes on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import MIX_A, MIX_B, chunks, distinct_counts, hand_back_memory, pair, text_buffers
from landfall.llm.keyed import answers, as_table, ask, ask_rows, dealt, part_count

LENGTH, SEED = 100, 32
PART_BYTES = 4 << 20
#: Texts hashed together: arrays for so many bytes stay in the processor's cache.
RUN_BYTES = 1 << 17
_PLACE = np.uint64((1 << 32) - 1)
_ASKED = "part long, bucket long, keys binary, amounts binary"


def words_of(data: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each place, as one number."""
    return np.ascontiguousarray(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)))


def span_names(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the text of each span (8 bytes at least). Spans may overlap."""
    sizes = ends - starts
    names = sizes.astype(np.uint64)
    for at in range(0, int(sizes.max(initial=0)), 8):
        names = pair(names, words[np.minimum(starts + at, ends - 8)])
    return names


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of the string of ``length`` bytes (8 at least) that begins at each place, refined by doubling the depth."""
    names, depth = words_of(data), 8
    while depth < length:
        step = min(depth, length - depth)
        names, depth = pair(names[:-step], names[step:]), depth + step
    return names


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The strings of ``length`` bytes inside the texts, in stretches: first, last, name and seed of each stretch."""
    size = len(data) - length + 1
    if size <= 0:
        none = np.zeros(0, np.uint64)
        return {"first": none.astype(np.int64), "last": none.astype(np.int64), "stretch": none, "seed": none}
    words = words_of(data)
    # A mark is a plain sum over the bytes of a seed: it only chooses among the seeds of a string.
    marks = words * MIX_A
    marks = marks[:-8] + words[8:]
    marks = marks[:-16] * MIX_B + marks[16:]
    # The place in the low bits makes the leftmost of equal marks the smallest.
    marks &= ~_PLACE
    marks |= np.arange(len(marks), dtype=np.uint64)
    smallest = _smallest(marks, length - SEED + 1)
    changes = np.ones(size + 1, bool)
    np.not_equal(smallest[1:], smallest[:-1], out=changes[1:-1])
    # Strings that reach into the next text are in stretches of their own.
    ends = offsets[1:]
    changes[np.concatenate([np.maximum(ends - length + 1, offsets[:-1]), ends]).clip(0, size)] = True
    first = np.flatnonzero(changes[:-1])
    last = np.append(first[1:], size) - 1
    own = first + length <= ends[np.searchsorted(ends, first, "right")]
    first, last = first[own], last[own]
    seeds = (smallest[first] & _PLACE).astype(np.int64)
    return {"first": first, "last": last, "stretch": span_names(words, first, last + length), "seed": span_names(words, seeds, seeds + SEED)}


def _covered(first: np.ndarray, last: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` bytes belong to strings that begin in the ranges first to last."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, first, 1)
    np.add.at(depth, last + length, -1)
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def _placed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each key among them, and whether an equal key stands before it."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    at = np.flatnonzero(new)
    places, again = np.empty(len(keys), np.int64), np.ones(len(keys), bool)
    places[order] = np.cumsum(new) - 1
    if len(keys):
        again[np.minimum.reduceat(order, at)] = False
    return ordered[at], places, again


def _ordered(table: pa.Table) -> pa.Table:
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))


class Part:
    """One part's strings, with what the replies so far settle."""

    def __init__(self, table: pa.Table, length: int):
        self.table = _ordered(table)
        self.data, self.offsets = text_buffers(self.table["text"])
        self.length = length
        self.runs = [(a, b, stretches(self.data[self.offsets[a] : self.offsets[b]], self.offsets[a : b + 1] - self.offsets[a], length)) for a, b in chunks(self.offsets, RUN_BYTES)]
        self.stretch, self.seed = (np.concatenate([r[k] for *_, r in self.runs] or [np.zeros(0, np.uint64)]) for k in ("stretch", "seed"))

    def open(self, replies: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that occur earlier as a whole; keys of the seeds of the others."""
        keys, at_key, settled = _placed(self.stretch)
        settled |= answers(replies, keys, parts, "u1")[at_key].astype(bool)
        return settled, self.seed[~settled]

    def edges(self, replies: pa.Table, parts: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Settled stretches; for each run of texts, the strings left to compare; all their names."""
        settled, seeds = self.open(replies, parts)
        keys, at_key, _ = _placed(seeds)
        fine = np.zeros(len(settled), bool)
        fine[~settled] = answers(replies, keys, parts, "u1", first=parts)[at_key].astype(bool)
        at, places, names = 0, [], [np.zeros(0, np.uint64)]
        for a, b, run in self.runs:
            own = fine[at : at + len(run["first"])]
            at += len(own)
            first, last = run["first"][own], run["last"][own]
            places.append(_spans(first, last))
            if len(first):
                # Only the bytes of these strings are hashed; they keep their order.
                data = self.data[self.offsets[a] : self.offsets[b]]
                held = _covered(first, last, self.length, len(data))
                place = np.cumsum(held) - 1
                names.append(string_names(data[held], self.length)[_spans(place[first], place[last])])
        return settled, places, np.concatenate(names)


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the ranges first to last."""
    size = last - first + 1
    return np.arange(int(size.sum())) + np.repeat(first - (np.cumsum(size) - size), size)


RESULT = "doc_id long, n_bytes long, n_spans long, starts binary, ends binary, kept binary"


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of an array between neighbouring bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def _without(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
    """For texts that lie end to end: sizes, numbers of runs of bytes that are gone, where these start and end, and what is left."""
    begins, stops = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    stops[:-1] &= ~gone[1:]
    sizes = np.diff(offsets)
    filled = sizes > 0
    for edges, at in (begins, offsets[:-1][filled]), (stops, offsets[1:][filled] - 1):
        edges[at] = gone[at]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, offsets)
    runs = np.diff(bounds)
    lost = np.concatenate([[0], np.cumsum(ends - starts)])[bounds]
    base = np.repeat(offsets[:-1], runs)
    return [pa.array(sizes), pa.array(runs), _binary((starts - base).astype("<i8"), bounds), _binary((ends - base).astype("<i8"), bounds), _binary(data[~gone], offsets - lost)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, carry: Sequence[str] = ()) -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts earlier (64 bytes at least).

    Earlier means in a document with a smaller doc_id, or before it in the same one; strings are judged on the input, not on
    what is left. Nulls in doc_id come first, and rows that share an id are ordered by text. Returns doc_id, n_bytes,
    n_spans, starts and ends of the removed runs (64-bit little-endian byte offsets), the kept bytes, and the columns named
    in ``carry`` as fields of the struct ``carried``. A null text is an empty one.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be at least {2 * SEED}")
    parts = part_count(docs, PART_BYTES)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    carried = f"carried {docs.schema['carried'].dataType.simpleString()}"
    # Parts are ranges of ids with about as many bytes each.
    weighed = docs.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.ceil((F.octet_length("text") + 1) / 4096).cast("int"))))
    cuts = weighed.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts if parts > 1 and cuts else [], np.int64))

    def deal(batches):
        for batch in batches:
            part = np.searchsorted(cuts, pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(part.astype(np.int64)), batch["carried"]], ["doc_id", "text", "part", "carried"])

    by_part = dealt(docs.mapInArrow(deal, f"doc_id long, text string, part long, {carried}"), parts, "part").groupBy("part")

    def asks(part: int, keys: np.ndarray, round_: int, count: bool) -> pa.Table:
        keys, counts = distinct_counts(keys)
        return as_table(ask_rows(part, keys, counts if count else np.full(len(keys), part, np.int64), parts, first=round_ * parts), _ASKED)

    def by_stretch(table: pa.Table) -> pa.Table:
        return asks(table["part"][0].as_py(), Part(table, length).stretch, 0, False)

    def by_seed(table: pa.Table, replies: pa.Table) -> pa.Table:
        return asks(table["part"][0].as_py(), Part(table, length).open(replies, parts)[1], 1, True)

    def by_string(table: pa.Table, replies: pa.Table) -> pa.Table:
        return asks(table["part"][0].as_py(), Part(table, length).edges(replies, parts)[2], 2, False)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        part = Part(table, length)
        settled, places, names = part.edges(replies, parts)
        keys, at_key, again = _placed(names)
        again |= answers(replies, keys, parts, "u1", first=2 * parts)[at_key].astype(bool)
        left, at, seen = [], 0, 0
        for (a, b, run), spots in zip(part.runs, places):
            data, offsets = part.data[part.offsets[a] : part.offsets[b]], part.offsets[a : b + 1] - part.offsets[a]
            whole = settled[at : at + len(run["first"])]
            hits = spots[again[seen : seen + len(spots)]]
            at, seen = at + len(whole), seen + len(spots)
            # Strings that begin again, as ranges of starts.
            gone = _covered(np.concatenate([run["first"][whole], hits]), np.concatenate([run["last"][whole], hits]), length, len(data))
            columns = [part.table["doc_id"][a:b], *_without(data, offsets, gone)]
            left.append(pa.table(columns, [f.split()[0] for f in RESULT.split(", ")]))
        hand_back_memory()
        return pa.concat_tables(left).append_column("carried", part.table["carried"])

    def is_earlier(part: int, facts: np.ndarray) -> np.ndarray:
        return (facts < part).astype("u1")

    def first_part(bucket: int, keys: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return amounts.astype("<i8")

    stretch = ask(by_part.applyInArrow(by_stretch, _ASKED), "min", first_part, is_earlier, parts)
    seed = ask(by_part.cogroup(stretch.groupBy("part")).applyInArrow(by_seed, _ASKED), "sum", lambda bucket, keys, n: (n > 1).astype("u1"), lambda part, facts: facts, parts)
    both = stretch.union(seed)
    string = ask(by_part.cogroup(both.groupBy("part")).applyInArrow(by_string, _ASKED), "min", first_part, is_earlier, parts)
    return by_part.cogroup(both.union(string).groupBy("part")).applyInArrow(cut, f"{RESULT}, {carried}")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
