"""Periodic runs of words, found on a harmonic grid and measured on a grammar made by recompression.

A run of period p and at least three periods covers two neighbouring points of a grid with spacing p (8 for short
periods), and the words there equal those p words later. So comparing words on one grid for each period, which takes n log n
steps in all, leaves few candidates. How far each reaches is a question for the longest common extension (LCE) of
two places, before them and after them. Texts with candidates are written as a run-length grammar: equal neighbours become
one symbol, then chosen pairs become one, and so on in turns. Equal stretches get equal symbols but for their ends, so an LCE
climbs the grammar as long as symbols agree and comes down where they don't.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import chunks, mix, span_hashes, spaced, text_buffers, word_spans
from landfall.llm.words import slices

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Grid spacing of short periods: a third of the shortest run.
SPACING = LEAST_WORDS // 3
#: Text worked on together, and candidates measured together.
TOGETHER, CANDIDATES = 2 << 20, 1 << 20
FORWARD, BACK = 1, -1
DOCUMENT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass
class Level:
    """One line of the grammar. Everything but ``symbol`` and ``words`` tells how the next line is made of it."""

    symbol: np.ndarray
    words: np.ndarray
    #: Symbols from here on, or back from here, that are equal; 1 where pairs are made.
    alike: dict[int, np.ndarray | None] | None = None
    parent: np.ndarray | None = None
    #: The first and last symbol of each parent.
    ends: dict[int, np.ndarray] | None = None


def _grouped(level: Level, first: np.ndarray, made_of: np.ndarray) -> Level:
    """The next line: a symbol for each group that begins where ``first`` is set, the same for equal ``made_of``."""
    begin = np.flatnonzero(first)
    level.parent = (np.cumsum(first) - 1).astype(np.int32)
    level.ends = {FORWARD: begin.astype(np.int32), BACK: (np.append(begin[1:], len(first)) - 1).astype(np.int32)}
    return Level(np.unique(made_of, return_inverse=True)[1].astype(np.int32), np.add.reduceat(level.words, begin))


def grammar(words: np.ndarray, until: int) -> list[Level]:
    """The lines of a run-length grammar for an array of words, down to about ``until`` symbols."""
    lines, turn = [Level(np.unique(words, return_inverse=True)[1].astype(np.int32), np.ones(len(words), np.int32))], 0
    while len(lines[-1].symbol) > until:
        turn, level = turn + 1, lines[-1]
        symbol = level.symbol.astype(np.int64)
        first = np.ones(len(symbol), bool)
        if turn % 2:
            np.not_equal(symbol[1:], symbol[:-1], out=first[1:])
            begin = np.flatnonzero(first)
            length = np.diff(np.append(begin, len(symbol)))
            place = np.arange(len(symbol)) - np.repeat(begin, length)
            level.alike = {FORWARD: (np.repeat(length, length) - place).astype(np.int32), BACK: (place + 1).astype(np.int32)}
            lines.append(_grouped(level, first, symbol[begin] * (len(symbol) + 1) + length))
        else:
            left = mix(symbol.astype(np.uint64) + np.uint64(turn)) >> np.uint64(63) == 0
            first[1:] = ~(left[:-1] & ~left[1:])
            begin = np.flatnonzero(first)
            second = np.where(np.diff(np.append(begin, len(symbol))) == 2, symbol[np.minimum(begin + 1, len(symbol) - 1)] + 1, 0)
            lines.append(_grouped(level, first, symbol[begin] * (len(symbol) + 1) + second))
    return lines


def common_extension(lines: list[Level], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on (or back from them, both included) are the same. Something must differ before either end."""
    a, b, total = a.astype(np.int64), b.astype(np.int64), np.zeros(len(a), np.int64)
    top = np.zeros(len(a), np.int64)

    def advance(level: Level, own: np.ndarray) -> np.ndarray:
        """Passes one symbol, or equal ones in a row, where both places have the same; returns those."""
        own = own[level.symbol[a[own]] == level.symbol[b[own]]]
        step = 1 if level.alike is None else np.minimum(level.alike[way][a[own]], level.alike[way][b[own]]).astype(np.int64)
        total[own] += step * level.words[a[own]]
        a[own] += way * step
        b[own] += way * step
        return own

    rising = np.arange(len(a))
    for k, level in enumerate(lines[:-1]):
        above, waiting = [], rising
        while len(waiting):
            # Both places must begin a symbol of the next line to go on there.
            x, y = level.parent[a[waiting]], level.parent[b[waiting]]
            ready = (level.ends[way][x] == a[waiting]) & (level.ends[way][y] == b[waiting])
            up = waiting[ready]
            a[up], b[up], top[up] = x[ready], y[ready], k + 1
            above.append(up)
            waiting = advance(level, waiting[~ready])
        rising = np.concatenate(above) if above else rising[:0]
        if not len(rising):
            break
    for k in range(int(top.max(initial=0)), -1, -1):
        own = np.flatnonzero(top >= k)
        moving = own
        while len(moving):
            moving = advance(lines[k], moving)
        if k:
            a[own], b[own] = lines[k - 1].ends[way][a[own]], lines[k - 1].ends[way][b[own]]
    return total


def _measured(lines: list[Level], places: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretch around each candidate that repeats with its period."""
    return (
        places - common_extension(lines, places - 1, places + periods - 1, BACK),
        places + periods + common_extension(lines, places, places + periods, FORWARD),
    )


def _runs_at(lines: list[Level], places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) for candidates that are sorted by period and place. One measure serves all candidates of a stretch."""
    out, waves = [np.zeros((0, 3), np.int64)], 0
    while len(places):
        waves += 1
        # Later waves only serve candidates between stretches; after a few, all that are left are measured.
        lead = np.ones(len(places), bool)
        if waves < 8:
            lead[1:] = (periods[1:] != periods[:-1]) | (np.diff(places) != np.maximum(periods[1:], SPACING))
        start, end = _measured(lines, places[lead], periods[lead])
        own = periods[lead]
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * own)
        out.append(np.stack([start, end, own], 1)[long])
        of = np.cumsum(lead) - 1
        left = ~lead & (places >= end[of] - periods)
        places, periods = places[left], periods[left]
    return np.concatenate(out)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in texts ``words[bounds[i]:bounds[i + 1]]`` of hashed words: rows (text, start, length, period) in this order.

    A run is a stretch with smallest period p (words p apart are equal) of at least 24 words and 3 p, as long as it can be.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= LEAST_WORDS]
    if not len(order):
        return np.zeros((0, 4), np.int64)
    # The long texts first, each after a word of its own that no other text has.
    sizes = lengths[order]
    at = np.cumsum(sizes + 1) - sizes
    line = mix(np.arange(int(at[-1] + sizes[-1]) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5 << 32))
    inside = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
    line[inside] = words[np.repeat(bounds[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]

    lines, found, held = None, [], []

    def measure():
        nonlocal lines
        lines = lines or grammar(line, 2 * len(order) + 2)
        places, periods = (np.concatenate(x) for x in zip(*held))
        found.append(_runs_at(lines, places, periods))
        held.clear()

    for period in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        texts = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * period), "right")
        reach, spacing = int(at[texts - 1] + sizes[texts - 1]), max(period, SPACING)
        same = line[: reach - period : spacing] == line[period:reach:spacing]
        hits = np.flatnonzero(same[1:] & same[:-1])
        if len(hits):
            held.append((hits * spacing, np.full(len(hits), period)))
            if sum(len(h[0]) for h in held) > CANDIDATES:
                measure()
    if held:
        measure()
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.concatenate(found)
    # Multiples of a period give the same stretch; the smallest is the run's.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])] if len(runs) else runs
    text = np.searchsorted(at, runs[:, 0], "right") - 1
    runs = np.stack([order[text], runs[:, 0] - at[text], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(data: np.ndarray, first: np.ndarray, end: np.ndarray, keep: np.ndarray, words: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single blanks."""
    first, end = first[keep], end[keep]
    lengths = end - first + 1
    to = np.cumsum(lengths)
    out = data[np.repeat(first - to + lengths, lengths) + np.arange(int(lengths.sum()))]
    out[to - 1] = 0x20
    kept = np.concatenate([[0], np.cumsum(keep)])[words]
    bounds = np.concatenate([[0], to])[kept]
    # The blank after a text's last word goes.
    some = kept[1:] > kept[:-1]
    inner = np.ones(len(out), bool)
    inner[bounds[1:][some] - 1] = False
    offsets = (bounds - np.concatenate([[0], np.cumsum(some)])).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(words) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out[inner])]).cast(pa.string())


def periodic_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; numbered in words from 0) and the text with repetitions collapsed.

    Each run leaves its first period: a word goes if any run holds it later than that. Words are compared exactly. A null text
    has no words; rows with equal or missing ids are judged each by their own text.
    """

    def run(batches):
        for batch in slices(batches):
            data, offsets = text_buffers(batch["text"])
            for a, b in chunks(offsets, TOGETHER):
                text, starts = spaced(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                first, end = word_spans(text)
                words = np.searchsorted(first, np.append(starts, len(text)))
                runs = find_runs(span_hashes(text, first, end), words)
                begin = words[runs[:, 0]] + runs[:, 1]
                change = np.zeros(len(first) + 1, np.int64)
                np.add.at(change, begin + runs[:, 3], 1)
                np.add.at(change, begin + runs[:, 2], -1)
                collapsed = _collapsed(text, first, end, np.cumsum(change[:-1]) == 0, words)
                own = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                own = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(b - a + 1)), pa.int32()), own)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array(np.diff(words)), own, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DOCUMENT)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_documents(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("x"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = found.withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
