"""Quality filter: plain text rules, then a classifier over hashed n-grams.

The classifier is a logistic regression over hashed words and three-byte sequences, fitted to rows with a
quality label and calibrated on labelled rows it hasn't seen, so that its output is a probability
and one fixed threshold serves every corpus. Texts are scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import IS_SPACE, chunks, pair, span_hashes, spaced, sums, text_buffers, word_spans
from landfall.llm.words import slices, with_row

#: Labelled rows that the classifier is fitted to, at most; those with the smallest hash of their id.
FITTED_ROWS = 2500
MIN_WORDS, MAX_REPEATED_SHARE, MIN_PROBABILITY = 50, 0.5, 0.5
BITS = 17
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once; whether an equal key stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def text_rules(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    text, starts = spaced(data, offsets, fill=0x0A)
    bounds = np.append(starts, len(text))
    first, end = word_spans(text)
    words = np.searchsorted(first, bounds)
    doc = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(words))
    hashes = span_hashes(text, first, end)

    line_end = np.flatnonzero(text == 0x0A)
    line_start = np.concatenate([[0], line_end[:-1] + 1]).astype(np.int64)
    worded = np.diff(np.searchsorted(first, np.append(line_start, len(text)))) > 0
    line_start, line_end = line_start[worded], line_end[worded]
    lines = np.searchsorted(line_start, bounds)
    line_doc = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(lines))
    _, again = _repeats(pair(span_hashes(text, line_start, line_end), line_doc))

    covered = np.zeros(len(first), bool)
    if len(first) > 2:
        windows = np.flatnonzero(doc[2:] == doc[:-2])
        often, _ = _repeats(pair(pair(pair(hashes[:-2], hashes[1:-1]), hashes[2:]), doc[2:])[windows])
        for i in range(3):
            covered[windows[often] + i] = True
    return {
        "n_words": np.diff(words),
        "word_chars": sums(~IS_SPACE[text] & (text & 0xC0 != 0x80), bounds),
        "n_symbols": sums(_SYMBOL[text], bounds),
        "n_dup_lines": sums(again, lines),
        "n_repeat_words": sums(covered, words),
    }


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed words and three-byte sequences: for each kind, feature numbers and the bounds of each text among them."""
    text, starts = spaced(data, offsets)
    first, end = word_spans(text)
    words = (span_hashes(text, first, end) >> np.uint64(64 - BITS)).astype(np.int64)
    wide = text.astype(np.uint32)
    grams = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16) if len(text) > 2 else wide[:0]
    grams = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64) + (1 << BITS)
    bounds = np.append(starts, len(text))
    return [(words, np.searchsorted(first, bounds)), (grams, np.minimum(bounds, len(grams)))]


def scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's words plus that of its byte sequences."""
    out = np.zeros(len(offsets) - 1)
    for ids, bounds in features(data, offsets):
        out += sums(weights[ids].astype(np.float64), bounds) / np.maximum(1, np.diff(bounds))
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(column: pa.Array, labels: np.ndarray, steps: int = 120, rate: float = 3.0, decay: float = 1e-6) -> np.ndarray | None:
    """Weights of all features, then slope and offset of the calibration. Every fifth row is kept for calibration.

    None if there are fewer than 10 rows, or if the rows to learn from or those for calibration have one label only:
    such a classifier would give all texts about the same verdict.
    """
    size, seen = 2 << BITS, np.arange(len(labels)) % 5 > 0
    if len(labels) < 10 or any(own.min() == own.max() for own in (labels[seen], labels[~seen])):
        return None
    data, offsets = text_buffers(column)
    rows, ids, values = [], [], []
    for a, b in chunks(offsets):
        for found, bounds in features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
            count = np.diff(bounds)
            row = np.repeat(np.arange(a, b), count)
            key = np.sort(row * size + found[bounds[0] : bounds[-1]])
            at = np.flatnonzero(np.diff(key, prepend=-1))
            rows.append(key[at] // size)
            ids.append(key[at] % size)
            values.append(np.diff(np.append(at, len(key))) / np.maximum(1, count)[rows[-1] - a])
    rows, ids, values = np.concatenate(rows), np.concatenate(ids), np.concatenate(values)
    weights, offset, first, second = np.zeros(size), 0.0, np.zeros(size + 1), np.zeros(size + 1)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * seen / seen.sum()
    for step in range(1, steps + 1):
        guess = _logistic(np.bincount(rows, weights[ids] * values, len(labels)) + offset)
        wrong = (guess - labels) * balance
        slope = np.append(np.bincount(ids, wrong[rows] * values, size) + decay * weights, wrong.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        weights -= move[:-1]
        offset -= move[-1] * 0.1
    raw, held = np.bincount(rows, weights[ids] * values, len(labels))[~seen], labels[~seen]
    # Platt scaling: targets drawn in a little, a few Newton steps.
    good, bad = held.sum(), (1 - held).sum()
    target = np.where(held == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, line = np.stack([raw / (spread := raw.std() + 1e-9), np.ones(len(raw))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _logistic(x @ line)
        line -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (line - [1, 0]))
    return np.concatenate([weights, [line[0] / spread, line[1]]])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> np.ndarray | None:
    """Fits the classifier in one task, to at most ``rows`` labelled documents; None if they don't suffice."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(rows).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        held = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("quality", pa.int32())]))
        weights = fit(held["text"], held["quality"].to_numpy())
        if weights is not None:
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary())], ["weights"])

    ordered = texts.orderBy(F.xxhash64("doc_id")).select("text", "quality").coalesce(1)
    found = ordered.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0][0], "<f4") if found else None


RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"


def judge(docs: DataFrame, weights: np.ndarray | None, threshold: float = MIN_PROBABILITY, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, the text measures, base_failed, the probability of good quality, and kept.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows. A null
    or empty text has no words and fails. ``kept``: passed the rules and the probability is at least ``threshold``.
    Without a classifier the probability is null and the rules alone decide. The columns named in ``carry`` follow as fields
    of the struct ``carried``.
    """
    if weights is not None:
        weights, slope, offset = weights[:-2].astype(np.float32), float(weights[-2]), float(weights[-1])

    def run(batches):
        for batch in slices(batches):
            data, offsets = text_buffers(batch["row"].field("text"))
            found = []
            for a, b in chunks(offsets):
                part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                rules = text_rules(part, own)
                rules["base_failed"] = (rules["n_words"] < MIN_WORDS) | (rules["n_repeat_words"] > MAX_REPEATED_SHARE * rules["n_words"])
                rules["probability"] = np.full(b - a, np.nan) if weights is None else _logistic(scores(part, own, weights) * slope + offset)
                rules["kept"] = ~rules["base_failed"] & ((weights is None) | (rules["probability"] >= threshold))
                found.append(rules)
            if found:
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **{k: pa.array(np.concatenate([r[k] for r in found]), from_pandas=True) for k in found[0]}, **({"carried": batch["row"]} if carry else {})})

    docs, carried = with_row(docs, carry)
    return docs.mapInArrow(run, f"doc_id long, {RULES}{carried}")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
