"""The language of documents whose words may switch between languages: a linear-chain conditional random field.

Each word, or piece of a very long one, gets evidence for every language from its affixes, the byte sequences in it and learned word lists.
Learned transitions say how seldom the language changes from word to word; forward-backward gives each word's
posterior. A document's language is the one with the largest mean posterior over its words.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import LOWER, HashTable, chunks, distinct_counts, mix, span_hashes, spaced, text_buffers, word_spans
from landfall.llm.words import LETTER, character_classes, slices, with_row

#: Labelled documents that the model is fitted to, at most, and those of one language: the ones with the smallest hashes.
#: Spark cuts groups of up to 1000 rows before it sends them, so a common language doesn't fill a task.
FITTED_ROWS, FITTED_OF_ONE = 3000, 1000
#: Words of a chain; words of a learned list for each language; spliced chains to fit to, and words a run at most.
CHAIN, LISTED, SPLICED, RUN = 64, 1000, 2000, 48
BITS, KINDS = 16, 11
#: Longer words are cut into pieces of about PIECE bytes, of which the features see every byte. Words that begin with a character
#: of three bytes or more may be whole sentences, as in Chinese, Japanese or Thai, so they are cut sooner.
LONG_WORD, LONG_RUN, PIECE = 24, 10, 9
UNDETERMINED = "und"
_MAY_BE_LETTER = np.zeros(256, bool)
_MAY_BE_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def labelled_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what gets a language each: words, and whole characters of long words in pieces."""
    first, end = word_spans(text)
    size = end - first
    count = np.where(size > np.where(text[first] >= 0xE0, LONG_RUN, LONG_WORD), -(-size // PIECE), 1)
    if (count == 1).all():
        return first, end
    word = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    start = first[word] + PIECE * place
    for _ in range(3):
        start += (place > 0) & (text[start] & 0xC0 == 0x80)
    stop = np.where(np.append(place[1:], 0) > 0, np.append(start[1:], 0), end[word])
    return start[stop > start], stop[stop > start]


def word_features(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashed features of each word: its first and last one to four bytes and three sequences of three bytes inside."""
    padded = np.concatenate([np.zeros(8, np.uint8), text, np.zeros(8, np.uint8)])
    views = np.lib.stride_tricks.as_strided(padded, (len(text) + 9, 8), (1, 1))
    size = np.minimum(end - first, 8).astype(np.uint64) * np.uint64(8)
    left = np.uint64(64) - size
    head = np.ascontiguousarray(views[first + 8]).view("<u8").ravel() & (np.uint64(0xFFFFFFFFFFFFFFFF) >> left)
    tail = np.ascontiguousarray(views[end]).view("<u8").ravel() & (np.uint64(0xFFFFFFFFFFFFFFFF) << left)
    out = np.empty((len(first), KINDS), np.int64)
    for k in range(KINDS):
        if k < 4:
            value = head & np.uint64((1 << 8 * (k + 1)) - 1)
        elif k < 8:
            value = tail >> np.uint64(64 - 8 * (k - 3))
        else:
            value = head >> np.uint64(8 * (k - 7)) & np.uint64(0xFFFFFF)
        out[:, k] = (mix(value + np.uint64(k + 1)) >> np.uint64(64 - BITS)).astype(np.int64)
    return out


def forward_backward(evidence: np.ndarray, moves: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posteriors (chain, place, language) and the expected transitions, both under the model.

    ``evidence`` and ``moves`` are positive factors; places that aren't ``used`` come last in a chain and count for nothing.
    """
    chains, places, kinds = evidence.shape
    ahead = np.empty_like(evidence)
    now = evidence[:, 0] / evidence[:, 0].sum(1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, places):
        now = (now @ moves) * evidence[:, t]
        now /= now.sum(1, keepdims=True)
        ahead[:, t] = now
    behind = np.ones((chains, kinds), evidence.dtype)
    posterior, expected = np.empty_like(evidence), np.zeros((kinds, kinds))
    for t in range(places - 1, -1, -1):
        both = ahead[:, t] * behind
        posterior[:, t] = both / both.sum(1, keepdims=True)
        if t:
            coming = np.where(used[:, t, None], evidence[:, t] * behind, 1)
            scale = 1 / np.einsum("ci,ij,cj->c", ahead[:, t - 1], moves, coming)
            expected += moves * ((ahead[:, t - 1] * (scale * used[:, t])[:, None]).T @ coming)
            behind = np.where(used[:, t, None], coming @ moves.T, 1)
            behind /= behind.sum(1, keepdims=True)
    return posterior, expected


class Chains:
    """A fitted model: feature weights, word lists and transitions."""

    def __init__(self, names: list[str], weights: np.ndarray, listed: np.ndarray, listed_in: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.listed, self.listed_in, self.moves = names, weights, listed, listed_in, moves
        self.lists = HashTable(listed, listed_in)

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, names=np.array(self.names, dtype=str), weights=self.weights, listed=self.listed, listed_in=self.listed_in, moves=self.moves)
        return out.getvalue()

    @classmethod
    def load(cls, raw: bytes) -> "Chains":
        kept = np.load(io.BytesIO(raw))
        return cls(kept["names"].tolist(), *(kept[k] for k in ("weights", "listed", "listed_in", "moves")))

    def posteriors(self, ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The posterior of each language for the words of one or more texts; ``words`` are the texts' bounds."""
        total = self.weights[ids[:, 0]].copy()
        for k in range(1, ids.shape[1]):
            total += self.weights[ids[:, k]]
        factors = np.exp(total - total.max(1, keepdims=True)) + 1e-12
        # Chains of at most CHAIN words; a text's last one may be shorter.
        counts = np.diff(words)
        per_text = -(-counts // CHAIN)
        chain = np.repeat(np.cumsum(per_text) - per_text, counts)
        inside = np.arange(len(ids)) - np.repeat(words[:-1], counts)
        row, place = chain + inside // CHAIN, inside % CHAIN
        evidence = np.ones((int(per_text.sum()), CHAIN, len(self.names)), np.float32)
        used = np.zeros(evidence.shape[:2], bool)
        evidence[row, place], used[row, place] = factors, True
        return forward_backward(evidence, np.exp(self.moves).astype(np.float32), used)[0][row, place]

    def features(self, text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        listed = self.lists.get(span_hashes(text, first, end), 0)
        return np.column_stack([word_features(text, first, end), listed + (1 << BITS)])


def fit(column: pa.Array, languages: list[str], steps: int = 40, rate: float = 0.2, decay: float = 1e-4) -> Chains | None:
    """Fits the model to whole texts of known language; None if they have too few words to tell several languages apart.

    Chains are spliced from runs of words of different texts, so that the language changes inside them and the
    transitions can be learned.
    """
    data, offsets = text_buffers(column)
    text, starts = spaced(LOWER[data], offsets)
    first, end = labelled_spans(text)
    words = np.searchsorted(first, np.append(starts, len(text)))
    names = sorted({x for x, count in zip(languages, np.diff(words)) if count})
    if not names or len(names) > 1 and len(first) < CHAIN:
        return None
    number = {x: k for k, x in enumerate(names)}
    label = np.repeat(np.array([number.get(x, 0) for x in languages], np.int64), np.diff(words))
    hashes = span_hashes(text, first, end)
    lists = []
    for k in range(len(names)):
        found, count = distinct_counts(hashes[label == k])
        top = np.argsort(-count, kind="stable")[:LISTED]
        lists.append((found[top], count[top] / max(1, count.sum()), np.full(len(top), k + 1)))
    key, share, of = (np.concatenate(x) for x in zip(*lists))
    order = np.lexsort((-share, key))
    at = order[np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(order)])]
    model = Chains(names, np.zeros(((1 << BITS) + len(names) + 1, len(names)), np.float32), key[at], of[at], np.zeros((len(names),) * 2))
    if len(names) < 2:
        return model
    draw = np.random.default_rng(7)
    by_language = [np.flatnonzero(label == k) for k in range(len(names))]
    chosen = np.empty((SPLICED, CHAIN), np.int64)
    for chain in chosen:
        filled = 0
        while filled < CHAIN:
            own = by_language[draw.integers(len(names))]
            at, size = draw.integers(len(own)), min(int(draw.integers(6, RUN)), CHAIN - filled)
            run = own[at : at + size]
            chain[filled : filled + len(run)] = run
            filled += len(run)
    flat = chosen.ravel()
    ids, truth = model.features(text, first[flat], end[flat]), label[flat].reshape(chosen.shape)
    wanted = np.eye(len(names))[truth]
    seen_moves = np.zeros_like(model.moves)
    np.add.at(seen_moves, (truth[:, :-1], truth[:, 1:]), 1)
    used, columns = np.ones(chosen.shape, bool), ids.shape[1]
    weights, moves = np.zeros(model.weights.shape), model.moves
    squares, move_squares = np.zeros_like(weights), np.zeros_like(moves)
    for _ in range(steps):
        total = sum(weights[ids[:, k]] for k in range(columns))
        evidence = np.exp(total - total.max(1, keepdims=True)).reshape(wanted.shape) + 1e-12
        posterior, expected = forward_backward(evidence, np.exp(moves), used)
        missed = (wanted - posterior).reshape(-1, len(names)) / SPLICED
        slope = np.stack([np.bincount(ids.ravel(), np.repeat(missed[:, k], columns), len(weights)) for k in range(len(names))], 1) - decay * weights
        squares += slope**2
        weights += rate * slope / (np.sqrt(squares) + 1e-6)
        slope = (seen_moves - expected) / SPLICED - decay * moves
        move_squares += slope**2
        moves += rate * slope / (np.sqrt(move_squares) + 1e-6)
    model.weights, model.moves = weights.astype(np.float32), moves
    return model


def fit_languages(docs: DataFrame, rows: int = FITTED_ROWS) -> bytes | None:
    """Fits the model in one task to at most ``rows`` documents that have words and a ``lang``; None if they don't suffice.

    They are drawn from all languages in turn, so that rare ones are learned too.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0d]")).select("text", "lang", F.xxhash64("doc_id", "text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = known.select("lang", "hash").withColumn("place", place).where(F.col("place") <= FITTED_OF_ONE).orderBy("place", "hash", "lang").limit(rows)
    # Only hashes are compared across the corpus; the texts of the drawn ones follow.
    texts = known.join(F.broadcast(drawn.select("lang", "hash").distinct()), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    chosen = texts.orderBy("hash", "lang").limit(rows).select("text", "lang").coalesce(1)

    def run(batches):
        held = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("lang", pa.string())]))
        model = fit(held["text"], held["lang"].to_pylist()) if held.num_rows else None
        if model:
            yield pa.RecordBatch.from_arrays([pa.array([model.save()], pa.binary())], ["model"])

    found = chosen.mapInArrow(run, "model binary").collect()
    return found[0][0] if found else None


def identify(docs: DataFrame, model: bytes | None, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, lang_pred, score (mean posterior of that language over the document's words, 0 to 1) and certainty.

    ``certainty`` is the mean of each word's largest posterior, whatever its language: a text that mixes languages evenly has a
    low score, but a high certainty if each word is told clearly.
    Null texts and texts without a letter get ``und``, score 0 and certainty 0. Without a model, texts with a letter get
    ``und``, score 0 and a null certainty. The columns named in ``carry`` follow as fields of the struct ``carried``.
    """
    classes = character_classes()

    def has_letter(text: np.ndarray) -> bool:
        return bool((classes[np.frombuffer(text.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")] == LETTER).any())

    def run(batches):
        chains = Chains.load(model) if model else None
        for batch in slices(batches):
            data, offsets = text_buffers(batch["row"].field("text"))
            names, scores, certain = np.full(len(offsets) - 1, UNDETERMINED, object), np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for a, b in chunks(offsets):
                if not chains:
                    certain[a:b] = [np.nan if has_letter(data[offsets[i] : offsets[i + 1]]) else 0 for i in range(a, b)]
                    continue
                text, starts = spaced(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
                first, end = labelled_spans(text)
                letters = np.concatenate([[0], np.cumsum(_MAY_BE_LETTER[text])])
                lettered = letters[end] > letters[first]
                first, end = first[lettered], end[lettered]
                if not len(first):
                    continue
                words = np.searchsorted(first, np.append(starts, len(text)))
                posterior = chains.posteriors(chains.features(text, first, end), words)
                posterior = np.column_stack([posterior, posterior.max(1)])
                posterior = np.concatenate([np.zeros((1, len(chains.names) + 1)), np.cumsum(posterior, 0, dtype=np.float64)])
                count = np.diff(words)
                mean = (posterior[words[1:]] - posterior[words[:-1]]) / np.maximum(1, count)[:, None]
                best = mean[:, :-1].argmax(1)
                plain = np.concatenate([[0], np.cumsum((text >= 97) & (text <= 122))])
                edges = np.append(starts, len(text))
                sure = plain[edges[1:]] > plain[edges[:-1]]
                for i in np.flatnonzero(count > 0).tolist():
                    if sure[i] or has_letter(text[edges[i] : edges[i + 1]]):
                        names[a + i], scores[a + i], certain[a + i] = chains.names[best[i]], min(1.0, mean[i, best[i]]), min(1.0, mean[i, -1])
            columns = {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores), "certainty": pa.array(certain, from_pandas=True)}
            yield pa.RecordBatch.from_pydict(columns | ({"carried": batch["row"]} if carry else {}))

    docs, carried = with_row(docs, carry)
    return docs.mapInArrow(run, f"doc_id long, lang_pred string, score double, certainty double{carried}")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that learns from two thirds of them (by a checksum of the id)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
