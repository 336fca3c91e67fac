"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles, by token-combination prefixes.

Tokens are five-word shingles. A global order puts rare tokens first. If two documents are similar enough, few tokens of either are
missing from the other, so their prefixes in this order must share something: a rare token, or a pair of frequent tokens of one
group. Frequent tokens are indexed in pairs because a common passage would otherwise bring all its documents together;
each group spends one token more, which lengthens the prefix. Documents that share an index entry are
then compared in full. Equal sets are one document in all this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import LOWER, chunks, distinct_counts, mix, pair, span_hashes, spaced, text_buffers, word_spans
from landfall.llm.keyed import answers, as_table, ask, ask_rows, dealt, part_count
from landfall.operators.components import components_of_edges
from landfall.session import checkpoint_root, materialize, stored

SHINGLE, SIMILAR_PERCENT = 5, 80
PART_BYTES = 4 << 20
#: Tokens of more documents than this are indexed in pairs.
RARE = 24
#: Documents, and tokens of theirs, compared in one task at once; larger groups are split into blocks.
BLOCK, BLOCK_TOKENS = 2048, 4_000_000
_ASKED = "part long, bucket long, keys binary, amounts binary"
#: Up to so many parts, 40 bits tell nearly all tokens apart; beyond, 48 are sent.
SMALL_CORPUS = 1 << 14


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted: hashes of ``size`` words in a row, or of all words if there are fewer."""
    out = []
    for a, b in chunks(offsets):
        text, starts = spaced(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
        first, end = word_spans(text)
        words = np.searchsorted(first, np.append(starts, len(text)))
        hashes = span_hashes(text, first, end)
        rows = hashes
        for k in range(1, min(size, len(hashes))):
            rows = pair(rows[: len(hashes) - k], hashes[k:])
        for i, j in zip(words[:-1].tolist(), words[1:].tolist()):
            if j - i >= size:
                own = np.sort(rows[i : j - size + 1])
                out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            elif j > i:
                whole = hashes[i : i + 1]
                for k in range(i + 1, j):
                    whole = pair(whole, hashes[k : k + 1])
                out.append(whole)
            else:
                out.append(hashes[:0])
    return out


def counted_bits(parts: int) -> np.uint64:
    """The first bits of a token, by which its count is asked for: a clash only moves a token in the order, for all documents alike."""
    return ~np.uint64(0xFFFFFF if parts <= SMALL_CORPUS else 0xFFFF)


def index_entries(tokens: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Hashes under which a set of ``size`` tokens is indexed. ``tokens`` are those that other sets have too, ``counts`` in how many.

    A partner lacks at most a fifth of the set, so a prefix that can't be emptied by that many missing tokens suffices. The number
    of groups depends on the power of two below the size; a set whose partners may lie above the next power is indexed for both.
    """
    spare = size - -(-SIMILAR_PERCENT * size // 100)
    order = np.lexsort((tokens, counts))
    tokens, counts = tokens[order], counts[order]
    frequent = counts > RARE
    out = []
    for power in sorted({size.bit_length(), (100 * size // SIMILAR_PERCENT).bit_length()}):
        group = (mix(tokens) % np.uint64(max(1, (1 << power - 1) // 8))).astype(np.int64)
        group[~frequent] = -1 - np.arange(len(tokens))[~frequent]
        _, first = np.unique(group, return_index=True)
        counted = np.ones(len(tokens), bool)
        counted[first] = ~frequent[first]
        covered = size - len(tokens) + np.cumsum(counted)
        length = int(np.searchsorted(covered, spare + 1)) + 1
        out.append(tokens[:length][~frequent[:length]])
        own, group = tokens[:length][frequent[:length]], group[:length][frequent[:length]]
        by_group = np.argsort(group, kind="stable")
        own, group = own[by_group], group[by_group]
        for step in range(1, len(own)):
            same = np.flatnonzero(group[step:] == group[:-step])
            if not len(same):
                break
            low, high = np.minimum(own[same], own[same + step]), np.maximum(own[same], own[same + step])
            out.append(pair(pair(low, high), np.full(len(same), power, np.uint64)))
    return np.unique(np.concatenate(out))


def linked(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set, the first set of its component among these. Compares all of them by one product of incidence matrices."""
    count = len(sets)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner, tokens = np.repeat(np.arange(count), [len(s) for s in sets])[order], tokens[order]
    first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    held = np.diff(np.append(first, len(tokens)))
    # Tokens of the same sets form one weighted column.
    who = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), first)
    who[held < 2] = 0
    columns, one, weight = np.unique(who, return_index=True, return_counts=True)
    shared = np.zeros((count, count), np.float32)
    keep = np.flatnonzero(held[one] > 1)
    for at in range(0, len(keep), 4096):
        own = keep[at : at + 4096]
        spans, start = held[one[own]], first[one[own]]
        places = np.arange(int(spans.sum())) + np.repeat(start - (np.cumsum(spans) - spans), spans)
        matrix = np.zeros((count, len(own)), np.float32)
        matrix[owner[places], np.repeat(np.arange(len(own)), spans)] = 1
        shared += (matrix * weight[own].astype(np.float32)) @ matrix.T
    near = 100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(near, True)
    label = np.arange(count)
    while True:
        lower = np.where(near, label, count).min(1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _sets_of(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Each row's set and a name that equal sets share."""
    sets = shingle_sets(*text_buffers(table["text"]))
    return sets, mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64))


def _blocks(size: str, tokens: str) -> Column:
    return F.greatest(F.ceil(F.col(size) / BLOCK), F.ceil(F.col(tokens) / BLOCK_TOKENS)).alias("blocks")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links of similarity 0.8 or more.

    All links are found, whatever the size of a group. A text without words has no shingles and no links. Rows without a
    doc_id have no links and a null component. Rows that share a doc_id are judged each by its own text.
    """
    checkpoint_root(docs.sparkSession)
    parts = part_count(docs, PART_BYTES)
    counted = counted_bits(parts)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    by_part = dealt(docs, parts, "part").groupBy("part")

    def named(table: pa.Table) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sets, names, ids and the rows that count; distinct names of those."""
        sets, names = _sets_of(table)
        ids = table["doc_id"].to_numpy(zero_copy_only=False) if not table["doc_id"].null_count else table["doc_id"].fill_null(0).to_numpy()
        own = np.array([len(s) > 0 for s in sets]) & table["doc_id"].is_valid().to_numpy()
        return sets, names, ids, own, distinct_counts(names[own])[0]

    def by_name(table: pa.Table) -> pa.Table:
        _, names, ids, own, keys = named(table)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, np.searchsorted(keys, names[own]), ids[own])
        return as_table(ask_rows(table["part"][0].as_py(), keys, least, parts), _ASKED)

    def leaders(table: pa.Table, replies: pa.Table) -> tuple:
        """The smallest id with an equal set for each row, and the rows that stand for their set and may have partners."""
        sets, names, ids, own, keys = named(table)
        leader = np.zeros(len(ids), np.int64)
        leader[own] = answers(replies, keys, parts, "<i8")[np.searchsorted(keys, names[own])]
        lead = np.flatnonzero(own & (leader == ids) & np.array([len(s) >= 4 for s in sets]))
        lead = lead[np.unique(names[lead], return_index=True)[1]]
        tokens = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in lead)])
        return sets, own, leader, lead, tokens

    def by_token(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, counts = distinct_counts(leaders(table, replies)[-1] & counted)
        return as_table(ask_rows(table["part"][0].as_py(), keys, counts, parts, first=parts), _ASKED)

    row = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("leader", pa.int64()), ("tokens", pa.binary()), ("entries", pa.list_(pa.int64()))])

    def index(table: pa.Table, replies: pa.Table) -> pa.Table:
        sets, own, leader, lead, tokens = leaders(table, replies)
        keys, _ = distinct_counts(tokens & counted)
        counts = answers(replies, keys, parts, "<u2", first=parts)
        kept, entries = [None] * len(sets), [None] * len(sets)
        for i in lead.tolist():
            found = counts[np.searchsorted(keys, sets[i] & counted)]
            common = found > 1
            # Tokens that no other set has are missing from any partner.
            if 5 * (len(found) - common.sum()) <= len(found):
                kept[i] = sets[i][common].tobytes()
                entries[i] = index_entries(sets[i][common], found[common], len(found)).view(np.int64)
        leaders_ = pa.array(leader, mask=~own)
        return pa.table([table["doc_id"], pa.array([len(s) for s in sets], pa.int64()), leaders_, pa.array(kept, pa.binary()), pa.array(entries, pa.list_(pa.int64()))], schema=row)

    name = ask(by_part.applyInArrow(by_name, _ASKED), "min", lambda bucket, keys, ids: ids.astype("<i8"), lambda part, facts: facts, parts)
    token = ask(by_part.cogroup(name.groupBy("part")).applyInArrow(by_token, _ASKED), "sum", lambda bucket, keys, n: np.minimum(n, 65535).astype("<u2"), lambda part, facts: facts, parts)
    rows = by_part.cogroup(name.union(token).groupBy("part")).applyInArrow(index, "doc_id long, n_shingles long, leader long, tokens binary, entries array<long>")
    # The shuffles behind these rows hold all texts and tokens: several times what is left to do.
    rows = materialize(rows, drop_shuffles=True)

    entries = rows.select("doc_id", "n_shingles", F.explode("entries").alias("entry"))
    members = entries.groupBy("entry").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("tokens"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")
    )
    # Entries that hold the same documents need one look.
    distinct = members.where("size > 1").groupBy("size", "tokens", "first", "x", "y").agg(F.min("entry").alias("entry"))
    shared = entries.join(distinct.select("entry", "first", _blocks("size", "tokens")), "entry").checkpoint()
    # Documents tied by entries are compared as one group where a task can hold it, so that each is sent once; else by entry.
    tied = components_of_edges(shared, "doc_id", "first")
    sizes = tied.join(rows.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id")).groupBy("component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("tokens"))
    tied = tied.join(sizes.select("component", (_blocks("size", "tokens") == 1).alias("whole")), "component")
    whole = tied.where("whole").select(F.col("node").alias("doc_id"), "whole", F.col("component").alias("entry"), F.lit(1).alias("blocks"))
    split = shared.join(tied.where("not whole"), F.col("doc_id") == F.col("node")).select("doc_id", "whole", "entry", "blocks")
    share = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = whole.union(split).select("doc_id", "whole", "entry", share.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    placed = placed.select("doc_id", "whole", "entry", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    compared = placed.join(rows.where("tokens is not null").select("doc_id", "n_shingles", "tokens"), "doc_id")

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        top = linked([np.frombuffer(t, "<u8") for t in group["tokens"].to_pylist()], group["n_shingles"].to_numpy())
        own = np.flatnonzero(top != np.arange(len(ids)))
        return pa.table({"a": ids[own], "b": ids[top[own]]})

    # Stored first: components are found in Python too, and a task that does both needs two workers, which Spark then keeps.
    links = stored(compared.groupBy("whole", "entry", "i", "j").applyInArrow(link, "a long, b long"))
    found = components_of_edges(links, "a", "b")
    grouped = rows.select("doc_id", "n_shingles", "leader").join(found, F.col("leader") == F.col("node"), "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "leader", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
