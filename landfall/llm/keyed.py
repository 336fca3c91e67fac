"""Asking the whole corpus about 64-bit keys without moving texts or building a shared table.

Texts are dealt into parts of bounded size. A part sends its distinct keys, packed by key
range ("bucket"); each bucket merges what the parts sent and answers every part for the
keys it asked about, in the order it sent them. Nothing grows beyond a part or a key range:
buckets merge first within bands of parts and only the merged keys meet, so a key that every
part holds arrives once per band, not once per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import hand_back_memory

#: Parts whose keys are merged in one task.
BAND = 256
#: Partitions that groups are dealt over at most; beyond this, a task takes several groups.
MOST_TASKS = 20_000
ASKED = "part long, bucket long, keys binary, amounts binary"
_ANSWERED = "part long, bucket long, answer binary"


def part_count(docs: DataFrame, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` of text the table makes."""
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0]
    return max(1, math.ceil((total or 0) / part_bytes))


def dealt(rows: DataFrame, groups: int, *keys: str) -> DataFrame:
    """Rows by ``keys`` in as many partitions as there are groups. Spark would join small partitions, and a task would sort many groups at once."""
    return rows.repartition(min(groups, MOST_TASKS), *keys)


def planes(values: np.ndarray) -> bytes:
    """Numbers as planes of bytes: in sorted keys the high planes hardly change, so shuffles compress them."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def spread(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key: by its first two bytes, so keys that share them meet."""
    top = np.arange(1 << 16, dtype=np.uint64)
    return ((top * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(buckets)).astype(np.int64)[(keys >> np.uint64(48)).astype(np.int64)]


def ask_rows(part: int, keys: np.ndarray, amounts: np.ndarray, buckets: int, first: int = 0) -> dict[str, list]:
    """Rows that ask about sorted distinct ``keys``; ``amounts`` (int64) is what this part knows of each."""
    of = spread(keys, buckets)
    order = np.argsort(of, kind="stable")
    keys, amounts, ends = keys[order], amounts[order], np.searchsorted(of[order], np.arange(buckets + 1))
    held = [b for b in range(buckets) if ends[b] < ends[b + 1]]
    return {
        "part": [part] * len(held),
        "bucket": [first + b for b in held],
        "keys": [planes(keys[ends[b] : ends[b + 1]]) for b in held],
        "amounts": [planes(amounts[ends[b] : ends[b + 1]].astype("<i8")) for b in held],
    }


def answers(replies: pa.Table, keys: np.ndarray, buckets: int, dtype: str, first: int = 0) -> np.ndarray:
    """The answers for sorted distinct ``keys``, put back in their order."""
    of = spread(keys, buckets)
    order = np.argsort(of, kind="stable")
    rows = sorted((b, a) for b, a in zip(replies["bucket"].to_pylist(), replies["answer"].to_pylist()) if first <= b < first + buckets)
    out = np.zeros(len(keys), dtype)
    if rows:
        out[order] = np.concatenate([from_planes(a, dtype) for _, a in rows])
    return out


def as_table(rows: dict[str, list], ddl: str) -> pa.Table:
    """Rows as an Arrow table with the types that a short DDL names. It ends a group's work, so freed memory is handed back."""
    hand_back_memory()
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [pa.field(*(lambda n, k: (n, kinds[k]))(*f.split())) for f in ddl.split(", ")]
    return pa.table([pa.array(rows[f.name], f.type) for f in fields], schema=pa.schema(fields))


def _merged(table: pa.Table, how: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([from_planes(k, "<u8") for k in table["keys"].to_pylist()])
    amounts = np.concatenate([from_planes(a, "<i8") for a in table["amounts"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[at], (np.add if how == "sum" else np.minimum).reduceat(amounts, at)


def ask(asked: DataFrame, how: str, finish: Callable, reply: Callable, groups: int) -> DataFrame:
    """Answers each row of ``asked`` (part, bucket, keys, amounts) with (part, bucket, answer).

    ``how`` is ``sum`` or ``min`` over the parts. ``finish(bucket, keys, amounts)`` turns a bucket's
    merged keys into an array of facts, one per key; ``reply(part, facts)`` makes the answer from
    the facts of the keys that a part asked about. ``groups`` is about the number of buckets.
    """
    asked = dealt(asked.withColumn("band", F.floor(F.col("part") / BAND)), groups, "bucket", "band")

    def merge_band(table: pa.Table) -> pa.Table:
        keys, amounts = _merged(table, how)
        return as_table({"bucket": [table["bucket"][0].as_py()], "band": [table["band"][0].as_py()], "keys": [planes(keys)], "amounts": [planes(amounts)]}, "bucket long, band long, keys binary, amounts binary")

    def merge_bucket(table: pa.Table) -> pa.Table:
        bucket, bands = table["bucket"][0].as_py(), table["band"].to_pylist()
        keys, amounts = _merged(table, how)
        facts = np.ascontiguousarray(finish(bucket, keys, amounts))
        sent = [planes(facts[np.searchsorted(keys, from_planes(k, "<u8"))]) for k in table["keys"].to_pylist()]
        return as_table({"bucket": [bucket] * len(bands), "band": bands, "facts": sent, "kind": [facts.dtype.str] * len(bands)}, "bucket long, band long, facts binary, kind string")

    def answer(asking: pa.Table, known: pa.Table) -> pa.Table:
        rows = {"part": [], "bucket": [], "answer": []}
        if asking.num_rows:
            keys, facts = _merged(asking, how)[0], from_planes(known["facts"][0].as_py(), known["kind"][0].as_py())
            for part, bucket, sent in zip(asking["part"].to_pylist(), asking["bucket"].to_pylist(), asking["keys"].to_pylist()):
                rows["part"].append(part)
                rows["bucket"].append(bucket)
                rows["answer"].append(planes(reply(part, facts[np.searchsorted(keys, from_planes(sent, "<u8"))])))
        return as_table(rows, _ANSWERED)

    bands = asked.groupBy("bucket", "band").applyInArrow(merge_band, "bucket long, band long, keys binary, amounts binary")
    known = bands.groupBy("bucket").applyInArrow(merge_bucket, "bucket long, band long, facts binary, kind string")
    return asked.groupBy("bucket", "band").cogroup(known.groupBy("bucket", "band")).applyInArrow(answer, _ANSWERED)
