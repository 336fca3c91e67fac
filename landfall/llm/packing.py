"""Packing token sequences into training sequences of fixed length.

Only lengths decide a packing, and there are at most ``capacity`` of them. So the plan is made
from the count of pieces by length, a table of bounded size: pieces over a third of the capacity
go at most two to a sequence, matched greedily from the longest; shorter ones fill what is left,
the longest that fits first. A plan line says "so many sequences look like this"; each piece
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.id_arrays import binary_ids, shared_encoder
from landfall.llm.words import character_classes, slices, tokenizer_json
from landfall.session import checkpoint_root

CAPACITY, END_ID = 1024, 2
#: Pieces of one length numbered together: 32 MB of ids at most. Long texts leave most of their ids in pieces of full length.
NUMBERED = 1 << 13


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cuts each document's ids and its end id into pieces: doc_id, piece, start, length, ids (32-bit little-endian).

    Only documents longer than ``capacity`` are cut, and their first piece is the short one. A null
    or empty text is the end id alone.
    """
    classes = character_classes().tobytes()

    def run(batches):
        encoder = shared_encoder(definition, classes)
        for batch in slices(batches):
            done = 0
            for ids, bounds in encoder.encode(batch["text"].to_pylist(), end_id):
                lengths = np.diff(bounds)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(piece > 0, lengths[doc] - (pieces[doc] - piece) * capacity, 0)
                place = bounds[doc] + start
                length = np.diff(np.append(place, bounds[-1]))
                columns = [batch["doc_id"].take(pa.array(done + doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary_ids(ids, place, place + length)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
                done += len(lengths)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first rank, end rank, first sequence, offset) that hold ``counts`` pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, slots, sequence = np.zeros(capacity + 1, np.int64), [], 0

    def longest(limit: int, taken: dict[int, int]) -> int:
        for length in np.flatnonzero(left[: max(limit, 0) + 1])[::-1].tolist():
            if left[length] > taken.get(length, 0):
                return length
        return 0

    while left.any():
        first = longest(capacity, {})
        inside, taken, gap = [first], {first: 1}, capacity - first
        if 3 * first > capacity and 3 * (second := longest(gap, taken)) > capacity:
            inside.append(second)
            taken[second] = taken.get(second, 0) + 1
            gap -= second
        while gap and (small := longest(gap, taken)):
            times = min(gap // small, int(left[small]) - taken.get(small, 0))
            inside += [small] * times
            taken[small] = taken.get(small, 0) + times
            gap -= small * times
        alike, offset = min(int(left[n]) // k for n, k in taken.items()), 0
        for length in inside:
            slots.append((length, int(used[length]), int(used[length]) + alike, sequence, offset))
            used[length] += alike
            left[length] -= alike
            offset += length
        sequence += alike
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have doc_id, piece and length (1 to ``capacity``).

    Every piece gets one place; a sequence has no gaps. Ties are broken by doc_id and piece, and
    equal rows may swap places. Other columns pass through.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    lengths = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    shares = F.lit([max(1, -(-lengths.get(n, 0) // NUMBERED)) for n in range(capacity + 1)])
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), shares[F.col("length").cast("int")]))
    counts = pieces.groupBy("length", "_share").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "_share", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_base"))
    slots = np.array(sorted(plan(lengths, capacity)), np.int64).reshape(-1, 5)
    # Slots of a length follow each other by rank: one search in (length, rank) finds the slot.
    keys = slots[:, 0] * (1 << 44) + slots[:, 1]

    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")).cast("long") - 1)
    ranked = ranked.join(base, ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_share", "_base")
    kept = [c for c in pieces.columns if c != "_share"]

    # Only lengths and ranks go to Python; the pieces' other columns stay where they are.
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        slot = slots[np.searchsorted(keys, length * (1 << 44) + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])], ["sequence_id", "offset"])

    return ranked.select(*kept, place(F.col("length").cast("long"), "_rank").alias("_place")).select(*kept, "_place.*")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 1024 tokens: where each piece lies and its checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_json())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
