"""Token ids in compressed files: static range asymmetric numeral systems (rANS).

One frequency table, counted over all documents, serves every block. A block holds whole documents
in ascending doc_id; its tokens are dealt over interleaved lanes, so that each step codes one token
of every lane at once. Blocks decode on their own, and from checkpoints within them; each stretch
between two checkpoints has a checksum. The container is Parquet, which Spark writes and reads on any store:
``blocks`` has a row per block, ``frequencies`` a row per id.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.id_arrays import binary_ids, shared_encoder
from landfall.llm.keyed import from_planes, planes
from landfall.llm.words import character_classes, slices, tokenizer_json
from landfall.session import scratch_folder

SCALE_BITS, LANES, STRETCH, BLOCK_TOKENS = 20, 1024, 256, 1 << 18
END_ID = 2
_LOW = np.uint64(1 << 31)
PLAIN_BLOCK = "file long, block long, first long, doc_ids binary, no_ids binary, lengths binary, ids binary, seen binary, counts binary"
BLOCK = "file long, block long, first long, doc_ids binary, no_ids binary, lengths binary, states binary, positions binary, checksums binary, words binary"


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**SCALE_BITS, at least 1 for each id that occurs."""
    total, seen = 1 << SCALE_BITS, counts > 0
    if not seen.any():
        return counts
    spare = total - int(seen.sum())
    share = counts * (spare / counts.sum())
    out = np.where(seen, 1 + np.floor(share).astype(np.int64), 0)
    most = np.argsort(np.floor(share) - share, kind="stable")[: total - int(out.sum())]
    out[most] += 1
    return out


def encode_block(ids: np.ndarray, frequency: np.ndarray, begin: np.ndarray) -> dict[str, bytes]:
    """Codes ids backwards, so that they decode forwards. A state and a word position are kept every STRETCH steps."""
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    words, states, sizes = [], [], []
    f_all, b_all = frequency[ids].astype(np.uint64), begin[ids].astype(np.uint64)
    for step in range(steps - 1, -1, -1):
        f, b = f_all[step * LANES : (step + 1) * LANES], b_all[step * LANES : (step + 1) * LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        high = x // f
        state[: len(f)] = (high << np.uint64(SCALE_BITS)) + (x - high * f) + b
        if step % STRETCH == 0:
            states.append(state.astype("<u8").tobytes())
            sizes.append(sum(map(len, words)))
    stretch = LANES * STRETCH
    return {
        "states": b"".join(states[::-1]),
        "positions": np.array([(sizes[-1] if sizes else 0) - s for s in sizes[::-1]], "<i8").tobytes(),
        "checksums": np.array([zlib.crc32(ids[i : i + stretch].astype("<u4").tobytes()) for i in range(0, len(ids), stretch)], "<u4").tobytes(),
        "words": b"".join(w.tobytes() for w in words[::-1]),
    }


def decode_block(block: dict, count: int, frequency: np.ndarray, begin: np.ndarray, symbol: np.ndarray, stretch: int = 0, until: int | None = None) -> np.ndarray:
    """The ids of a block of ``count`` tokens, or of some of its stretches. Raises ValueError where a checksum differs."""
    states = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)
    positions, sums = np.frombuffer(block["positions"], "<i8"), np.frombuffer(block["checksums"], "<u4")
    words, out = np.frombuffer(block["words"], "<u4"), []
    for k in range(stretch, len(states) if until is None else until):
        x, at = states[k].copy(), int(positions[k])
        left, ids = min(count - k * LANES * STRETCH, LANES * STRETCH), []
        while left > 0:
            lanes = min(LANES, left)
            low = x[:lanes] & np.uint64((1 << SCALE_BITS) - 1)
            found = symbol[low]
            ids.append(found)
            y = frequency[found] * (x[:lanes] >> np.uint64(SCALE_BITS)) + low - begin[found]
            thin = np.flatnonzero(y < _LOW)
            y[thin] = y[thin] << np.uint64(32) | words[at : at + len(thin)]
            at += len(thin)
            x[:lanes] = y
            left -= lanes
        ids = np.concatenate(ids).astype("<u4")
        if zlib.crc32(ids.tobytes()) != sums[k]:
            raise ValueError(f"stretch {k} of a token block is damaged")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def _tables(frequencies: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequency and first slot by id; one row per id of the vocabulary reaches the driver."""
    rows = frequencies.collect()
    frequency = np.zeros(max([r[0] for r in rows], default=0) + 1, np.uint64)
    for token, f in rows:
        frequency[token] = f
    return frequency, np.cumsum(frequency) - frequency


def in_order(docs: DataFrame) -> DataFrame:
    """Rows in ascending doc_id, nulls first, over all partitions; rows that share an id by the rest of their columns."""
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", *(c for c in docs.columns if c != "doc_id"))


def _write_plain_blocks(tokens: DataFrame, path: str) -> None:
    """Blocks with their ids as planes of bytes, which Parquet compresses well, and how often each id occurs in them."""

    def collect(batches):
        part, first, block, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def row():
            ids = np.frombuffer(b"".join(i for _, i in held), "<u4")
            docs = [d for d, _ in held]
            seen, counts = np.unique(ids, return_counts=True)
            fields = {
                "file": part,
                "block": block,
                "first": first,
                "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(),
                "no_ids": np.array([d is None for d in docs], np.uint8).tobytes(),
                "lengths": np.array([len(i) // 4 for _, i in held], "<i8").tobytes(),
                "ids": planes(ids),
                "seen": planes(seen),
                "counts": planes(counts.astype("<i8")),
            }
            return pa.RecordBatch.from_pylist([fields]), len(ids)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    out, count = row()
                    yield out
                    first, block, held, size = first + count, block + 1, [], 0
        if held:
            yield row()[0]

    tokens.select("doc_id", "ids").mapInArrow(collect, PLAIN_BLOCK).write.option("compression", "zstd").parquet(path)


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Writes doc_id and ids (32-bit little-endian, at least one id each) to a new folder, in the order that ``tokens`` has.

    :func:`in_order` puts documents in order; do so before their ids are made, so that only texts are shuffled. ``tokens`` is read once.
    """
    spark, plain = tokens.sparkSession, scratch_folder(tokens.sparkSession, "plain-blocks")
    _write_plain_blocks(tokens, plain)
    blocks = spark.read.parquet(plain)

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for seen, counts in zip(batch["seen"].to_pylist(), batch["counts"].to_pylist()):
                more = np.bincount(from_planes(seen, "<u4"), from_planes(counts, "<i8"), minlength=len(total)).astype(np.int64)
                more[: len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    counts = blocks.select("seen", "counts").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    counts = sorted((r[0], r[1]) for r in counts)
    frequency = scaled(np.array([n for _, n in counts], np.int64))
    spark.createDataFrame([(t, int(f)) for (t, _), f in zip(counts, frequency)], "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    frequency, begin = _tables(spark.read.parquet(f"{path}/frequencies"))

    def encode(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                block = {name: batch[name][k].as_py() for name in batch.schema.names}
                yield pa.RecordBatch.from_pylist([block | encode_block(from_planes(block.pop("ids"), "<u4"), frequency, begin)])

    blocks.drop("seen", "counts").mapInArrow(encode, BLOCK).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before it) and ids."""
    frequency, begin = _tables(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.parquet(f"{path}/blocks")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array([int(np.frombuffer(x.as_buffer(), "<i8").sum()) for x in batch["lengths"]], pa.int64())], ["file", "n"])

    totals = blocks.select("file", "lengths").mapInArrow(sizes, "file long, n long").groupBy("file").agg(F.sum("n").alias("n"))
    # One row per file goes through this window and to every task.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches):
        symbol = np.repeat(np.arange(len(frequency)), frequency.astype(np.int64))
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.frombuffer(block["lengths"], "<i8")
                raw = decode_block(block, int(lengths.sum()), frequency, begin, symbol).tobytes()
                ends = np.cumsum(lengths)
                docs = [None if none else d for d, none in zip(np.frombuffer(block["doc_ids"], "<i8").tolist(), block["no_ids"])]
                ids = [raw[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["file"]] * len(docs), pa.int64()), pa.array(docs, pa.int64()), pa.array(block["first"] + ends - lengths), pa.array(ids, pa.binary())], ["file", "doc_id", "start", "ids"]
                )

    docs = blocks.mapInArrow(decode, "file long, doc_id long, start long, ids binary")
    return docs.join(F.broadcast(base), "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "ids")


def encoded_documents(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids of each document, the end id last; a null text is the end id alone."""
    classes = character_classes().tobytes()

    def run(batches):
        encoder = shared_encoder(definition, classes)
        for batch in slices(batches):
            done = 0
            for ids, bounds in encoder.encode(batch["text"].to_pylist(), end_id):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(bounds) - 1), binary_ids(ids, bounds[:-1], bounds[1:])], ["doc_id", "ids"])
                done += len(bounds) - 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def documents_from_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files in the shared folder, reads them back and gives each document's place and checksum."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    path = scratch_folder(spark, "token-files")
    write_token_files(encoded_documents(in_order(docs), tokenizer_json()), path)
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
