"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is joined into a neighbour graph and the graph is cut into parts of about equal size with few
edges between them. A small classifier learns which part a vector belongs to. It routes every vector of the table to one
part, and each query to the several parts it finds most probable, whose vectors are then compared exactly. How many parts is measured
when the index is fitted: few for clustered vectors, most of them for vectors without any structure.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors the index is fitted to, at most: those with the smallest hash of their id. Every vector is indexed.
FITTED_ROWS = 4096
PARTS, EDGES, HIDDEN = 32, 10, 64
#: Share of true neighbours that the probed parts must hold, for vectors the classifier was not fitted to.
RECALL = 0.95
#: Vectors of a part that one task compares.
SHARE_ROWS = 50_000


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """The EDGES nearest vectors of each one."""
    count = len(vectors)
    squares = (vectors**2).sum(1)
    near = np.empty((count, min(EDGES, count - 1)), np.int64)
    for i in range(0, count, 1024):
        away = squares[None, :] - 2 * vectors[i : i + 1024] @ vectors.T
        away[np.arange(len(away)), np.arange(i, i + len(away))] = np.inf
        near[i : i + 1024] = np.argpartition(away, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    return near


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """A part for each vector: about equal sizes, and few edges of the neighbour graph ``near`` cut."""
    count = len(vectors)
    # Start: halve again and again along the direction of most spread.
    part = np.zeros(count, np.int64)
    groups = [np.arange(count)]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        centred = vectors[own] - vectors[own].mean(0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = own[np.argsort(centred @ axis, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, own in enumerate(groups):
        part[own] = k
    # Then move vertices to where most of their neighbours are, into free places only.
    room = int(np.ceil(1.1 * count / parts))
    source, target = np.repeat(np.arange(count), near.shape[1]), near.ravel()
    for _ in range(rounds):
        votes = np.bincount(source * parts + part[target], minlength=count * parts) + np.bincount(target * parts + part[source], minlength=count * parts)
        votes = votes.reshape(count, parts)
        best = votes.argmax(1)
        gain = votes[np.arange(count), best] - votes[np.arange(count), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A classifier with one hidden layer: the probability of each part for a vector."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def fit(cls, vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 400) -> "Router":
        draw = np.random.default_rng(3)
        middle, spread = vectors.mean(0), vectors.std() + 1e-9
        a = {"w": draw.normal(size=(vectors.shape[1], HIDDEN)) / np.sqrt(vectors.shape[1]), "b": np.zeros(HIDDEN), "v": draw.normal(size=(HIDDEN, parts)) / np.sqrt(HIDDEN), "c": np.zeros(parts)}
        first, second = ({k: np.zeros_like(x) for k, x in a.items()} for _ in range(2))
        scaled = (vectors - middle) / spread
        for step in range(1, steps + 1):
            own = draw.integers(len(scaled), size=min(512, len(scaled)))
            x = scaled[own]
            inner = np.maximum(x @ a["w"] + a["b"], 0)
            raw = inner @ a["v"] + a["c"]
            p = np.exp(raw - raw.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(own)), part[own]] -= 1
            p /= len(own)
            back = (p @ a["v"].T) * (inner > 0)
            slopes = {"w": x.T @ back, "b": back.sum(0), "v": inner.T @ p, "c": p.sum(0)}
            for k, g in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                a[k] = a[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return cls(a | {"middle": middle, "spread": np.array(spread)})

    def probes_for(self, recall: float, vectors: np.ndarray, near: np.ndarray, held: np.ndarray) -> int:
        """How many parts a query must search to find this share of its neighbours, measured on the rows ``held``."""
        scores = self.scores(vectors)
        place = np.argsort(np.argsort(-scores[held], axis=1), axis=1)
        needed = np.take_along_axis(place, scores.argmax(1)[near[held]], axis=1)
        return int(np.quantile(needed, recall)) + 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        a = self.arrays
        return np.maximum((vectors - a["middle"]) / a["spread"] @ a["w"] + a["b"], 0) @ a["v"] + a["c"]

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def load(cls, raw: bytes) -> "Router":
        with np.load(io.BytesIO(raw)) as kept:
            return cls({k: kept[k] for k in kept.files})


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of an array of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be compared: not null, not zero, finite throughout."""
    value = F.col(column).cast("array<double>")
    infinite = F.lit(float("inf"))
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(value, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), value.alias("embedding")).where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))


def fit_index(vectors: DataFrame, rows: int = FITTED_ROWS, parts: int = PARTS, recall: float = RECALL) -> bytes | None:
    """Fits the partition and its classifier in one task and measures how many parts queries need; None if there are no vectors."""

    def run(batches):
        held = _matrix(pa.chunked_array([b["embedding"] for b in batches], pa.list_(pa.float64())))
        if len(held):
            kinds = max(1, min(parts, len(held) // 32))
            near = neighbour_graph(held)
            part = cut_graph(held, near, kinds)
            kept = np.arange(len(held)) % 4 == 0 if kinds > 1 else np.zeros(len(held), bool)
            router = Router.fit(held[~kept], part[~kept], kinds)
            router.arrays["probes"] = np.array(router.probes_for(recall, held, near, np.flatnonzero(kept)) if kept.any() else 1)
            yield pa.RecordBatch.from_arrays([pa.array([router.save()], pa.binary())], ["model"])

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("embedding").coalesce(1)
    found = sample.mapInArrow(run, "model binary").collect()
    return found[0][0] if found else None


NEAREST = "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank from 1, vec_id, score (Euclidean distance).

    Both tables have vec_id and embedding. A query isn't its own neighbour. Vectors that are null, zero or hold null or
    non-finite components, and those of another length than most of the sample, take no part. Ties go to the smaller
    vec_id. If the probable parts hold fewer than ``k`` vectors, further parts are searched.
    """
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    width = vectors.select(F.size("embedding").alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").first()
    vectors, queries = (t.where(F.size("embedding") == (width[0] if width else 0)) for t in (vectors, queries))
    model = fit_index(vectors, recall=recall)
    spark = vectors.sparkSession
    if model is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def route(batches):
        router = Router.load(model)
        for batch in batches:
            part = router.scores(_matrix(batch["embedding"])).argmax(1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(part.astype(np.int64))], ["vec_id", "embedding", "part"])

    routed = vectors.mapInArrow(route, "vec_id long, embedding array<double>, part long")
    sizes = {r[0]: r[1] for r in routed.groupBy("part").count().collect()}
    shares = {p: -(-n // SHARE_ROWS) for p, n in sizes.items()}

    def probe(batches):
        router = Router.load(model)
        probes = int(router.arrays["probes"])
        for batch in batches:
            rows, places = [], []
            order = np.argsort(-router.scores(_matrix(batch["embedding"])), axis=1, kind="stable") if batch.num_rows else []
            for i, ranked in enumerate(order):
                used, held = 0, 0
                for part in ranked.tolist():
                    if used >= probes and held > k:
                        break
                    used, held = used + 1, held + sizes.get(part, 0)
                    for share in range(shares.get(part, 0)):
                        rows.append(i)
                        places.append((part, share))
            own = pa.array(rows, pa.int64())
            columns = [batch["vec_id"].take(own), batch["embedding"].take(own), *(pa.array([p[j] for p in places], pa.int64()) for j in range(2))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "part", "share"])

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asking.num_rows and held.num_rows:
            points, ids = _matrix(held["embedding"]), held["vec_id"].to_numpy()
            # Equal vectors are compared once; the smallest ids among them are enough.
            order = np.lexsort((ids, *points.T[::-1]))
            points, ids = points[order], ids[order]
            new = np.concatenate([[True], (points[1:] != points[:-1]).any(1)])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(ids)))
            kept = points[first]
            squares = (kept**2).sum(1)
            for query_id, query in zip(asking["vec_id"].to_pylist(), _matrix(asking["embedding"])):
                rough = squares - 2 * kept @ query
                # The k-th nearest and all that rounding may put before it.
                reach = np.partition(rough, min(k, len(rough) - 1))[min(k, len(rough) - 1)] + 1e-9 * (squares.max() + query @ query)
                found = np.flatnonzero(rough <= reach)
                away = np.sqrt(((kept[found] - query) ** 2).sum(1))
                copies = np.minimum(count[found], k + 1)
                rows = np.repeat(first[found] - (np.cumsum(copies) - copies), copies) + np.arange(int(copies.sum()))
                near, own = ids[rows], np.repeat(away, copies)
                near, own = near[near != query_id], own[near != query_id]
                best = np.lexsort((near, own))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += near[best].tolist()
                out["score"] += own[best].tolist()
        return pa.table([pa.array(out["query_id"], pa.int64()), pa.array(out["vec_id"], pa.int64()), pa.array(out["score"], pa.float64())], list(out))

    most = max(shares.values(), default=1)
    spread = F.coalesce(F.create_map(*(F.lit(int(x)) for pair in shares.items() for x in pair))[F.col("part").cast("int")], F.lit(1)) if most > 1 else F.lit(1)
    held = routed.withColumn("share", F.pmod(F.xxhash64("vec_id"), spread).cast("long"))
    asking = queries.mapInArrow(probe, "vec_id long, embedding array<double>, part long, share long")
    found = asking.groupBy("part", "share").cogroup(held.groupBy("part", "share")).applyInArrow(compare, NEAREST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector (by id), searched among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
