"""Exact search for the largest inner products by aggregation without random access.

A score is a sum over components, so each component has a list of all vectors sorted by its value. A query reads all lists
step by step, from the top where its own component is positive and from the bottom where it is negative. What was read of a
vector, with the best and worst that its unread components can still add, gives bounds for its score. Reading stops
once all but a few vectors lie below the k-th best lower bound; the scores of those few are then worked out in full.

Components are whole numbers, so all sums are exact. The vectors lie in shares and the queries in groups; a task reads
the lists of one share for one group, and the best of all shares are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a share: as few as the first number while there are under 32 shares, then up to the second.
SMALL_SHARE, SHARE = 2048, 65_536
#: Queries sent to a share together, and bounds that are held at once.
GROUP, BOUNDS = 8192, 1 << 21
#: Reading stops for a query when so many vectors are left.
LEFT = 64
#: The first reading covers two of so many parts of a list; each further one doubles it.
STEPS_UP = 8
MOST = (1 << 63) - 1


def exact_type(values: np.ndarray, queries: np.ndarray) -> type:
    """The shortest float that holds every partial sum of the products exactly."""
    reach = float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, values.shape[1])
    return np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.longdouble


def without_spare_copies(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the best k of a query: of equal vectors, those with the k + 1 smallest ids."""
    rows = np.ascontiguousarray(values)
    _, group = np.unique(rows.view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    return order[place <= k]


def best_products(values: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of the ``k`` largest products, ties to the smaller id. ``own`` are ids to leave out."""
    count, lists = len(values), np.sort(values, axis=0)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    rows, live, depth = np.arange(count), np.arange(len(queries)), -(-count // STEPS_UP)
    found = [(ids[:0], np.zeros(0))] * len(queries)
    while len(live) and count:
        depth = min(count, 2 * depth)
        top, bottom, held = lists[count - depth], lists[depth - 1], values[rows]
        up, down = rising[live], falling[live]
        upper = up @ np.maximum(held, top).T + down @ np.minimum(held, bottom).T
        lower = up @ np.where(held >= top, held, lists[0]).T + down @ np.where(held <= bottom, held, lists[-1]).T
        self_ = own[live][:, None] == ids[rows]
        lower[self_] = upper[self_] = -np.inf
        place = max(0, len(rows) - k)
        able = upper >= np.partition(lower, place, axis=1)[:, place, None]
        done = (able.sum(1) <= LEFT + k) | (depth == count)
        for i in np.flatnonzero(done):
            few = rows[able[i] & ~self_[i]]
            scores = values[few] @ queries[live[i]]
            order = np.lexsort((ids[few], -scores))[:k]
            found[live[i]] = ids[few][order], scores[order]
        rows, live = rows[able[~done].any(0)], live[~done]
    return found


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and the components times ``scale``, rounded down. Vectors that are null or hold a null or non-finite component go."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(F.col("vec_id").cast("long"), numbers.alias("numbers"))


def _matrix(numbers: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each vector; components that shorter ones lack are 0."""
    lengths = pc.list_value_length(numbers).to_numpy().astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(numbers).to_numpy()
    return out


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and embedding; components are multiplied by ``scale`` and rounded down. A query's own vec_id takes
    no part, nor do vectors that are null or hold null or non-finite components, nor rows without vec_id. Missing components of
    shorter vectors count as 0. Ties go to the smaller vec_id. Of queries that share a vec_id, one is answered.
    Scores beyond a long are given as the largest long.
    """
    vectors, queries = whole_numbers(vectors, scale), whole_numbers(queries, scale).dropDuplicates(["vec_id"])
    count, asked = vectors.count(), queries.count()
    shares = max(1, -(-count // SHARE), min(32, -(-count // SMALL_SHARE)))
    groups = max(1, -(-asked // GROUP))
    share, group = (F.pmod(F.xxhash64(*c), F.lit(n)).cast("int") for c, n in ((("vec_id", "numbers"), shares), (("vec_id",), groups)))
    held = vectors.select("*", share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asking = queries.select("*", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asking.num_rows and held.num_rows:
            width = max(1, *(pc.max(pc.list_value_length(t["numbers"])).as_py() for t in (asking, held)))
            values, wanted = (_matrix(t["numbers"], width) for t in (held, asking))
            ids, own = held["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            kept, kind = without_spare_copies(values, ids, k), exact_type(values, wanted)
            values, ids, wanted = values[kept].astype(kind), ids[kept], wanted.astype(kind)
            step = max(1, BOUNDS // len(ids))
            for first in range(0, len(own), step):
                part = slice(first, first + step)
                for query_id, (near, scores) in zip(own[part].tolist(), best_products(values, ids, wanted[part], own[part], k)):
                    out["query_id"] += [query_id] * len(near)
                    out["vec_id"] += near.tolist()
                    out["score"] += [max(-MOST, min(MOST, int(s))) for s in scores]
        return pa.table([pa.array(v, pa.int64()) for v in out.values()], list(out))

    found = asking.groupBy("share", "group").cogroup(held.groupBy("share", "group")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector (by id), searched among all vectors."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
