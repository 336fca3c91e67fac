"""Connected components of graphs of any size and shape.

Each round first contracts the edges that happen to lie in one partition, then hangs neighbours below the smallest
node near them (alternating "large star" and "small star" steps). Nodes only move to smaller ones, long chains shrink by
a factor each round, and the loop ends when every node hangs directly below the root of its component; there is
no limit on rounds. Each round is written to the shared folder and read back, so its plan starts from a
plain scan with true sizes and a lost executor costs one round at most. No step emits the pairs of a group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import scratch_folder


def _contract(batches):
    """Replaces edges by one (node, smallest node reachable here) for each node."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        top = node
        while (above := root.get(top, top)) != top:
            top = above
        while (above := root.get(node, node)) != top:
            root[node], node = top, above
        return top

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = find(a), find(b)
            root.setdefault(a, a)
            root.setdefault(b, b)
            root[max(a, b)] = min(a, b)
    nodes = [n for n in root if find(n) != n]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([find(n) for n in part], pa.int64())], ["a", "b"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node hangs below one other and no such other hangs below a further one."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("n").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where("below > 1 or (below = 1 and above = 1)").isEmpty()


def components_of_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge to another node; component is the smallest node it can reach.

    Node ids are whole numbers. Edges with a null end are ignored, repeated edges count once.
    """
    spark = edges.sparkSession

    def settle(df: DataFrame) -> DataFrame:
        path = scratch_folder(spark, "components")
        df.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path)

    first, second = F.col(a).cast("long"), F.col(b).cast("long")
    now = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where(first.isNotNull() & second.isNotNull() & (first != second))
    now = settle(now.mapInArrow(_contract, "a long, b long"))
    while True:
        # Written results are packed into few partitions when read: small graphs end here.
        now = settle(now.mapInArrow(_contract, "a long, b long"))
        if _is_star_forest(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        both = now.union(now.select("b", "a")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = settle(small.select("e.a", "e.b").where("a <> b").distinct())


def connected_components(nodes: DataFrame, links: DataFrame, node: str, hub: str) -> DataFrame:
    """Returns ``node`` and ``component`` (the smallest node id in its component).

    Nodes are linked when they share a hub (two cities listing the same airport). ``nodes`` holds the
    node ids; ``links`` holds (node, hub) pairs. Links to unknown nodes are ignored.
    """
    ids = nodes.select(F.col(node).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    known = links.select(F.col(node).alias("_n"), F.col(hub).alias("_h")).where(F.col("_h").isNotNull()).join(ids, "_n", "left_semi")
    # Each node of a hub is tied to the hub's smallest node: as many edges as links.
    smallest = known.groupBy("_h").agg(F.min("_n").alias("_m"))
    found = components_of_edges(known.join(smallest, "_h"), "_n", "_m")
    labelled = ids.join(found, ids["_n"] == found["node"], "left")
    return labelled.select(F.col("_n").alias(node), F.coalesce("component", F.col("_n")).alias("component"))
