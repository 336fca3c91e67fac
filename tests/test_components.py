"""Connected components through shared hubs equal a union-find, on long chains and random hubs."""

from __future__ import annotations

import random

import pytest

from landfall.operators.components import components_of_edges, connected_components


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for n, h in links:
        if n in parent:
            by_hub.setdefault(h, []).append(n)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 301))
    # made-up links: a 200-long chain (cities i and i+1 share hub "C<i>"), random hubs, links to unknown nodes
    links = [(i, f"C{i}") for i in range(1, 200)] + [(i + 1, f"C{i}") for i in range(1, 200)]
    links += [(rng.choice(nodes), f"R{rng.randrange(40)}") for _ in range(60)]
    links += [(999, "C5"), (None, "C7"), (250, None)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "city_id long")
    link_df = spark.createDataFrame(links, "city_id long, arrival_icao string")
    got = {r["city_id"]: r["component"] for r in connected_components(node_df, link_df, "city_id", "arrival_icao").collect()}
    want = _union_find(nodes, [(n, h) for n, h in links if n is not None and h is not None])
    assert got == want


def test_long_chain_with_shuffled_ids_is_one_cluster(spark):
    ids = random.Random(5).sample(range(10_000), 2000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long").repartition(16)
    got = components_of_edges(edges, "a", "b").collect()
    assert len(got) == 2000 and {r["component"] for r in got} == {min(ids)}
