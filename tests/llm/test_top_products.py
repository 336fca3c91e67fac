"""The largest inner products against all products, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from landfall.llm import top_products

VECTORS = "vec_id long, embedding array<double>, share int"


@pytest.mark.parametrize("small, group, size", [(2048, 8192, 1.0), (300, 20, 1.0), (2048, 8192, 4e4), (2048, 8192, 3e5)])
def test_products_match_all_products(spark, small, group, size, monkeypatch):
    monkeypatch.setattr(top_products, "SMALL_SHARE", small)
    monkeypatch.setattr(top_products, "GROUP", group)
    rng = np.random.default_rng(3)
    points = size * (rng.normal(size=(20, 12))[rng.integers(20, size=1500)] + 0.2 * rng.normal(size=(1500, 12)))
    points[100:700] = points[0]  # many copies of one vector
    odd = [None, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] * 12]
    rows = [(i, v, 1) for i, v in enumerate(points.tolist())] + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(None, [9.0 * size] * 12, 1), (3000, [], 1), (3050, [size], 1)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    got = top_products.largest_products(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and i not in range(2000, 2004)]
    for query_id, query in whole:
        if query_id % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != query_id)[:5]
            own = got[got["query_id"] == query_id].sort_values("rank")
            assert [(-s, i) for s, i in zip(own["score"].tolist(), own["vec_id"].tolist())] == scores
            assert own["rank"].tolist() == [1, 2, 3, 4, 5]


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1), (1, [2.0], 1)], VECTORS)
    assert [tuple(r) for r in top_products.largest_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products.largest_products(vectors.limit(0), vectors).count() == 0
    assert top_products.largest_products(vectors, vectors.limit(0)).count() == 0
