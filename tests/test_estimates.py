"""Sketch-based estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from comparing import data_dir
from landfall.plans import estimates
from landfall.sources.tables import read_stored


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_flights(spark, folder):
    root = data_dir(folder)
    est = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_flights(spark, root).collect()}
    f = read_stored(spark, root, "flight").toPandas()
    f["arrival_date"] = f["arrival_time"].dt.date
    exact = f.groupby(["arrival_icao", "arrival_date"], dropna=False)["flight_num"].nunique()
    assert len(est) == len(exact)
    within5 = 0
    for key, n in exact.items():
        e = est[key]
        if n == 0:
            assert e == 0
            within5 += 1
            continue
        assert abs(e - n) <= 0.10 * n
        within5 += abs(e - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_temperature_quantiles(spark, folder):
    root = data_dir(folder)
    got = {r["city_id"]: r for r in estimates.approx_temperature_quantiles(spark, root).collect()}
    w = read_stored(spark, root, "weather").toPandas().dropna(subset=["temperature"])
    groups = dict(tuple(w.groupby("city_id")))
    assert set(got) == set(groups)
    for city, rows in groups.items():
        values = sorted(rows["temperature"])
        n = len(values)
        assert got[city]["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            v = got[city][col]
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks, (city, col, v)
            assert min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_top_origins(spark, folder):
    root = data_dir(folder)
    got = {r[0]: r[1] for r in estimates.approx_top_origins(spark, root).collect()}
    f = read_stored(spark, root, "flight").toPandas()
    known = f[f["departure_icao"].notna() & (f["departure_icao"] != "N/D")]
    total = len(known)
    counts = known["departure_icao"].value_counts()
    for code, c in counts.items():
        if c >= 0.01 * total:
            assert code in got
        if c < 0.005 * total:
            assert code not in got
    for code, e in got.items():
        assert abs(e - counts[code]) <= 0.001 * total
