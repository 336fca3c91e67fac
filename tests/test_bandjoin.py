"""The binned band join equals a brute-force pairing, across daylight-saving changes and odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from landfall.operators import bandjoin

# Times around the 2026 US daylight-saving switches; all rows are made up for the test.
BASES = [dt.datetime(2026, 3, 8, 0, 0), dt.datetime(2026, 11, 1, 0, 0), dt.datetime(1969, 12, 31, 22, 0)]


def _rows(seed: int):
    rng = random.Random(seed)
    weather, flights = [], []
    wid = fid = 0
    for base in BASES:
        for city in (1, 2, 3):
            for slot in range(12):
                if rng.random() < 0.85:
                    wid += 1
                    weather.append((wid, city, base + dt.timedelta(hours=3 * slot), f"o{wid}", rng.random() * 30,
                                    None, None, rng.random()))
        for _ in range(150):
            fid += 1
            t = base + dt.timedelta(minutes=rng.randrange(0, 36 * 60), seconds=rng.choice([0, 0, 30]))
            flights.append((fid, rng.choice(["X 1", None, "Y 2"]), t, rng.choice(["AAAA", "BBBB", "CCCC", None])))
    airports = [("AAAA", 1), ("BBBB", 2), ("BBBB", 3), ("DDDD", 3), ("AAAA", 1)]
    return flights, airports, weather


def _brute(flights, airports, weather, tol):
    links = {(a, c) for a, c in airports}
    out = []
    for fid, num, t, code in flights:
        for wid, city, ft, outlook, temp, feels, wind, rain in weather:
            if (code, city) in links and ft - tol <= t <= ft + tol:
                out.append((fid, city, ft))
    return sorted(out)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("tolerance", [90, 45])
def test_band_join_equals_brute_force(spark, zone, tolerance):
    flights, airports, weather = _rows(7)
    f = spark.createDataFrame(flights, "flight_id long, flight_num string, arrival_time timestamp_ntz, arrival_icao string")
    a = spark.createDataFrame(airports, "arrival_icao string, city_id long")
    w = spark.createDataFrame(
        weather,
        "weather_id long, city_id long, forecast_time timestamp_ntz, outlook string, temperature double, "
        "feels_like double, wind_speed double, rain_prob double",
    )
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(tuple(r) for r in bandjoin.flight_weather(f, a, w, tolerance).select(
            "flight_id", "city_id", "forecast_time").collect())
        nearest = {r["flight_id"]: r for r in bandjoin.nearest_weather(
            f, a, w, ["flight_id", "arrival_time"], tolerance).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = _brute(flights, airports, weather, dt.timedelta(minutes=tolerance))
    assert got == want
    assert len(nearest) == len(flights)
    by_flight = {}
    for fid, city, ft in want:
        by_flight.setdefault(fid, []).append((city, ft))
    times = {fid: t for fid, _, t, _ in flights}
    for fid, row in nearest.items():
        cands = by_flight.get(fid, [])
        if not cands:
            assert row["forecast_time"] is None
            continue
        best = min(cands, key=lambda c: (abs((times[fid] - c[1]).total_seconds()), c[1], c[0]))
        assert (row["city_id"], row["forecast_time"]) == best
        gap = (times[fid] - best[1]).total_seconds() / 60
        assert row["gap_minutes"] == int(gap)
