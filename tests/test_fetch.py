"""The fetcher calls each request once through its transport, throttled, and lands the replies."""

from __future__ import annotations

import tempfile
import time
from landfall.operators import replies
from landfall.sources import fetch


def fake_arrivals():
    """An in-process stand-in for the arrivals service; its replies are made up for the test."""

    def call(url, params):
        code = url.split("/icao/")[1].split("/")[0]
        if code.startswith("A"):
            return 429, '{"message":"Too many requests"}'
        body = (
            '{"arrivals":[{"number":"XY 1","departure":{"airport":{"icao":"EDDB"}},'
            '"arrival":{"scheduledTime":{"local":"2026-07-28 08:05+02:00"}}}]}'
        )
        return 200, body

    return call


def test_fetch_is_throttled(spark):
    reqs = spark.createDataFrame([(f"K{i:03d}", f"https://aviation.example/x/icao/K{i:03d}/d") for i in range(4)],
                                 "arrival_icao string, url string")
    start = time.monotonic()
    fetch.fetch(reqs, fake_arrivals(), min_interval_s=0.3, partitions=1).collect()
    assert time.monotonic() - start >= 0.9
