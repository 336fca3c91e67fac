"""UTC times from the nearest known offset, and counts in windows, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir
from landfall.operators import history
from landfall.plans import history as jobs
from landfall.sources.tables import Warehouse, read_stored

START = dt.datetime(2026, 3, 20)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.backfill_arrival_utc(spark, root), jobs.BACKFILL_ARRIVAL_UTC_SQL, root)
    assert_same(jobs.demand_features(spark, root), jobs.DEMAND_FEATURES_SQL, root)


def test_backfill_writes_the_whole_table(spark, tmp_path):
    root = data_dir("sf0.01")
    found = jobs.backfill_arrival_utc(spark, root, store=str(tmp_path))
    written = Warehouse.open(spark, root, "", str(tmp_path)).read("flight")
    stored = read_stored(spark, root, "flight")
    assert written.select(*stored.columns).exceptAll(stored).count() == 0 and written.count() == stored.count()
    assert written.where("arrival_time_utc is not null").count() == found.where("arrival_time_utc is not null").count() > 0


def test_nearest_offset_with_ties_and_changes(spark):
    rng = random.Random(6)  # made-up airports; one changes its offset often, one never reports
    minute = lambda n: START + dt.timedelta(minutes=n)
    known = [(a, minute(rng.randrange(0, 20_000, 2)), rng.choice([60, 120] if a == "AAAA" else [0])) for a in ("AAAA", "BBBB") for _ in range(120)]
    flights = [(i, rng.choice(["AAAA", "BBBB", "CCCC"]), minute(rng.randrange(-5000, 30_000))) for i in range(3000)]
    got = history.with_known_offset(
        spark.createDataFrame(flights, "flight_id long, arrival_icao string, arrival_time timestamp_ntz"),
        spark.createDataFrame(known, "arrival_icao string, arrival_time timestamp_ntz, utc_offset_minutes int"),
    ).collect()
    assert len(got) == len(flights)
    for r in got:
        near = min(((abs(t - r["arrival_time"]), t, o) for a, t, o in known if a == r["arrival_icao"]), default=(None, None, None))[2]
        assert r["utc_offset_minutes"] == near
        assert r["found_utc"] == (None if near is None else r["arrival_time"] - dt.timedelta(minutes=near))


def test_counts_take_the_later_end_of_a_window(spark):
    rng = random.Random(7)
    events = [(rng.randrange(3), rng.randrange(0, 4 * 1440, 15)) for _ in range(2000)]
    slots = [(k, t) for k in range(4) for t in range(-1440, 6 * 1440, 45)]
    frame = lambda rows: spark.createDataFrame(rows, "k int, m long").select("k", (F.col("m") * history.MINUTE).alias("at"))
    got = {(r["k"], r["at"] // history.MINUTE): r["n"] for r in history.counts_around(frame(events), frame(slots), "k", 90).collect()}
    assert got == {(k, t): sum(e == k and t - 90 < m <= t + 90 for e, m in events) for k, t in slots}
