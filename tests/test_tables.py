"""The versioned table store: new versions, failed writes, multi-table changes and appends."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from landfall.sources.tables import Warehouse, create_tables, read_stored


def test_versions_and_failed_write_leave_previous_readable(spark):
    wh = Warehouse.scratch(spark, data_dir("sf0.001"), "test-versions")
    base = wh.read("city")
    v1 = wh.write("city", base.where(F.col("city_id") < 3))
    assert wh.read("city").count() == v1.count()
    bad = base.withColumn("city_id", F.expr("raise_error('boom')").cast("long"))
    with pytest.raises(Exception):
        wh.write("city", bad)
    assert wh.read("city").count() == v1.count()
    assert len(wh.versions("city")) == 1


def test_change_counts_only_when_complete(spark):
    wh = Warehouse.scratch(spark, data_dir("sf0.001"), "test-change")
    city, airports = wh.read("city"), wh.read("airports")
    with pytest.raises(Exception):
        wh.write_together({"city": city.limit(1),
                           "airports": airports.withColumn("city_id", F.expr("raise_error('x')").cast("long"))})
    assert wh.latest("city") is None and wh.latest("airports") is None
    out = wh.write_together({"city": city.limit(1), "airports": airports.limit(1)}, batch=4)
    assert wh.read("city").count() == 1 and wh.has_batch("airports", 4)
    assert set(out) == {"city", "airports"}


def test_append_and_create(spark):
    wh = Warehouse.scratch(spark, data_dir("sf0.001"), "test-append")
    before = wh.read("population").count()
    wh.append("population", wh.read("population").limit(2))
    assert wh.read("population").count() == before + 2
    root = tempfile.mkdtemp(prefix="fresh-", dir="/tmp") + "/store"
    create_tables(spark, root)
    assert read_stored(spark, root, "flight").count() == 0


def test_write_succeeds_after_a_failed_attempt(spark):
    wh = Warehouse.scratch(spark, data_dir("sf0.001"), "test-retry")
    city = wh.read("city")
    with pytest.raises(Exception):
        wh.write("city", city.withColumn("city_id", F.expr("raise_error('boom')").cast("long")), batch=3)
    assert wh.write("city", city, batch=3).count() == city.count()
    assert wh.has_batch("city", 3)


def test_a_change_of_single_days_leaves_the_other_days_where_they_are(spark):
    wh = Warehouse.scratch(spark, data_dir("sf0.001"), "test-days")
    weather = wh.read("weather")
    day, other = (r[0] for r in weather.select(F.to_date("forecast_time").alias("d")).distinct().orderBy("d").limit(2).collect())
    before, own = weather.count(), weather.where(F.to_date("forecast_time") == F.lit(day))
    one = own.limit(1).withColumn("outlook", F.lit("made up for the test"))
    written = wh.write_together({"weather": one}, days_only=["weather"])["weather"]
    assert written.count() == 1 and wh.read("weather").count() == before - own.count() + 1
    wh.write_together({"weather": weather.where(F.to_date("forecast_time").isin(day, other))}, days_only=["weather"])
    assert wh.read("weather").exceptAll(weather).count() == 0 and wh.read("weather").count() == before
    wh.write("weather", one)
    assert wh.read("weather").count() == 1
