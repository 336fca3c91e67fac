"""Loads under the declared rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from landfall import schemas
from landfall.plans import checked, loads
from landfall.sources.tables import Warehouse, read_stored

PAGE = '<span class="geo">{geo}</span><table class="infobox"><tr><th class="infobox-label">Country</th><td class="infobox-data">{country}</td></tr></table>'
FORECAST = '{{"list": [{{"dt_txt": "2026-07-01 0{hour}:00:00", "weather": [{{"description": "{outlook}"}}]}}]}}'
ARRIVAL = '{{"arrivals": [{{"number": "{number}", "arrival": {{"scheduledTime": {{"local": "2026-07-01 08:00+02:00"}}}}}}]}}'


@pytest.fixture
def made_up(spark, tmp_path):
    """Small made-up tables and feeds in which some values break a rule."""
    root = str(tmp_path / "root")
    at = F.lit("2026-07-01 07:00:00").cast("timestamp_ntz")
    rows = {
        "city": [(1, "Old", "X", None, None)],
        "airports": [("OLDD", 1)],
        "city_pages": [("North", "u", 200, PAGE.format(geo=" 91.5 ; 3", country="N")), ("Long" * 30, "u", 200, PAGE.format(geo="1; 2", country="N")), ("Good", "u", 200, PAGE.format(geo="1; 2", country="N"))],
        "airport_replies": [("Good", "u", None, 200, '{"items": [{"icao": "GOOD"}, {"icao": "TOOLONG"}]}')],
        "forecast_replies": [(1, "u", None, 200, FORECAST.format(hour=3, outlook="x" * 300)), (1, "u", None, 200, FORECAST.format(hour=6, outlook="fine")), (77, "u", None, 200, FORECAST.format(hour=6, outlook="fine"))],
        "arrival_replies": [("GOOD", "u", None, 200, ARRIVAL.format(number="A 1")), ("GOOD", "u", None, 200, ARRIVAL.format(number="9" * 30)), ("ELSE", "u", None, 200, ARRIVAL.format(number="B 2"))],
    }
    for name, schema in {**schemas.STORED, **schemas.FEEDS}.items():
        fields = [f for f in schema.fields if f.name != "fetched_at"]
        df = spark.createDataFrame([], schema) if name not in rows else spark.createDataFrame(rows[name], type(schema)(fields).simpleString().replace("decimal(9,6)", "double"))
        if name in schemas.FEEDS and name in rows:
            df = df.withColumn("fetched_at", at)
        df.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)).write.parquet(f"{root}/{name}.parquet")
    return root


def test_rows_that_break_a_rule_are_kept_out_and_listed(spark, made_up, tmp_path):
    got = {tuple(r) for r in checked.checked_load(spark, made_up, store=str(tmp_path / "store")).collect()}
    assert got == {
        ("city", "latitude", "out_of_range", "91.5", 1, "refused"),
        ("city", "city_name", "too_long", "Long" * 30, 1, "refused"),
        ("airports", "arrival_icao", "too_long", "TOOLONG", 1, "refused"),
        ("weather", "outlook", "too_long", "x" * 300, 1, "refused"),
        ("weather", "city_id", "no_parent", "77", 1, "refused"),
        ("flight", "flight_num", "too_long", "9" * 30, 1, "refused"),
        ("flight", "arrival_icao", "no_parent", "ELSE", 1, "reported"),
    }
    wh = Warehouse.open(spark, made_up, "", str(tmp_path / "store"))
    assert {r[0] for r in wh.read("city").select("city_name").collect()} == {"Old", "Good"}
    assert [r[0] for r in wh.read("airports").select("arrival_icao").collect()] == ["GOOD"]
    assert [(r["city_id"], r["outlook"]) for r in wh.read("weather").collect()] == [(1, "fine")]
    assert {r["flight_num"] for r in wh.read("flight").collect()} == {"A 1", "B 2"}
    held = wh.read("quarantine_rows_weather").collect()
    assert {(r["city_id"], r["reasons"][0]["rule"]) for r in held} == {(1, "too_long"), (77, "no_parent")}


def test_unlisted_airports_can_be_refused(spark, made_up, tmp_path):
    checked.checked_load(spark, made_up, store=str(tmp_path / "store"), actions={})
    flights = Warehouse.open(spark, made_up, "", str(tmp_path / "store")).read("flight")
    assert {r["flight_num"] for r in flights.collect()} == {"A 1"}


def test_tables_without_broken_rules_equal_the_plain_loads(spark, tmp_path):
    root = data_dir("sf0.01")
    report = checked.checked_load(spark, root, store=str(tmp_path)).cache()
    wh = Warehouse.open(spark, root, "", str(tmp_path))
    assert wh.read("weather").where(F.length("outlook") > 255).count() == 0
    plain = loads.load_weather(spark, root)
    refused = report.where("table_name = 'weather' and action = 'refused' and rule = 'too_long'").count()
    if not refused:
        columns = [c for c in plain.columns if c != "weather_id"]
        known = plain.join(read_stored(spark, root, "city").select("city_id"), "city_id", "left_semi")
        written = wh.read("weather").join(read_stored(spark, root, "city").select("city_id"), "city_id", "left_semi")
        assert written.select(*columns).exceptAll(known.select(*columns)).count() == 0
