"""Loads against their DuckDB statements, plus the id and idempotence properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir, duck
from landfall.operators import replies
from landfall.plans import loads
from landfall.sources.tables import Warehouse, read_stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_weather(spark, folder):
    root = data_dir(folder)
    out = loads.load_weather(spark, root).cache()
    assert_same(out, loads.LOAD_WEATHER_SQL, root, ignore=("weather_id",))
    stored = read_stored(spark, root, "weather")
    old_max = stored.agg(F.max("weather_id")).first()[0]
    kept = out.join(stored.select("city_id", "forecast_time", F.col("weather_id").alias("old_id")),
                    ["city_id", "forecast_time"])
    assert kept.where(F.col("weather_id") != F.col("old_id")).count() == 0
    new = out.join(stored.select("city_id", "forecast_time"), ["city_id", "forecast_time"], "left_anti")
    assert new.where(F.col("weather_id") <= old_max).count() == 0
    assert out.select("weather_id").distinct().count() == out.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_flights(spark, folder):
    root = data_dir(folder)
    out = loads.load_flights(spark, root).cache()
    assert_same(out, loads.LOAD_FLIGHTS_SQL, root, ignore=("flight_id",))
    stored = read_stored(spark, root, "flight")
    old_max = stored.agg(F.max("flight_id")).first()[0]
    assert out.select("flight_id").distinct().count() == out.count()
    olds = out.join(stored.select("flight_id"), "flight_id", "left_semi").count()
    assert olds == stored.count()
    assert out.join(stored.select("flight_id"), "flight_id", "left_anti").where(F.col("flight_id") <= old_max).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["weather_upsert_changes", "flight_upsert_changes", "load_airports", "airport_changes", "cascade_delete_city"]
)
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(getattr(loads, name)(spark, root), getattr(loads, name.upper() + "_SQL"), root)


def test_reloading_the_same_feed_changes_only_null_number_flights(spark):
    root = data_dir("sf0.01")
    wh = Warehouse.scratch(spark, root, "test-reload")
    first = loads.load_flights_into(wh).cache()
    second = loads.load_flights_into(wh).cache()
    numbered = ["flight_id", "flight_num", "departure_icao", "arrival_time", "arrival_icao", "city_name"]
    a = first.where(F.col("flight_num").isNotNull()).select(*numbered)
    b = second.where(F.col("flight_num").isNotNull()).select(*numbered)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert second.where(F.col("flight_num").isNull()).count() > first.where(F.col("flight_num").isNull()).count()
    w1 = loads.load_weather_into(wh).cache()
    w2 = loads.load_weather_into(wh).cache()
    assert w1.exceptAll(w2).count() == 0 and w2.exceptAll(w1).count() == 0


def test_daily_refresh_pairs_new_tables(spark):
    root = data_dir("sf0.01")
    out = loads.daily_refresh(spark, root)
    sql = f"""
    WITH w AS ({loads.LOAD_WEATHER_SQL}), a AS ({loads.LOAD_AIRPORTS_SQL}), f AS ({loads.LOAD_FLIGHTS_SQL.replace('FROM airports', 'FROM a')})
    SELECT f.flight_id, f.flight_num, f.arrival_time, f.arrival_icao, w.city_id, w.forecast_time,
           w.outlook, w.temperature, w.feels_like, w.wind_speed, w.rain_prob
    FROM f JOIN a USING (arrival_icao) JOIN w ON w.city_id = a.city_id
     AND f.arrival_time BETWEEN w.forecast_time - INTERVAL 90 MINUTE AND w.forecast_time + INTERVAL 90 MINUTE
    """
    assert_same(out, sql, root, ignore=("flight_id",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_daily_runs_equal_one_load(spark, folder):
    root = data_dir(folder)
    feed = read_stored(spark, root, "forecast_replies")
    lo, hi = feed.select(F.min("fetched_at"), F.max("fetched_at")).first()
    cut = lo + (hi - lo) / 2
    wh = Warehouse.scratch(spark, root, "test-two-runs")
    loads.load_weather_into(wh, forecast_replies=feed.where(F.col("fetched_at") <= cut))
    # the second run brings newer replies and, like a late delivery, some of the first run's again
    late = feed.where(F.col("fetched_at") <= cut).sample(fraction=0.2, seed=3)
    two = loads.load_weather_into(wh, forecast_replies=feed.where(F.col("fetched_at") > cut).unionByName(late))
    one = loads.load_weather(spark, root)
    cols = ["city_id", "forecast_time", "outlook", "temperature", "feels_like", "wind_speed", "rain_prob"]
    a, b = two.select(*cols), one.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stored = read_stored(spark, root, "weather").select("city_id", "forecast_time", "weather_id")
    kept = two.join(stored, ["city_id", "forecast_time", "weather_id"], "left_semi").count()
    assert kept == stored.count()


def test_stale_forecasts_as_of(spark):
    from landfall.plans import feeds

    root = data_dir("sf0.01")
    cities = read_stored(spark, root, "city").count()
    later = feeds.stale_forecasts(spark, root, as_of="2030-01-01 00:00:00")
    assert later.count() == cities
    never = feeds.stale_forecasts(spark, root).where(F.col("last_usable").isNull()).count()
    earlier = feeds.stale_forecasts(spark, root, as_of="2000-01-01 00:00:00")
    assert earlier.count() == never


def test_cascade_delete_with_another_condition(spark):
    import pyarrow.parquet as pq

    root = data_dir("sf0.01")
    t = {n: pq.read_table(f"{root}/{n}.parquet").to_pandas() for n in ["city", "population", "airports", "weather", "flight"]}
    gone = set(t["city"].loc[t["city"]["city_id"] <= 2, "city_id"])
    codes = set(t["airports"].loc[t["airports"]["city_id"].isin(gone), "arrival_icao"])
    want = {
        "city": len(gone),
        "population": int(t["population"]["city_id"].isin(gone).sum()),
        "airports": int(t["airports"]["city_id"].isin(gone).sum()),
        "weather": int(t["weather"]["city_id"].isin(gone).sum()),
        "flight": int(t["flight"]["arrival_icao"].isin(codes).sum()),
    }
    got = {r["table_name"]: r for r in loads.cascade_delete_city(spark, root, condition="city_id <= 2").collect()}
    assert {name: got[name]["rows_deleted"] for name in want} == want
    assert all(got[n]["rows_before"] - got[n]["rows_deleted"] == got[n]["rows_after"] for n in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "feed, label, elements",
    [("forecast_replies", "forecast", replies.forecast_elements), ("arrival_replies", "arrival", replies.arrival_elements)],
)
def test_one_parse_gives_elements_and_failed_replies(spark, folder, feed, label, elements):
    landed = read_stored(spark, data_dir(folder), feed)
    once = elements(landed, failed=True)
    assert str(once._jdf.queryExecution().executedPlan()).count("parse_json") <= 2  # one call and its output's name
    once = once.cache()
    apart = elements(landed)
    together = once.where("outcome = 'ok'").select(*apart.columns)
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0
    failed, expected = loads.unusable_replies(once, feed), loads.unusable_replies(landed, feed)
    assert expected.count() > 0
    assert failed.exceptAll(expected).count() == 0 and expected.exceptAll(failed).count() == 0


def test_arrivals_at_unlisted_airports_are_reported_or_refused(spark):
    root = data_dir("sf0.01")
    gone = read_stored(spark, root, "airports").groupBy("arrival_icao").count().orderBy(F.desc("count"), "arrival_icao").first()[0]
    tables = {}
    for refuse in (False, True):
        wh = Warehouse.scratch(spark, root, "test-unlisted")
        wh.write("airports", wh.read("airports").where(F.col("arrival_icao") != gone))
        tables[refuse] = loads.load_flights_into(wh, refuse_unlisted=refuse).where(F.col("arrival_icao") == gone)
        reported = {r[0]: r[1] for r in wh.read("report_unlisted_arrivals").collect()}
        assert reported[gone] > 0
    stored = read_stored(spark, root, "flight").where(F.col("arrival_icao") == gone)
    assert tables[True].count() == stored.count() < tables[False].count()
