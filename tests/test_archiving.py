"""Spent replies: told apart, moved to an archive, and missed by no load."""

from __future__ import annotations

import os

import pytest

from comparing import assert_same, data_dir
from landfall import schemas
from landfall.plans import archiving, cities, feeds, loads
from landfall.sources.tables import Warehouse


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_states_match_sql_and_no_reply_is_lost(spark, folder, tmp_path):
    root, store = data_dir(folder), str(tmp_path)
    states = archiving.archive_spent_replies(spark, root, store)
    assert_same(states, archiving.ARCHIVE_SPENT_REPLIES_SQL, root)
    wh = Warehouse.open(spark, root, "", store)
    for name, (label, _) in schemas.FEED_KEYS.items():
        live, spent, landed = wh.read(name), wh.read(f"archived_{name}"), wh.feed(name)
        assert live.count() == states.where(f"feed = '{label}' AND live").count()
        both = live.unionByName(spent)
        assert both.count() == landed.distinct().count() and landed.distinct().exceptAll(both).isEmpty()
    again = archiving.archive_spent_replies(spark, root, store)
    assert again.where("NOT live OR copies > 1").isEmpty() and again.count() == states.where("live").count()


def test_loads_give_the_same_tables_from_live_replies(spark, tmp_path):
    root, store, slim = data_dir("odd"), str(tmp_path / "store"), tmp_path / "slim"
    archiving.archive_spent_replies(spark, root, store)
    slim.mkdir()
    for name in schemas.STORED:
        os.symlink(f"{root}/{name}.parquet", slim / f"{name}.parquet")
    for name in schemas.FEEDS:
        Warehouse.open(spark, root, "", store).read(name).write.parquet(str(slim / f"{name}.parquet"))
    for job, new_id in ((loads.load_weather, "weather_id"), (loads.load_flights, "flight_id"), (loads.load_airports, None), (cities.load_population, "population_id"), (feeds.latest_forecasts, None)):
        old, new = (job(spark, str(r)).drop(new_id or "") for r in (root, slim))
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_ties_stay_live(spark):
    # made-up pages: a failed one after a good one, two good ones at one instant, and a name with failures only
    rows = [("A", 200, 1, "x"), ("A", 200, 1, "y"), ("A", 404, 2, ""), ("A", 200, 0, "z"), ("B", 404, 1, ""), ("B", 429, 3, "")]
    pages = spark.createDataFrame(rows, "city_name string, status int, fetched_at int, body string")
    pages = pages.selectExpr("city_name", "'u' AS url", "status", "body", "timestamp_ntz '2026-07-01' + make_dt_interval(fetched_at) AS fetched_at")
    live = {r[0] for r in archiving.live_replies("city_pages", pages).collect()}
    named = pages.withColumn("digest", archiving.replies.reply_digest(pages)).collect()
    assert [r["digest"] in live for r in named] == [True, True, False, False, False, True]
