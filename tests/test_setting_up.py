"""The five tables from nothing: made-up replies with known results, and the landed feeds."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from comparing import data_dir
from landfall import schemas
from landfall.plans.setting_up import set_up_database
from landfall.sources.tables import CORE_TABLES, Warehouse

T1, T2 = datetime(2026, 7, 1), datetime(2026, 7, 2)
PAGE = """<table class="infobox"><tr><th class="infobox-label">Country</th><td class="infobox-data">Norland</td></tr></table><span class="geo">1.5; 2.5</span>"""


@pytest.fixture()
def landed(spark, tmp_path) -> str:
    """Replies made up for the test. Stored cities 7 and 8 are both called Aa; 9 is no longer wanted."""
    root = tmp_path / "root"

    def forecast(temp):
        return json.dumps({"list": [{"dt_txt": "2026-07-03 09:00:00", "weather": [{"description": "rain"}], "main": {"temp": temp}}]})

    def arrivals(*numbers):
        return json.dumps({"arrivals": [{"number": n, "arrival": {"scheduledTime": {"local": "2026-07-03 10:00+02:00"}}} for n in numbers]})

    tables = {
        "city": [(7, "Aa", None, None, None), (8, "Aa", None, None, None), (9, "Gone", None, None, None)],
        "forecast_replies": [(7, "u", [], 200, forecast(1.0), T1), (8, "u", [], 200, forecast(2.0), T2), (9, "u", [], 200, forecast(3.0), T2), (7, "u", [], 500, "", T2)],
        "airport_replies": [("Aa", "u", [], 200, '{"items": [{"icao": "AAAA"}, {"icao": "AAAB"}]}', T1), ("Gone", "u", [], 200, '{"items": [{"icao": "GGGG"}]}', T1)],
        "arrival_replies": [("AAAA", "u", [], 200, arrivals("X 1", None), T1), ("GGGG", "u", [], 200, arrivals("X 2"), T1)],
        "city_pages": [("Aa", "u", 200, PAGE, T1), ("Gone", "u", 200, PAGE, T1), ("Bb", "u", 404, "", T1)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, (schemas.STORED | schemas.FEEDS)[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_city_gets_what_is_its_own(spark, landed, tmp_path):
    store = str(tmp_path / "store")
    rows = set_up_database(spark, landed, ["Zz", "Aa", "Bb"], store).orderBy("city_id").collect()
    nothing = ("Not found", None, None, Decimal("0.00"), 2024, 0, 0, 0)
    assert [tuple(r) for r in rows] == [
        (1, "Zz", *nothing),
        (2, "Aa", "Norland", Decimal("1.5"), Decimal("2.5"), Decimal("0.00"), 2024, 2, 1, 2),
        (3, "Bb", *nothing),
    ]
    wh = Warehouse.open(spark, landed, "", store)
    assert [r["temperature"] for r in wh.read("weather").collect()] == [2.0]
    assert [tuple(r) for r in wh.read("quarantine_elements_forecast").select("request_key", "reason").collect()] == [("9", "unknown_city")]
    assert [r["outcome"] for r in wh.read("quarantine_replies_forecast").collect()] == ["http_error"]
    assert [r["city_name"] for r in wh.read("report_failed_pages").collect()] == ["Bb"]
    with pytest.raises(ValueError, match="already"):
        set_up_database(spark, landed, ["Aa"], store)
    with pytest.raises(ValueError, match="twice"):
        set_up_database(spark, landed, ["Aa", "Aa"])


def test_all_names_with_a_page_in_order(spark, tmp_path):
    root, store = data_dir("sf0.1"), str(tmp_path)
    rows = set_up_database(spark, root, store=store).orderBy("city_id").collect()
    wh = Warehouse.open(spark, root, "", store)
    names = sorted(r[0] for r in wh.feed("city_pages").select("city_name").distinct().collect())
    assert [(r["city_id"], r["city_name"]) for r in rows] == list(enumerate(names, 1))
    assert sum(r["weather_slots"] for r in rows) == wh.read("weather").count() > 0
    assert sum(r["airports"] for r in rows) == wh.read("airports").count() > 0
    for name in CORE_TABLES:
        assert {f.name: f.dataType for f in schemas.STORED[name].fields}.items() <= {f.name: f.dataType for f in wh.read(name).schema.fields}.items()
