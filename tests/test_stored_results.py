"""What jobs store besides their result, and page figures checked against rows written by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import integrity
from landfall.plans import cities, feeds
from landfall.sources.tables import Warehouse

# A page made up for the test.
PAGE = (
    '<table class="infobox"><tr><th class="infobox-label">Country</th><td class="infobox-data">Testland</td></tr>'
    '<tr><th>Population<div>(2021)</div></th></tr><tr><th>City</th><td>1,250,000</td></tr></table>'
    '<span class="geo">52.5; 13.4</span>'
)


def _page_tables(spark, root: str) -> None:
    """Two stored cities, one of them with a stored population, and the made-up page for one of them and a new one."""
    stored = {
        "city": [(1, "Oldtown", "Testland", None, None), (2, "Elsewhere", "Testland", None, None)],
        "population": [(7, 2, 0.5, 2020)],
    }
    for name, rows in stored.items():
        types = schemas.STORED[name]
        df = spark.createDataFrame(rows, ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in types))
        df.select(*[F.col(f.name).cast(f.dataType) for f in types]).write.parquet(f"{root}/{name}.parquet")
    at = datetime(2026, 7, 1, 8)
    pages = [(n, f"https://encyclopedia.example/wiki/{n}", 200, PAGE, at) for n in ("Oldtown", "Newtown")]
    pages.append(("Elsewhere", "https://encyclopedia.example/wiki/Elsewhere", 404, "", at))
    spark.createDataFrame(pages, schemas.FEEDS["city_pages"]).write.parquet(f"{root}/city_pages.parquet")


def test_population_of_hand_written_pages(spark, tmp_path):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    _page_tables(spark, root)
    found = {(r.city_name, r.city_id, float(r.population_size), r.census_year) for r in cities.population_with_city_id(spark, root).collect()}
    assert {("Oldtown", 1, 1.25, 2021), ("Newtown", None, 1.25, 2021)} <= found
    assert {r.city_name: r.city_id for r in cities.load_cities(spark, root, store=store).collect()} == {"Oldtown": 1, "Elsewhere": 2, "Newtown": 3}
    rows = {(r.city_id, float(r.population_size), r.timestamp_population) for r in Warehouse(spark, root, store).read("population").collect()}
    assert {(2, 0.5, 2020), (1, 1.25, 2021), (3, 1.25, 2021)} <= rows


def test_rejected_replies_are_stored(spark, sf001, tmp_path):
    outcomes = feeds.classify_replies(spark, sf001, store=str(tmp_path))
    rejected = Warehouse(spark, sf001, str(tmp_path)).read("rejected_replies")
    assert rejected.count() == outcomes.where("outcome <> 'ok'").count() > 0


def test_key_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on this day in New York.
        twice = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t FROM range(2)")
        assert integrity.duplicate_keys(twice, "made_up", ["t"]).first().key_value == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
