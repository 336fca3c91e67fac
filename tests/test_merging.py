"""Merging repeated cities: the report, the four tables, and a second run."""

from __future__ import annotations

import pytest

from comparing import assert_same, data_dir
from landfall.plans import merging
from landfall.sources.tables import Warehouse


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_report_matches_sql_and_a_second_run_finds_nothing(spark, folder, tmp_path):
    root, store = data_dir(folder), str(tmp_path)
    report = merging.merge_duplicate_cities(spark, root, store)
    assert_same(report, merging.MERGE_DUPLICATE_CITIES_SQL, root)
    assert report.count() > 0 or folder == "odd"
    wh = Warehouse.open(spark, root, "", store)
    gone = {r["city_id"] for r in report.where("city_id <> kept_id").collect()}
    for name in ("city", "population", "airports", "weather"):
        assert not gone & {r[0] for r in wh.read(name).select("city_id").distinct().collect()}
    assert merging.merge_duplicate_cities(spark, root, store).count() == 0


def test_rows_follow_their_city(spark):
    # made-up tables: city 1 and 3 are one place, 2 only shares the name; one airport row is stored twice on purpose
    tables = {
        "city": spark.createDataFrame([(1, "A", None, 1.0, 2.0), (2, "A", "X", 1.0, 2.0), (3, "A", None, 1.0, 2.0)], "city_id long, city_name string, country string, latitude double, longitude double"),
        "population": spark.createDataFrame([(1, 1), (2, 3), (3, None)], "population_id long, city_id long"),
        "airports": spark.createDataFrame([("P", 1), ("P", 3), ("Q", 3), ("R", 2), ("R", 2), ("S", 1), ("S", 1)], "arrival_icao string, city_id long"),
        "weather": spark.createDataFrame([(1, 3, "t", 5), (2, 1, "t", 6), (3, 3, "u", 7), (4, 2, "t", 8), (5, 9, "t", 9)], "weather_id long, city_id long, forecast_time string, rain_prob int"),
    }
    merged = merging.merged_tables(tables, merging.repeated_cities(tables["city"]))
    rows = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in merged.items()}
    assert [r[0] for r in rows["city"]] == [1, 2]
    assert rows["population"] == [(1, 1), (2, 1), (3, None)]
    assert rows["airports"] == [("P", 1), ("Q", 1), ("R", 2), ("R", 2), ("S", 1), ("S", 1)]
    assert rows["weather"] == [(2, 1, "t", 6), (3, 1, "u", 7), (4, 2, "t", 8), (5, 9, "t", 9)]
