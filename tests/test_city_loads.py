"""City and population loads from pages, checked against the page extractor row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparing import data_dir
from landfall.plans import cities
from landfall.sources.tables import read_stored


def test_load_cities_appends_new_names(spark):
    root = data_dir("sf0.1")
    old = read_stored(spark, root, "city")
    new_table = cities.load_cities(spark, root).cache()
    old_max = old.agg(F.max("city_id")).first()[0]
    kept = new_table.where(F.col("city_id") <= old_max)
    assert kept.exceptAll(old).count() == 0 and old.exceptAll(kept).count() == 0
    added = new_table.where(F.col("city_id") > old_max)
    pages = read_stored(spark, root, "city_pages")
    names = pages.select("city_name").distinct().join(old.select("city_name"), "city_name", "left_anti")
    assert added.count() == names.count() == added.select("city_name").distinct().count()
    assert new_table.select("city_id").distinct().count() == new_table.count()
    # each added city carries the facts of its chosen page (latest 200 page, else latest page)
    geo = cities.extract_city_geo(spark, root)
    chosen = geo.join(cities.chosen_pages(pages), ["city_name", "fetched_at"], "left_semi")
    expect = chosen.select(
        "city_name", "country",
        F.col("latitude").try_cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").try_cast("decimal(9,6)").alias("longitude"),
    ).join(names, "city_name", "left_semi")
    got = added.drop("city_id")
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_load_population_adds_only_new_pairs(spark):
    root = data_dir("sf0.1")
    old = read_stored(spark, root, "population")
    out = cities.load_population(spark, root).cache()
    old_max = old.agg(F.max("population_id")).first()[0]
    added = out.where(F.col("population_id") > old_max)
    assert out.select("population_id").distinct().count() == out.count()
    assert out.count() == old.count() + added.count()
    clash = added.join(old.where(F.col("city_id").isNotNull()), ["city_id", "timestamp_population"], "left_semi")
    assert clash.count() == 0
    assert added.groupBy("city_id", "timestamp_population").count().where("count > 1").count() == 0
    assert added.count() > 0
