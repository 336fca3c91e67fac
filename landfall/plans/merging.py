"""Merging cities that repeated loads stored more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.sizing import broadcast_if_small
from landfall.session import materialize
from landfall.sources.tables import Warehouse

#: City rows that agree in all of these are one place; NULL equals NULL.
PLACE = ["city_name", "country", "latitude", "longitude"]


def repeated_cities(city: DataFrame) -> DataFrame:
    """City rows stored more than once as one place, with ``kept_id``, the smallest id of the place."""
    places = city.groupBy(*PLACE).agg(F.min("city_id").alias("kept_id"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    places = broadcast_if_small(places.select(*(F.col(c).alias(f"_{c}") for c in PLACE), "kept_id"))
    return city.join(places, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE])).select("city_id", "city_name", "kept_id")


def _moved(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The table with ``kept_id`` where its city belongs to a repeated place, else NULL."""
    return table.join(ids, "city_id", "left").select(*table.columns, "kept_id")


def merged_tables(tables: dict[str, DataFrame], repeated: DataFrame) -> dict[str, DataFrame]:
    """city, population, airports and weather with each repeated place under its kept id.

    Airports rows that become equal are kept once. Of a place's weather rows for one time, that with the highest
    weather_id stays. All population rows stay.
    """
    ids = broadcast_if_small(repeated.select("city_id", "kept_id").distinct())
    new_id = F.coalesce("kept_id", "city_id").alias("city_id")
    city = _moved(tables["city"], ids)
    kept = city.where("kept_id = city_id").drop("kept_id").dropDuplicates(["city_id"])
    merged = {"city": city.where("kept_id is null").drop("kept_id").unionByName(kept)}

    def renamed(table: DataFrame) -> DataFrame:
        return table.select(*(new_id if c == "city_id" else c for c in table.columns if c != "kept_id"))

    merged["population"] = renamed(_moved(tables["population"], ids))

    airports = _moved(tables["airports"], ids)
    others = [c for c in tables["airports"].columns if c != "city_id"]
    places = airports.where("kept_id is not null").groupBy(*others, "kept_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("city_id") != F.col("kept_id")).alias("moved"))
    places = places.select("*", F.explode(F.array_repeat(F.lit(0), F.when(F.col("moved"), 1).otherwise(F.col("n")).cast("int"))).alias("_copy"))
    merged["airports"] = airports.where("kept_id is null").drop("kept_id").unionByName(places.select(*others, F.col("kept_id").alias("city_id")))

    weather = _moved(tables["weather"], ids)
    values = [c for c in tables["weather"].columns if c not in ("city_id", "forecast_time", "weather_id")]
    newest = weather.where("kept_id is not null").groupBy("kept_id", "forecast_time").agg(F.max(F.struct("weather_id", "city_id", *values)).alias("_w"))
    newest = newest.select(F.col("kept_id").alias("city_id"), "forecast_time", "_w.weather_id", *(F.col(f"_w.{c}").alias(c) for c in values))
    merged["weather"] = weather.where("kept_id is null").drop("kept_id").unionByName(newest)
    return {name: df.select(*tables[name].columns) for name, df in merged.items()}


def merge_duplicate_cities(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges cities stored more than once and moves what belongs to them, writing all four tables as one change.

    Rows are the same place if name, country and coordinates are all equal; towns that only share a name stay apart. Returns each
    city row of such a place with what it held before, and how many of its forecasts stay. A second run finds nothing.
    """
    wh = Warehouse.open(spark, root, "merge_duplicate_cities", store)
    tables = {name: wh.read(name) for name in ("city", "population", "airports", "weather")}
    repeated = materialize(repeated_cities(tables["city"]))
    ids = broadcast_if_small(repeated.select("city_id", "kept_id").distinct())
    held = {}
    for name, column in (("population", "population_rows"), ("airports", "airport_rows"), ("weather", "weather_rows")):
        held[column] = tables[name].join(ids, "city_id", "left_semi").groupBy("city_id").agg(F.count(F.lit(1)).alias(column))
    newest = tables["weather"].join(ids, "city_id").groupBy("kept_id", "forecast_time").agg(F.max(F.struct("weather_id", "city_id")).alias("_w"))
    held["weather_kept"] = newest.groupBy(F.col("_w.city_id").alias("city_id")).agg(F.count(F.lit(1)).alias("weather_kept"))
    report = repeated
    for counts in held.values():
        report = report.join(counts, "city_id", "left")
    report = materialize(report.select("city_id", "kept_id", "city_name", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in held)))
    if not repeated.isEmpty():
        wh.write_together(merged_tables(tables, repeated))
    return report


MERGE_DUPLICATE_CITIES_SQL = """
WITH c AS (SELECT *, min(city_id) OVER p AS kept_id, count(*) OVER p AS n FROM city WINDOW p AS (PARTITION BY city_name, country, latitude, longitude)),
r AS (SELECT * FROM c WHERE n > 1),
w AS (SELECT w.city_id, row_number() OVER (PARTITION BY r.kept_id, w.forecast_time ORDER BY w.weather_id DESC, w.city_id DESC) AS rn
      FROM weather w JOIN (SELECT DISTINCT city_id, kept_id FROM r) r USING (city_id))
SELECT city_id, kept_id, city_name, (SELECT count(*) FROM population p WHERE p.city_id = r.city_id) AS population_rows,
  (SELECT count(*) FROM airports a WHERE a.city_id = r.city_id) AS airport_rows,
  (SELECT count(*) FROM w WHERE w.city_id = r.city_id) AS weather_rows,
  (SELECT count(*) FROM w WHERE w.city_id = r.city_id AND rn = 1) AS weather_kept
FROM r
"""
