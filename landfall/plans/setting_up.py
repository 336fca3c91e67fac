"""Setting up the five tables from nothing but a list of city names and the landed replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import keys, pages, replies
from landfall.operators.sizing import broadcast_if_small
from landfall.plans import cities, loads
from landfall.session import materialize
from landfall.sources.tables import CORE_TABLES, Warehouse, empty_table, read_stored


def numbered_names(spark: SparkSession, names: Sequence[str] | None, city_pages: DataFrame) -> DataFrame:
    """city_id 1, 2, 3, ... and city_name: the names in their order, or all that have a page, in code-point order."""
    if names is None:
        paged = city_pages.select("city_name").where(F.col("city_name").isNotNull()).distinct()
        return materialize(keys.assign_ids(paged.orderBy("city_name"), "city_id", 0))
    if len(set(names)) < len(names):
        raise ValueError("a city name is listed twice")
    return spark.createDataFrame(list(enumerate(names, 1)), "city_id long, city_name string")


def forecasts_by_name(elements: DataFrame, asked_for: DataFrame, city: DataFrame) -> DataFrame:
    """Forecast blocks with the id in ``city`` of the name that their own id has in ``asked_for``; blocks without one are rejected."""
    ids = asked_for.select("city_id", "city_name").join(city.select(F.col("city_id").alias("_new"), "city_name"), "city_name").select("city_id", "_new").distinct()
    found = elements.join(broadcast_if_small(ids), "city_id", "left")
    reason = F.coalesce("reject_reason", F.when(F.col("_new").isNull(), "unknown_city"))
    return found.withColumn("reject_reason", reason).withColumn("city_id", F.when(reason.isNull(), F.col("_new")).otherwise(F.col("city_id"))).drop("_new")


def _load_cities(wh: Warehouse, names: DataFrame) -> None:
    """Cities and their population. A name without a page gets what a page without facts would give."""
    landed = wh.feed("city_pages").join(broadcast_if_small(names.select("city_name")), "city_name", "left_semi")
    cells = materialize(names.select("city_name").join(cities.chosen_cells(landed), "city_name", "left"))
    facts = pages.geo_columns(cells).join(names, "city_name")
    wh.write("city", facts.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.CITY.fields)))
    wh.write("report_failed_pages", landed.where(F.col("status") != 200).select("city_name", "url", "status", "fetched_at").distinct())
    cities.load_population_into(wh, cells)


def _load_weather(wh: Warehouse, asked_for: DataFrame) -> None:
    read = materialize(replies.forecast_elements(wh.feed("forecast_replies"), failed=True))
    batch, rejects = loads.weather_batch(forecasts_by_name(read.where("outcome = 'ok'"), asked_for, wh.read("city")), None)
    loads.quarantine(wh, "forecast", loads.unusable_replies(read, "forecast_replies"), rejects)
    wh.write("weather", loads.merge_weather(wh.read("weather"), materialize(batch)))


def city_summary(wh: Warehouse) -> DataFrame:
    """One row per city: its facts, and how many airports, forecast slots and arrivals it has."""
    airports, one = wh.read("airports"), F.count(F.lit(1))
    landed = wh.read("flight").groupBy("arrival_icao").agg(one.alias("flights"))
    counts = [
        wh.read("weather").groupBy("city_id").agg(one.alias("weather_slots")),
        airports.join(landed, "arrival_icao", "left").groupBy("city_id").agg(one.alias("airports"), F.sum("flights").alias("flights")),
    ]
    out = wh.read("city").join(wh.read("population").drop("population_id"), "city_id", "left")
    for count in counts:
        out = out.join(count, "city_id", "left")
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("airports", "weather_slots", "flights")]
    return out.select("city_id", "city_name", "country", "latitude", "longitude", "population_size", "timestamp_population", *figures)


def set_up_database(spark: SparkSession, root: str, names: Sequence[str] | None = None, store: str | None = None) -> DataFrame:
    """Creates the five tables in ``store``, fills them from the landed replies, and sums up what each city got.

    ``names`` defaults to every name that has a page. Forecast replies carry ids of the city table under ``root``, which is used for
    nothing but their names. What can't be used is stored with its reason. A store that has tables already is refused; after a
    failed run, start again in a new one.
    """
    wh = Warehouse.open(spark, root, "set_up_database", store)
    if there := [t for t in CORE_TABLES if wh.latest(t)]:
        raise ValueError(f"{wh.store} already has the tables {', '.join(there)}")
    wh.write_together({t: empty_table(spark, t) for t in CORE_TABLES})
    _load_cities(wh, numbered_names(spark, names, wh.feed("city_pages")))
    loads.load_airports_into(wh)
    _load_weather(wh, read_stored(spark, root, "city"))
    loads.load_flights_into(wh)
    return city_summary(wh)
