"""Cities and population from landed encyclopedia pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import keys, pages
from landfall.operators.sizing import broadcast_if_small
from landfall.session import materialize
from landfall.sources.tables import Admit, Warehouse, read_stored

CITY_COLUMNS = [f.name for f in schemas.CITY.fields]
POPULATION_COLUMNS = [f.name for f in schemas.POPULATION.fields]


def extract_city_geo(spark: SparkSession, root: str) -> DataFrame:
    """Country and coordinates read out of every landed city page (defaults where missing)."""
    return pages.geo_columns(pages.page_cells(read_stored(spark, root, "city_pages"))).drop("latitude_text", "longitude_text")


def extract_city_population(spark: SparkSession, root: str) -> DataFrame:
    """Population, size in millions, census year and the reading method of every landed city page."""
    return pages.population_columns(pages.page_cells(read_stored(spark, root, "city_pages"))).select(
        "city_name", "fetched_at", "population", "population_size", "census_year", "method"
    )


def population_with_city_id(spark: SparkSession, root: str) -> DataFrame:
    """Extracted population figures with the stored city ids of their exact name (NULL if none)."""
    pop = extract_city_population(spark, root)
    ids = read_stored(spark, root, "city").select("city_name", "city_id")
    return pop.join(ids, "city_name", "left").select(
        "city_name", "fetched_at", "city_id", "population_size", "census_year"
    )


def chosen_pages(city_pages: DataFrame) -> DataFrame:
    """Per city name the page that counts: the latest status-200 page, else the latest page."""
    p = city_pages.select("city_name", "fetched_at", "status")
    best = p.groupBy("city_name").agg(
        F.max(F.struct((F.col("status") == 200).alias("ok"), F.col("fetched_at"))).alias("_b")
    )
    return best.select("city_name", F.col("_b.fetched_at").alias("fetched_at"))


def chosen_cells(city_pages: DataFrame) -> DataFrame:
    """Cell texts of the page that counts for each city name, read once for all loads. Pages are chosen
    by their small columns first, so that only those that count are parsed."""
    chosen = broadcast_if_small(chosen_pages(city_pages))
    return materialize(pages.page_cells(city_pages.join(chosen, ["city_name", "fetched_at"], "left_semi")))


def load_cities_into(wh: Warehouse, cells: DataFrame | None = None, admit: Admit | None = None) -> DataFrame:
    """Appends a city row, with a new id, for every page name not yet stored; returns the new table.
    Failed page fetches are reported. ``cells`` are those of :func:`chosen_cells`, if read already.
    ``admit`` chooses the rows that may be written."""
    cp = wh.feed("city_pages")
    city = wh.read("city").select(*CITY_COLUMNS)
    facts = pages.geo_columns(chosen_cells(cp) if cells is None else cells)
    new = facts.join(city.select("city_name"), "city_name", "left_anti")
    new = (admit("city", new) if admit else new).select(
        "city_name",
        "country",
        F.col("latitude").try_cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").try_cast("decimal(9,6)").alias("longitude"),
    )
    wh.write(
        "report_failed_pages",
        cp.where(F.col("status") != 200).select("city_name", "url", "status", "fetched_at").distinct(),
    )
    appended = keys.assign_ids(new, "city_id", keys.max_id(city, "city_id")).select(*CITY_COLUMNS)
    return wh.write("city", city.unionByName(appended))


def load_cities(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The city table after appending the new names of the landed pages under ``root``; their population is loaded too."""
    wh = Warehouse.open(spark, root, "load_cities", store)
    cells = chosen_cells(wh.feed("city_pages"))
    city = load_cities_into(wh, cells)
    load_population_into(wh, cells)
    return city


def load_population_into(wh: Warehouse, cells: DataFrame | None = None, admit: Admit | None = None) -> DataFrame:
    """Appends population rows for (city_id, year) pairs not yet stored, from each name's chosen page
    joined to every city row of that exact name; reports pages whose name matches no city."""
    city = wh.read("city")
    population = wh.read("population").select(*POPULATION_COLUMNS)
    facts = pages.population_columns(chosen_cells(wh.feed("city_pages")) if cells is None else cells)
    ids = city.select("city_name", "city_id").where(F.col("city_id").isNotNull())
    wh.write("report_unmatched_pages", facts.join(ids, "city_name", "left_anti").select("city_name", "fetched_at"))
    rows = facts.join(ids, "city_name").select(
        "city_id", "population_size", F.col("census_year").alias("timestamp_population")
    )
    stored_pairs = population.select("city_id", "timestamp_population").where(F.col("city_id").isNotNull())
    new = rows.join(stored_pairs, ["city_id", "timestamp_population"], "left_anti")
    new = admit("population", new) if admit else new
    appended = keys.assign_ids(new, "population_id", keys.max_id(population, "population_id")).select(*POPULATION_COLUMNS)
    return wh.write("population", population.unionByName(appended))


def load_population(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The population table after loading cities, then population, from the landed pages under ``root``."""
    wh = Warehouse.open(spark, root, "load_population", store)
    cells = chosen_cells(wh.feed("city_pages"))
    load_cities_into(wh, cells)
    return load_population_into(wh, cells)
