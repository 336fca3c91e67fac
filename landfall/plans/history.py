"""Stored history made ready for prediction: arrivals in UTC, and features per city and forecast slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.times import epoch_micros
from landfall.operators import bandjoin, history, replies
from landfall.operators.sizing import broadcast_if_small
from landfall.plans.feeds import FLATTEN_ARRIVALS_SQL
from landfall.plans.loads import FLIGHT_COLUMNS, with_columns_of
from landfall.plans.stored_reports import LATEST_POPULATION_SQL, latest_population_of
from landfall.session import materialize
from landfall.sources.tables import Warehouse

#: Feature name and how many days before the slot its window lies.
WINDOWS = {"arrivals": 0, "arrivals_day_before": 1, "arrivals_week_before": 7}


def _flights_in_utc(wh: Warehouse) -> DataFrame:
    """Stored flights with the nearest known offset of their airport and the UTC time it gives."""
    flight = with_columns_of(wh.read("flight"), schemas.FLIGHT_LOADED)
    return history.with_known_offset(flight, replies.flatten_arrivals(wh.feed("arrival_replies")))


def backfill_arrival_utc(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gives stored flights the UTC arrival time they lack and writes the table; returns each flight's offset and UTC time.

    The offset is that of the airport's arrival reply nearest in local time, as offsets change through the year. A flight
    whose airport never reported one stays without; a UTC time that a load stored stays as it is.
    """
    wh = Warehouse.open(spark, root, "backfill_arrival_utc", store)
    found = materialize(_flights_in_utc(wh))
    filled = found.withColumn("arrival_time_utc", F.coalesce("arrival_time_utc", "found_utc"))
    hidden = [c for c in found.columns if c.startswith("_")]
    wh.write("flight", filled.select(*FLIGHT_COLUMNS, *hidden))
    return found.select("flight_id", "arrival_icao", "arrival_time", "utc_offset_minutes", F.col("found_utc").alias("arrival_time_utc"))


BACKFILL_ARRIVAL_UTC_SQL = f"""
WITH k AS (SELECT DISTINCT arrival_icao, arrival_time, utc_offset_minutes FROM ({FLATTEN_ARRIVALS_SQL})),
t AS (SELECT DISTINCT arrival_icao, arrival_time FROM flight),
n AS (SELECT t.arrival_icao, t.arrival_time, k.utc_offset_minutes, row_number() OVER (PARTITION BY t.arrival_icao, t.arrival_time
        ORDER BY abs(epoch_us(k.arrival_time) - epoch_us(t.arrival_time)), k.arrival_time, k.utc_offset_minutes) AS rn
      FROM t JOIN k USING (arrival_icao))
SELECT f.flight_id, f.arrival_icao, f.arrival_time, n.utc_offset_minutes,
       f.arrival_time - to_minutes(n.utc_offset_minutes) AS arrival_time_utc
FROM flight f LEFT JOIN n ON n.arrival_icao = f.arrival_icao AND n.arrival_time = f.arrival_time AND n.rn = 1
"""


def demand_features(spark: SparkSession, root: str, minutes: int = 90, store: str | None = None) -> DataFrame:
    """One row per stored forecast with its city's arrivals around the slot, a day and a week before, and its population.

    A flight counts for every city its airport serves, and once if it is stored more than once. Windows are ``minutes`` to either
    side, later end included, in UTC. A window that lies wholly outside the time for which flights are stored has no count.
    """
    wh = Warehouse.open(spark, root, "demand_features", store)
    flights = _flights_in_utc(wh).withColumn("at", epoch_micros(F.coalesce("arrival_time_utc", "found_utc")))
    flights = materialize(flights.select("arrival_icao", "at", "arrival_time", "flight_num", "departure_icao", "city_name").where("at is not null").distinct())
    served = wh.read("airports").where(F.col("city_id").isNotNull()).select("arrival_icao", "city_id").distinct()
    events = flights.join(broadcast_if_small(served), "arrival_icao").select("city_id", "at")

    weather = wh.read("weather").select("weather_id", "city_id", "forecast_time", *bandjoin.WEATHER_MEASURES)
    slot = epoch_micros(F.col("forecast_time"))
    slots = weather.select("city_id", slot.alias("slot")).distinct()
    shifts = {name: days * history.DAY for name, days in WINDOWS.items()}
    asked = slots.select("city_id", F.explode(F.array(*(F.col("slot") - shift for shift in shifts.values()))).alias("at"))
    counts = history.counts_around(events, asked, "city_id", minutes)
    first, last = flights.select(F.min("at")).scalar(), flights.select(F.max("at")).scalar()
    reach = minutes * history.MINUTE
    counts = counts.where((F.col("at") + reach >= first) & (F.col("at") - reach < last))
    # Each count serves up to three slots; together they are one row per slot again.
    uses = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), (F.col("at") + shift).alias("slot")) for name, shift in shifts.items())))
    used = counts.select("city_id", "n", uses.alias("use"))
    features = used.groupBy(F.col("city_id").alias("_city"), F.col("use.slot").alias("_slot")).agg(*(F.max(F.when(F.col("use.name") == name, F.col("n"))).alias(name) for name in shifts))
    people = broadcast_if_small(latest_population_of(wh.read("population")).select("city_id", "population_size"))
    found = weather.join(features, (F.col("city_id") == F.col("_city")) & (slot == F.col("_slot")), "left").join(people, "city_id", "left")
    return found.select("weather_id", "city_id", "forecast_time", *WINDOWS, *bandjoin.WEATHER_MEASURES, "population_size")


_COUNT_SQL = """
  CASE WHEN w.forecast_time - INTERVAL {d} DAY + INTERVAL 90 MINUTE >= (SELECT min(u) FROM f)
        AND w.forecast_time - INTERVAL {d} DAY - INTERVAL 90 MINUTE < (SELECT max(u) FROM f)
       THEN (SELECT count(*) FROM e WHERE e.city_id = w.city_id AND e.u > w.forecast_time - INTERVAL {d} DAY - INTERVAL 90 MINUTE
               AND e.u <= w.forecast_time - INTERVAL {d} DAY + INTERVAL 90 MINUTE) END"""
DEMAND_FEATURES_SQL = f"""
WITH f AS (SELECT DISTINCT f.* EXCLUDE (flight_id), b.arrival_time_utc AS u FROM flight f JOIN ({BACKFILL_ARRIVAL_UTC_SQL}) b USING (flight_id)
           WHERE b.arrival_time_utc IS NOT NULL),
e AS (SELECT a.city_id, f.u FROM f JOIN (SELECT DISTINCT arrival_icao, city_id FROM airports) a USING (arrival_icao))
SELECT w.weather_id, w.city_id, w.forecast_time, {_COUNT_SQL.format(d=0)} AS arrivals, {_COUNT_SQL.format(d=1)} AS arrivals_day_before,
  {_COUNT_SQL.format(d=7)} AS arrivals_week_before, w.outlook, w.temperature, w.feels_like, w.wind_speed, w.rain_prob, p.population_size
FROM weather w LEFT JOIN ({LATEST_POPULATION_SQL}) p ON p.city_id = w.city_id
"""
