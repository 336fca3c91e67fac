"""What weather each arriving flight lands in, and the demand signals built on it.

Every job reads the stored ``flight``, ``airports`` and ``weather`` tables of
``root`` and pairs flights with forecasts of the cities their airport
serves, with the binned band join of :mod:`landfall.operators.bandjoin`.
Times are compared as stored (local arrival wall clock against forecast
slot); :mod:`landfall.plans.feeds` has the UTC-corrected pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.sizing import broadcast_if_small
from landfall.operators import bandjoin
from landfall.sources.tables import read_stored

FLIGHT_KEY_COLS = ["flight_id", "flight_num", "arrival_time", "arrival_icao"]
PAIR_COLS = [*FLIGHT_KEY_COLS, "city_id", "forecast_time", *bandjoin.WEATHER_MEASURES]


def _tables(spark: SparkSession, root: str):
    return (
        read_stored(spark, root, "flight"),
        read_stored(spark, root, "airports"),
        read_stored(spark, root, "weather"),
    )


def flight_weather(spark: SparkSession, root: str, tolerance_minutes: int = 90) -> DataFrame:
    """Each stored flight with every forecast of its airport's cities whose slot lies within
    ``tolerance_minutes`` of the arrival time (ends included)."""
    flight, airports, weather = _tables(spark, root)
    pairs = bandjoin.flight_weather(flight.select(*FLIGHT_KEY_COLS), airports, weather, tolerance_minutes)
    return pairs.select(*PAIR_COLS)


FLIGHT_WEATHER_SQL = """
SELECT f.flight_id, f.flight_num, f.arrival_time, f.arrival_icao, w.city_id, w.forecast_time,
       w.outlook, w.temperature, w.feels_like, w.wind_speed, w.rain_prob
FROM flight f
JOIN (SELECT DISTINCT arrival_icao, city_id FROM airports) a ON a.arrival_icao = f.arrival_icao
JOIN weather w ON w.city_id = a.city_id
 AND f.arrival_time BETWEEN w.forecast_time - INTERVAL 90 MINUTE AND w.forecast_time + INTERVAL 90 MINUTE
"""


def flight_nearest_weather(spark: SparkSession, root: str, tolerance_minutes: int = 90) -> DataFrame:
    """One row per stored flight: the forecast closest to its arrival among its airport's cities
    within the tolerance, or NULLs. Ties go to the earlier slot, then the lower city id."""
    flight, airports, weather = _tables(spark, root)
    return bandjoin.nearest_weather(
        flight.select(*FLIGHT_KEY_COLS), airports, weather, FLIGHT_KEY_COLS, tolerance_minutes
    ).select(*FLIGHT_KEY_COLS, "city_id", "forecast_time", "gap_minutes", *bandjoin.WEATHER_MEASURES)


FLIGHT_NEAREST_WEATHER_SQL = f"""
WITH c AS ({FLIGHT_WEATHER_SQL}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_id
    ORDER BY abs(epoch_us(arrival_time) - epoch_us(forecast_time)), forecast_time, city_id) AS rn
  FROM c)
SELECT f.flight_id, f.flight_num, f.arrival_time, f.arrival_icao, r.city_id, r.forecast_time,
       CAST(trunc((epoch_us(r.arrival_time) - epoch_us(r.forecast_time)) / 60000000.0) AS BIGINT) AS gap_minutes,
       r.outlook, r.temperature, r.feels_like, r.wind_speed, r.rain_prob
FROM flight f LEFT JOIN r ON r.flight_id = f.flight_id AND r.rn = 1
"""


def unmatched_flights(spark: SparkSession, root: str, tolerance_minutes: int = 90) -> DataFrame:
    """Stored flights that get no forecast, with why: ``no_airport`` (code in no airports row),
    ``no_weather`` (none of its cities has any forecast) or ``no_slot`` (none within range)."""
    flight, airports, weather = _tables(spark, root)
    links = bandjoin.airport_cities(airports)
    cities_with_weather = weather.where(F.col("city_id").isNotNull()).select("city_id").distinct()
    # One row per airport code: whether any of its cities has forecasts (bounded by the airport count).
    airport_flags = (
        links.join(cities_with_weather.withColumn("_has_weather", F.lit(True)), "city_id", "left")
        .groupBy("arrival_icao")
        .agg(F.max(F.coalesce("_has_weather", F.lit(False))).alias("has_weather"))
    )
    cols = ["flight_id", "arrival_icao", "arrival_time"]
    slots = weather.select("city_id", "forecast_time").join(broadcast_if_small(links), "city_id")
    slots = slots.select("arrival_icao", "forecast_time").distinct()
    unmatched = bandjoin.without_partner(
        flight.select(*cols), slots, ["arrival_icao"], "arrival_time", "forecast_time", tolerance_minutes
    )
    flagged = unmatched.join(broadcast_if_small(airport_flags), "arrival_icao", "left")
    reason = (
        F.when(F.col("has_weather").isNull(), "no_airport")
        .when(~F.col("has_weather"), "no_weather")
        .otherwise("no_slot")
    )
    return flagged.select("flight_id", "arrival_icao", "arrival_time", reason.alias("reason"))


UNMATCHED_FLIGHTS_SQL = f"""
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
fw AS ({FLIGHT_WEATHER_SQL})
SELECT f.flight_id, f.arrival_icao, f.arrival_time,
  CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.arrival_icao = f.arrival_icao) THEN 'no_airport'
       WHEN NOT EXISTS (SELECT 1 FROM a JOIN weather w ON w.city_id = a.city_id
                        WHERE a.arrival_icao = f.arrival_icao) THEN 'no_weather'
       ELSE 'no_slot' END AS reason
FROM flight f
WHERE NOT EXISTS (SELECT 1 FROM fw WHERE fw.flight_id = f.flight_id)
"""


def slot_arrivals(
    flight: DataFrame, airports: DataFrame, weather: DataFrame, measures: list[str], tolerance_minutes: int = 90
) -> DataFrame:
    """Every forecast slot with ``measures`` and the number of flights paired with it.

    An inner band join (whose flight side AQE can split when one city and
    time bin is hot) feeds a count per slot, partially aggregated in each
    task (a slot stored twice counts each flight twice); the counts are then joined back to every forecast row, so
    slots without flights get 0.
    """
    fc = bandjoin.flights_by_city(flight.select("flight_id", "arrival_icao", "arrival_time"), airports)
    slots = weather.select("city_id", "forecast_time", *measures)
    pairs = bandjoin.band_join(
        fc, slots.select("city_id", "forecast_time"), ["city_id"], "arrival_time", "forecast_time",
        tolerance_minutes,
    )
    counts = pairs.groupBy("city_id", "forecast_time").agg(F.count(F.lit(1)).alias("_n"))
    return slots.join(counts, ["city_id", "forecast_time"], "left").select(
        "city_id", "forecast_time", F.coalesce("_n", F.lit(0)).alias("arrivals"), *measures
    )


def arrivals_per_forecast_slot(spark: SparkSession, root: str, tolerance_minutes: int = 90) -> DataFrame:
    """One row per forecast slot with the number of flights paired with it, as a demand signal."""
    flight, airports, weather = _tables(spark, root)
    return slot_arrivals(flight, airports, weather, ["outlook", "temperature", "rain_prob"], tolerance_minutes)


ARRIVALS_PER_FORECAST_SLOT_SQL = f"""
WITH fw AS ({FLIGHT_WEATHER_SQL}),
n AS (SELECT city_id, forecast_time, count(*) AS c FROM fw GROUP BY ALL)
SELECT w.city_id, w.forecast_time, coalesce(n.c, 0) AS arrivals, w.outlook, w.temperature, w.rain_prob
FROM weather w LEFT JOIN n ON n.city_id = w.city_id AND n.forecast_time = w.forecast_time
"""


def weather_at_arrival_daily(
    spark: SparkSession, root: str, rain_threshold: float = 0.5, tolerance_minutes: int = 90
) -> DataFrame:
    """Per city and arrival date: flights, flights with a forecast pick, their mean temperature
    and how many land in likely rain (pick's rain probability at or above ``rain_threshold``)."""
    flight, airports, weather = _tables(spark, root)
    f = flight.select("flight_id", "arrival_icao", "arrival_time").withColumn(
        "arrival_date", F.to_date("arrival_time")
    )
    picks = bandjoin.nearest_weather(
        f, airports, weather, ["flight_id", "city_id", "arrival_date"], tolerance_minutes, per_city=True
    )
    return picks.groupBy("city_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("forecast_time").alias("matched"),
        F.avg("temperature").alias("mean_temperature"),
        F.count(F.when(F.col("rain_prob") >= rain_threshold, 1)).alias("rainy"),
    )


WEATHER_AT_ARRIVAL_DAILY_SQL = """
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
fc AS (SELECT f.flight_id, f.arrival_time, a.city_id FROM flight f JOIN a USING (arrival_icao)),
c AS (
  SELECT fc.flight_id, fc.city_id, w.temperature, w.rain_prob,
         row_number() OVER (PARTITION BY fc.flight_id, fc.city_id
           ORDER BY abs(epoch_us(fc.arrival_time) - epoch_us(w.forecast_time)), w.forecast_time) AS rn
  FROM fc JOIN weather w ON w.city_id = fc.city_id
   AND fc.arrival_time BETWEEN w.forecast_time - INTERVAL 90 MINUTE AND w.forecast_time + INTERVAL 90 MINUTE),
p AS (SELECT * FROM c WHERE rn = 1)
SELECT fc.city_id, CAST(fc.arrival_time AS DATE) AS arrival_date, count(*) AS flights,
       count(p.flight_id) AS matched, avg(p.temperature) AS mean_temperature,
       count(CASE WHEN p.rain_prob >= 0.5 THEN 1 END) AS rainy
FROM fc LEFT JOIN p ON p.flight_id = fc.flight_id AND p.city_id = fc.city_id
GROUP BY ALL
"""
