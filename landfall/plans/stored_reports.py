"""Reports over the stored tables: forecasts, flights, population and the city/airport links.

Each job is a declarative DataFrame plan over ``<root>/<table>.parquet``.
Aggregations are hash aggregates with map-side partial aggregation; every
window runs over already-aggregated rows partitioned by a small-cardinality
group (a city, a day), never over a whole fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.times import minutes_between
from landfall.operators import bandjoin
from landfall.sources.tables import read_stored


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties broken by the caller's last order column)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# -- weather ---------------------------------------------------------------------------


def weather_daily_extremes(spark: SparkSession, root: str, rain_threshold: float = 0.5) -> DataFrame:
    """Per city and forecast day: slots and the extremes of temperature, wind and rain."""
    w = read_stored(spark, root, "weather")
    return w.groupBy("city_id", F.to_date("forecast_time").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max("rain_prob").alias("max_rain_prob"),
        F.count(F.when(F.col("rain_prob") >= rain_threshold, 1)).alias("rainy_slots"),
    )


WEATHER_DAILY_EXTREMES_SQL = """
SELECT city_id, CAST(forecast_time AS DATE) AS forecast_date, count(*) AS slots,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(wind_speed) AS max_wind_speed, max(rain_prob) AS max_rain_prob,
       count(CASE WHEN rain_prob >= 0.5 THEN 1 END) AS rainy_slots
FROM weather GROUP BY ALL
"""


def weather_slot_gaps(spark: SparkSession, root: str, step_hours: int = 3) -> DataFrame:
    """Missing slots of each city's forecast grid between its first and last stored forecast."""
    w = read_stored(spark, root, "weather").where(F.col("city_id").isNotNull() & F.col("forecast_time").isNotNull())
    span = w.groupBy("city_id").agg(F.min("forecast_time").alias("lo"), F.max("forecast_time").alias("hi"))
    grid = span.select(
        "city_id",
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step_hours} HOURS"))).alias("missing_time"),
    )
    present = w.select("city_id", F.col("forecast_time").alias("missing_time"))
    return grid.join(present, ["city_id", "missing_time"], "left_anti")


WEATHER_SLOT_GAPS_SQL = """
WITH s AS (SELECT city_id, min(forecast_time) lo, max(forecast_time) hi FROM weather GROUP BY city_id),
g AS (SELECT city_id, unnest(generate_series(lo, hi, INTERVAL 3 HOUR)) AS missing_time FROM s)
SELECT city_id, missing_time FROM g
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.city_id = g.city_id AND w.forecast_time = g.missing_time)
"""


# -- flights ---------------------------------------------------------------------------


def flight_reschedules(spark: SparkSession, root: str) -> DataFrame:
    """Numbered flights stored at two or more arrival times on one day at one airport."""
    f = read_stored(spark, root, "flight").where(F.col("flight_num").isNotNull())
    g = f.groupBy("flight_num", "arrival_icao", F.to_date("arrival_time").alias("arrival_date")).agg(
        F.array_sort(F.collect_set("arrival_time")).alias("times")
    )
    g = g.where(F.size("times") >= 2)
    return g.select(
        "flight_num",
        "arrival_icao",
        "arrival_date",
        "times",
        F.element_at("times", 1).alias("first_time"),
        F.element_at("times", -1).alias("last_time"),
        minutes_between(F.element_at("times", 1), F.element_at("times", -1)).alias("shift_minutes"),
    )


FLIGHT_RESCHEDULES_SQL = """
SELECT flight_num, arrival_icao, CAST(arrival_time AS DATE) AS arrival_date,
       list_sort(list(DISTINCT arrival_time)) AS times, min(arrival_time) AS first_time,
       max(arrival_time) AS last_time,
       CAST((epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) // 60000000 AS BIGINT) AS shift_minutes
FROM flight WHERE flight_num IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT arrival_time) >= 2
"""


def _known_origin(df: DataFrame) -> DataFrame:
    return df.where(F.col("departure_icao").isNotNull() & (F.col("departure_icao") != "N/D"))


def top_origins_per_city(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` departure airports sending most flights to each city (through its airports)."""
    f = _known_origin(read_stored(spark, root, "flight").select("arrival_icao", "departure_icao"))
    counts = bandjoin.flights_by_city(f, read_stored(spark, root, "airports")).groupBy(
        "city_id", "departure_icao"
    ).agg(F.count(F.lit(1)).alias("flights"))
    return top_k_per_group(counts, ["city_id"], [F.desc("flights"), F.asc("departure_icao")], k).select(
        "city_id", "departure_icao", "flights", "rank"
    )


TOP_ORIGINS_PER_CITY_SQL = """
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
c AS (SELECT a.city_id, f.departure_icao, count(*) AS flights
      FROM flight f JOIN a USING (arrival_icao)
      WHERE f.departure_icao IS NOT NULL AND f.departure_icao <> 'N/D' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY flights DESC, departure_icao) AS INTEGER) AS rank FROM c)
SELECT city_id, departure_icao, flights, rank FROM r WHERE rank <= 10
"""


def busiest_airports_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` airports with most stored arrivals on each day."""
    f = read_stored(spark, root, "flight")
    counts = f.groupBy(F.to_date("arrival_time").alias("arrival_date"), "arrival_icao").agg(
        F.count(F.lit(1)).alias("flights")
    )
    return top_k_per_group(counts, ["arrival_date"], [F.desc("flights"), F.asc("arrival_icao")], k)


BUSIEST_AIRPORTS_DAILY_SQL = """
WITH c AS (SELECT CAST(arrival_time AS DATE) AS arrival_date, arrival_icao, count(*) AS flights FROM flight GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY arrival_date ORDER BY flights DESC, arrival_icao) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored arrivals per (origin, destination, day), with the distinct flight numbers flown."""
    f = read_stored(spark, root, "flight")
    return f.groupBy("departure_icao", "arrival_icao", F.to_date("arrival_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("flight_num").alias("distinct_numbers")
    )


ROUTE_COUNTS_SQL = """
SELECT departure_icao, arrival_icao, CAST(arrival_time AS DATE) AS arrival_date, count(*) AS flights,
       count(DISTINCT flight_num) AS distinct_numbers
FROM flight GROUP BY ALL
"""


def repeated_null_flights(spark: SparkSession, root: str) -> DataFrame:
    """Number-less flights that repeated loads stored more than once (NULL equals NULL)."""
    f = read_stored(spark, root, "flight").where(F.col("flight_num").isNull())
    g = f.groupBy("departure_icao", "arrival_time", "arrival_icao", "city_name").agg(
        F.array_sort(F.collect_list("flight_id")).alias("flight_ids"),
        F.count(F.lit(1)).alias("copies"),
        F.min("flight_id").alias("keep_id"),
    )
    return g.where(F.col("copies") >= 2)


REPEATED_NULL_FLIGHTS_SQL = """
SELECT departure_icao, arrival_time, arrival_icao, city_name, list_sort(list(flight_id)) AS flight_ids,
       count(*) AS copies, min(flight_id) AS keep_id
FROM flight WHERE flight_num IS NULL GROUP BY ALL HAVING count(*) >= 2
"""


def arrival_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flights per city and local hour, and their mean per day over the days the table covers."""
    f = read_stored(spark, root, "flight")
    days = f.select(F.countDistinct(F.to_date("arrival_time"))).scalar()
    per_city = bandjoin.flights_by_city(f.select("arrival_icao", "arrival_time"), read_stored(spark, root, "airports"))
    counts = per_city.groupBy("city_id", F.hour("arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    return counts.select("city_id", "hour", "flights", (F.col("flights") / days).cast("double").alias("mean_per_day"))


ARRIVAL_HOUR_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
d AS (SELECT count(DISTINCT CAST(arrival_time AS DATE)) AS days FROM flight)
SELECT a.city_id, CAST(hour(f.arrival_time) AS INTEGER) AS hour, count(*) AS flights,
       count(*) / any_value(d.days) AS mean_per_day
FROM flight f JOIN a USING (arrival_icao), d GROUP BY a.city_id, hour(f.arrival_time)
"""


# -- population ------------------------------------------------------------------------


def latest_population_of(population: DataFrame) -> DataFrame:
    """Per city the row with the greatest year, then the greatest population id."""
    p = population.where(F.col("city_id").isNotNull() & F.col("timestamp_population").isNotNull())
    best = p.groupBy("city_id").agg(
        F.max(F.struct("timestamp_population", "population_id", "population_size")).alias("_b")
    )
    return best.select(
        "city_id",
        F.col("_b.population_id").alias("population_id"),
        F.col("_b.population_size").alias("population_size"),
        F.col("_b.timestamp_population").alias("timestamp_population"),
    )


def latest_population(spark: SparkSession, root: str) -> DataFrame:
    """The most recent stored population figure of each city."""
    return latest_population_of(read_stored(spark, root, "population"))


LATEST_POPULATION_SQL = """
SELECT city_id, population_id, population_size, timestamp_population FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY timestamp_population DESC, population_id DESC) rn
  FROM population WHERE city_id IS NOT NULL AND timestamp_population IS NOT NULL) WHERE rn = 1
"""


def population_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in each city's population between consecutive counted census years."""
    p = read_stored(spark, root, "population").where(
        F.col("city_id").isNotNull()
        & F.col("timestamp_population").isNotNull()
        & ~F.coalesce(F.col("population_size") == 0, F.lit(False))
    )
    per_year = p.groupBy("city_id", F.col("timestamp_population").alias("year")).agg(
        F.max(F.struct("population_id", "population_size")).alias("_b")
    ).select("city_id", "year", F.col("_b.population_size").alias("population_size"))
    w = Window.partitionBy("city_id").orderBy("year")
    with_prev = per_year.select(
        "city_id",
        "year",
        F.lag("year").over(w).alias("prev_year"),
        "population_size",
        F.lag("population_size").over(w).alias("_prev_size"),
    ).where(F.col("prev_year").isNotNull())
    change = (F.col("population_size") - F.col("_prev_size")).cast("decimal(11,2)")
    return with_prev.select(
        "city_id",
        "year",
        "prev_year",
        "population_size",
        change.alias("change"),
        (change.cast("double") / F.col("_prev_size").cast("double") * 100).alias("change_pct"),
    )


POPULATION_CHANGE_SQL = """
WITH p AS (SELECT * FROM population WHERE city_id IS NOT NULL AND timestamp_population IS NOT NULL
            AND (population_size IS NULL OR population_size <> 0)),
y AS (SELECT city_id, timestamp_population AS year, population_size FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id, timestamp_population ORDER BY population_id DESC) rn FROM p)
      WHERE rn = 1),
l AS (SELECT city_id, year, lag(year) OVER (PARTITION BY city_id ORDER BY year) AS prev_year, population_size,
             lag(population_size) OVER (PARTITION BY city_id ORDER BY year) AS prev_size FROM y)
SELECT city_id, year, prev_year, population_size, CAST(population_size - prev_size AS DECIMAL(11,2)) AS change,
       CAST(population_size - prev_size AS DOUBLE) / CAST(prev_size AS DOUBLE) * 100 AS change_pct
FROM l WHERE prev_year IS NOT NULL
"""


def arrivals_per_million(spark: SparkSession, root: str) -> DataFrame:
    """Stored arrivals per city against its latest population, to compare cities of different size."""
    f = read_stored(spark, root, "flight").select("arrival_icao")
    flights = bandjoin.flights_by_city(f, read_stored(spark, root, "airports")).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("flights")
    )
    pop = latest_population_of(read_stored(spark, root, "population")).select("city_id", "population_size")
    j = flights.join(pop, "city_id", "left")
    per = F.when(F.col("population_size") != 0, F.col("flights") / F.col("population_size").cast("double"))
    return j.select("city_id", "flights", "population_size", per.alias("per_million"))


ARRIVALS_PER_MILLION_SQL = f"""
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
c AS (SELECT a.city_id, count(*) AS flights FROM flight f JOIN a USING (arrival_icao) GROUP BY ALL),
p AS ({LATEST_POPULATION_SQL})
SELECT c.city_id, c.flights, p.population_size,
       CASE WHEN p.population_size <> 0 THEN c.flights / CAST(p.population_size AS DOUBLE) END AS per_million
FROM c LEFT JOIN p USING (city_id)
"""


# -- cities and airports ---------------------------------------------------------------


def preview_cities(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` stored cities with the smallest ids, as stored."""
    return read_stored(spark, root, "city").orderBy("city_id").limit(n)


PREVIEW_CITIES_SQL = "SELECT * FROM city ORDER BY city_id LIMIT 5"


def duplicate_cities(spark: SparkSession, root: str) -> DataFrame:
    """City names stored under more than one id, and whether the copies describe the same place."""
    c = read_stored(spark, root, "city")
    place = F.struct("country", "latitude", "longitude")
    g = c.groupBy("city_name").agg(
        F.array_sort(F.collect_list("city_id")).alias("ids"),
        F.count(F.lit(1)).alias("copies"),
        F.min(place).alias("_lo"),
        F.max(place).alias("_hi"),
    )
    return g.where(F.col("copies") >= 2).select(
        "city_name", "ids", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_place")
    )


DUPLICATE_CITIES_SQL = """
SELECT city_name, list_sort(list(city_id)) AS ids, count(*) AS copies,
       count(DISTINCT (coalesce(country, '<null>'), coalesce(CAST(latitude AS VARCHAR), '<null>'),
                       coalesce(CAST(longitude AS VARCHAR), '<null>'))) = 1 AS same_place
FROM city GROUP BY city_name HAVING count(*) >= 2
"""


def multi_city_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes linked to two or more cities, with the city the loads keep (the highest id)."""
    links = read_stored(spark, root, "airports").where(F.col("city_id").isNotNull()).select(
        "arrival_icao", "city_id"
    ).dropDuplicates()
    names = read_stored(spark, root, "city").select("city_id", "city_name")
    g = links.join(names, "city_id", "left").groupBy("arrival_icao").agg(
        F.array_sort(F.collect_list(F.struct("city_id", "city_name"))).alias("_c")
    )
    return g.where(F.size("_c") >= 2).select(
        "arrival_icao",
        F.transform("_c", lambda x: x["city_id"]).alias("city_ids"),
        F.transform("_c", lambda x: x["city_name"]).alias("city_names"),
        F.element_at("_c", -1)["city_id"].alias("kept_city_id"),
    )


MULTI_CITY_AIRPORTS_SQL = """
WITH l AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL)
SELECT l.arrival_icao, list(l.city_id ORDER BY l.city_id) AS city_ids,
       list(c.city_name ORDER BY l.city_id) AS city_names, max(l.city_id) AS kept_city_id
FROM l LEFT JOIN city c USING (city_id) GROUP BY l.arrival_icao HAVING count(*) >= 2
"""


def cities_without_airports(spark: SparkSession, root: str) -> DataFrame:
    """Stored cities no airports row serves, and whether they could be searched (have coordinates)."""
    c = read_stored(spark, root, "city")
    a = read_stored(spark, root, "airports").select("city_id")
    return c.join(a, "city_id", "left_anti").select(
        "city_id",
        "city_name",
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"),
    )


CITIES_WITHOUT_AIRPORTS_SQL = """
SELECT city_id, city_name, latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates
FROM city c WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.city_id = c.city_id)
"""


def city_arrival_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, each city's share of all stored arrivals (through its airports), to split the
    fleet between cities. A flight at an airport serving two cities counts for both; the day
    total counts every flight row once."""
    f = read_stored(spark, root, "flight").select("arrival_icao", F.to_date("arrival_time").alias("arrival_date"))
    totals = f.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("day_flights"))
    per_city = bandjoin.flights_by_city(f, read_stored(spark, root, "airports")).groupBy(
        "city_id", "arrival_date"
    ).agg(F.count(F.lit(1)).alias("flights"))
    return per_city.join(totals, "arrival_date").select(
        "city_id", "arrival_date", "flights", "day_flights", (F.col("flights") / F.col("day_flights")).alias("share")
    )


CITY_ARRIVAL_SHARE_DAILY_SQL = """
WITH a AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL),
t AS (SELECT CAST(arrival_time AS DATE) AS arrival_date, count(*) AS day_flights FROM flight GROUP BY ALL),
c AS (SELECT a.city_id, CAST(f.arrival_time AS DATE) AS arrival_date, count(*) AS flights
      FROM flight f JOIN a USING (arrival_icao) GROUP BY ALL)
SELECT c.city_id, c.arrival_date, c.flights, t.day_flights, c.flights / t.day_flights AS share
FROM c JOIN t USING (arrival_date)
"""
