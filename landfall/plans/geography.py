"""Geography of the stored cities: nearby catalog airports and metro clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.geo import EARTH_RADIUS_KM
from landfall.operators.components import connected_components
from landfall.operators.radius import within_radius
from landfall.sources.tables import read_stored


def nearest_airports(city: DataFrame, catalog: DataFrame, radius_km: float = 50.0, limit: int = 10) -> DataFrame:
    """Per city row, catalog airports within ``radius_km``, nearest first, at most ``limit``.

    A code listed more than once counts once, at its smallest distance; ties
    in distance go to the smaller code.
    """
    pairs = within_radius(
        city.select("city_id", "latitude", "longitude"),
        catalog.select("icao", "latitude", "longitude"),
        radius_km,
    )
    per_code = pairs.groupBy("city_id", "icao").agg(F.min("distance_km").alias("distance_km"))
    w = Window.partitionBy("city_id").orderBy("distance_km", "icao")
    ranked = per_code.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).select("city_id", "icao", "distance_km", "rank")


def airports_within_radius(spark: SparkSession, root: str, radius_km: float = 50.0, limit: int = 10) -> DataFrame:
    """For each stored city, the nearest catalog airports within ``radius_km`` (great circle), at most ``limit``."""
    return nearest_airports(
        read_stored(spark, root, "city"), read_stored(spark, root, "airport_catalog"), radius_km, limit
    )


AIRPORTS_WITHIN_RADIUS_SQL = f"""
WITH c AS (SELECT city_id, CAST(latitude AS DOUBLE) lat, CAST(longitude AS DOUBLE) lon FROM city
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
a AS (SELECT icao, latitude lat, longitude lon FROM airport_catalog WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT c.city_id, a.icao,
        2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin(radians(a.lat - c.lat) / 2), 2)
          + cos(radians(c.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - c.lon) / 2), 2)))) AS distance_km
      FROM c, a),
m AS (SELECT city_id, icao, min(distance_km) AS distance_km FROM d WHERE distance_km <= 50 GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY distance_km, icao) AS INTEGER) AS rank FROM m)
SELECT city_id, icao, distance_km, rank FROM r WHERE rank <= 10
"""


def metro_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups cities that share airports, transitively; a cluster is named by its smallest city id."""
    city = read_stored(spark, root, "city")
    links = read_stored(spark, root, "airports")
    comp = connected_components(city.select("city_id"), links, "city_id", "arrival_icao")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "city_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


METRO_CLUSTERS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT a.arrival_icao, a.city_id FROM airports a JOIN city c USING (city_id)),
e AS (SELECT DISTINCT x.city_id AS a, y.city_id AS b FROM l x JOIN l y USING (arrival_icao)),
r(a, b) AS (SELECT city_id, city_id FROM city UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS city_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM r GROUP BY a
"""
