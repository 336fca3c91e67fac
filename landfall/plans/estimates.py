"""Approximate summaries of the stored tables, built on Spark's mergeable sketches.

Each sketch is computed per partition and merged in the shuffle (partial
aggregation), so a group's size never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.tables import read_stored


def approx_distinct_flights(spark: SparkSession, root: str, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct flight numbers landing per airport and day (HyperLogLog sketches, which stay small for small groups)."""
    f = read_stored(spark, root, "flight")
    return f.groupBy("arrival_icao", F.to_date("arrival_time").alias("arrival_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("flight_num", log2_registers)).alias("estimate")
    )


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of forecast temperature per city (Greenwald-Khanna)."""
    w = read_stored(spark, root, "weather").where(F.col("temperature").isNotNull())
    q = w.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("city_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_origins(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Departure airports sending at least ``share`` of the flights with a known origin.

    The code space is bounded (one row per airport), so a partial hash
    aggregation gives exact counts for the price of a sketch: each task
    pre-aggregates its rows and the shuffle moves one row per code and task.
    """
    f = read_stored(spark, root, "flight").where(
        F.col("departure_icao").isNotNull() & (F.col("departure_icao") != "N/D")
    )
    total = f.select(F.count(F.lit(1))).scalar()
    counts = f.groupBy("departure_icao").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.where(F.col("estimate") >= total * share)
