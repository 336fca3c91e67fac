"""Surrogate ids: dense, distinct and above the base, whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from landfall.plans.loads import merge_flights


def test_every_row_without_a_key_is_inserted_when_joins_shuffle(spark):
    # made-up flights, mostly without a number, some of them stored before
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20000")
    try:
        row = [
            (F.col("id") % 50).cast("string").alias("arrival_icao"),
            F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("flight_num"),
            F.expr("TIMESTAMP_NTZ'2026-06-01 08:00:00' + make_interval(0, 0, 0, 0, 0, id % 700)").alias("arrival_time"),
            F.lit("2026-06-01").cast("timestamp_ntz").alias("_fetched_at"),
            F.col("id").cast("int").alias("_position"),
        ]
        stored = spark.range(0, 20_000).select(F.col("id").alias("flight_id"), *row)
        batch = spark.range(10_000, 60_000).select(*row, F.lit("N/D").alias("departure_icao"), F.lit("X").alias("city_name"))
        batch = batch.withColumn("arrival_time_utc", F.col("arrival_time")).checkpoint()
        merged = merge_flights(stored, batch, skip_seen=True)
        assert merged.count() == merged.select("flight_id").distinct().count() == 60_000
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
