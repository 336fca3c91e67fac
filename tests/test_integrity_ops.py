"""Type coercion, foreign-key enforcement and per-rule violations on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import integrity


def test_conform_coerces_and_fills(spark):
    # rows made up for the test
    batch = spark.createDataFrame([("7", "Berlin", "52.5200001", "x"), ("y", "Hamburg", None, "9.99")],
                                  "city_id string, city_name string, latitude string, longitude string")
    out = integrity.conform(batch, schemas.CITY)
    assert out.schema == schemas.CITY
    rows = sorted(out.collect(), key=lambda r: r["city_name"])
    assert rows[0]["city_id"] == 7 and str(rows[0]["latitude"]) == "52.520000" and rows[0]["longitude"] is None
    assert rows[1]["city_id"] is None and rows[1]["country"] is None and str(rows[1]["longitude"]) == "9.990000"


def test_enforce_foreign_key_splits_rows(spark):
    # rows made up for the test
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "population_id long, city_id long")
    parent = spark.createDataFrame([(10,), (10,)], "city_id long")
    ok, bad = integrity.enforce_foreign_key(child, "city_id", parent, "city_id")
    assert sorted(r[0] for r in ok.collect()) == [1, 3]
    assert [r[0] for r in bad.collect()] == [2]


def test_violations_rules(spark):
    # rows invented for the test: a too-long name, a NULL id, an out-of-range latitude
    city = spark.createDataFrame(
        [(1, "x" * 101, "C", 91.0, 0.0), (None, "ok", "C", 0.0, -181.0)],
        "city_id long, city_name string, country string, latitude double, longitude double",
    ).withColumn("latitude", F.col("latitude").cast("decimal(9,6)")).withColumn(
        "longitude", F.col("longitude").cast("decimal(9,6)"))
    got = {(r["row_id"], r["column_name"], r["rule"]) for r in integrity.violations(city, "city").collect()}
    assert got == {("1", "city_name", "too_long"), ("1", "latitude", "out_of_range"),
                   (None, "city_id", "not_null"), (None, "longitude", "out_of_range")}
