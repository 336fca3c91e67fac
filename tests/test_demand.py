"""The demand model, judged on held-out days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from comparing import data_dir
from landfall.plans import demand


def test_demand_model_holds_up_on_unseen_days(spark):
    forecast = demand.arrival_demand_model(spark, data_dir("sf0.1")).cache()
    err = demand.holdout_errors(forecast).first()
    assert err["slots"] > 0
    assert err["model_deviance"] <= err["baseline_deviance"] * 1.02
    assert err["model_deviance"] < err["constant_deviance"] / 2
    parts = {r["part"] for r in forecast.select("part").distinct().collect()}
    assert parts == {"train", "holdout", "forecast"}
    assert forecast.where(F.col("expected_arrivals") < 0).count() == 0
    assert forecast.where((F.col("part") == "forecast") & F.col("arrivals").isNotNull()).count() == 0


def test_demand_model_recovers_a_known_weather_effect(spark):
    # made up for the test: three airports where rain triples the arrivals of a slot
    slots, flights = [], []
    for city in (1, 2, 3):
        for day in range(30):
            for hour in (9, 12, 15):
                at = datetime(2026, 6, 1, hour) + timedelta(days=day)
                wet = (day * 7 + hour + city) % 5 < 2
                slots.append((len(slots), city, at, "rain" if wet else "clear", 20.0, 20.0, 3.0, 0.9 if wet else 0.1))
                flights += [(len(flights) + k, f"XX {k}", at, f"AAA{city}") for k in range(2 * city * (3 if wet else 1))]
    weather = spark.createDataFrame(
        slots,
        "weather_id long, city_id long, forecast_time timestamp_ntz, outlook string, temperature double, feels_like double, wind_speed double, rain_prob double",
    )
    flight = spark.createDataFrame(flights, "flight_id long, flight_num string, arrival_time timestamp_ntz, arrival_icao string")
    airports = spark.createDataFrame([(f"AAA{c}", c) for c in (1, 2, 3)], "arrival_icao string, city_id long")
    forecast = demand.demand_forecast(flight, airports, weather).cache()
    err = demand.holdout_errors(forecast).first()
    assert err["model_deviance"] < err["baseline_deviance"] / 5
    wet = F.col("rain_prob") > 0.5
    held = forecast.where("part = 'holdout'").join(weather, ["city_id", "forecast_time"])
    ratio = held.agg(F.avg(F.when(wet, F.col("expected_arrivals") / F.col("city_id"))) / F.avg(F.when(~wet, F.col("expected_arrivals") / F.col("city_id")))).first()[0]
    assert 2.5 < ratio < 3.5
