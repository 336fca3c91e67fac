"""A demand model: expected arrivals per city forecast slot, from the weather.

Arrivals per slot are counts, so the model is a Poisson GLM with a log
link (Spark MLlib). Each city's usual traffic by hour of day enters as a
log offset (a per-city, per-hour mean learnt on the training days), and the
weather (temperature, feels-like, wind, rain probability, outlook) and the
day of week act as multiplicative effects shared by all cities. The feature
vector therefore has a fixed, small width however many cities there are,
and training is a distributed IRLS over the slots.

Slots inside the span of stored flights are observed; the last
``holdout_days`` of that span are kept out of training and used to report
accuracy; slots after it are the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.arrivals_weather import slot_arrivals
from landfall.session import materialize
from landfall.sources.tables import read_stored

MEASURES = ["temperature", "feels_like", "wind_speed", "rain_prob"]


def demand_slots(flight: DataFrame, airports: DataFrame, weather: DataFrame) -> tuple[DataFrame, date | None]:
    """Forecast slots with their arrivals, calendar features and whether arrivals were observed,
    and the last day with stored flights."""
    slots = slot_arrivals(flight, airports, weather, ["outlook", *MEASURES])
    first_day, last_day = flight.select(F.min(F.to_date("arrival_time")), F.max(F.to_date("arrival_time"))).first()
    day = F.to_date("forecast_time")
    observed = day.between(F.lit(first_day), F.lit(last_day)) if first_day is not None else F.lit(False)
    return slots.select(
        "city_id",
        "forecast_time",
        "arrivals",
        F.coalesce("outlook", F.lit("unknown")).alias("outlook"),
        *MEASURES,
        F.hour("forecast_time").alias("hour"),
        F.dayofweek("forecast_time").cast("string").alias("weekday"),
        observed.alias("observed"),
        day.alias("day"),
    ), last_day


def _baseline(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    by_city_hour = train.groupBy("city_id", "hour").agg(F.avg("arrivals").alias("_b_ch"))
    by_city = train.groupBy("city_id").agg(F.avg("arrivals").alias("_b_c"))
    overall = train.agg(F.avg("arrivals").alias("_b_all"))
    return by_city_hour, by_city, overall


def with_baseline(df: DataFrame, train: DataFrame, floor: float = 0.05) -> DataFrame:
    """Adds ``baseline`` (the city's mean arrivals at that hour, else its mean, else the overall mean)
    and its log as ``log_baseline``."""
    by_city_hour, by_city, overall = _baseline(train)
    mean_all = overall.first()["_b_all"] or 0.0
    b = (
        df.join(by_city_hour, ["city_id", "hour"], "left")
        .join(by_city, "city_id", "left")
        .withColumn("baseline", F.greatest(F.coalesce("_b_ch", "_b_c", F.lit(mean_all)), F.lit(floor)))
        .drop("_b_ch", "_b_c")
    )
    return b.withColumn("log_baseline", F.log("baseline"))


def fit_demand_model(train: DataFrame, reg_param: float = 0.01):
    """The fitted pipeline: impute measures, encode outlook and weekday, Poisson GLM with offset."""
    imputed = [f"{m}_f" for m in MEASURES]
    stages = [
        Imputer(inputCols=MEASURES, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=["outlook", "weekday"], outputCols=["outlook_i", "weekday_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["outlook_i", "weekday_i"], outputCols=["outlook_v", "weekday_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "outlook_v", "weekday_v"], outputCol="features"),
        GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="arrivals", offsetCol="log_baseline",
            regParam=reg_param, maxIter=50, predictionCol="expected_arrivals",
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def demand_forecast(flight: DataFrame, airports: DataFrame, weather: DataFrame, holdout_days: int = 5) -> DataFrame:
    """Expected arrivals for every forecast slot, with the observed count where there is one and the
    part each slot played: ``train``, ``holdout`` or ``forecast``."""
    slots, last_day = demand_slots(flight, airports, weather)
    slots = materialize(slots)
    cutoff = last_day - timedelta(days=holdout_days) if last_day is not None else None
    part = (
        F.when(~F.col("observed"), "forecast")
        .when(F.col("day") > F.lit(cutoff), "holdout")
        .otherwise("train")
    )
    slots = slots.withColumn("part", part)
    train = slots.where(F.col("part") == "train")
    scored_input = with_baseline(slots, train)
    model = fit_demand_model(scored_input.where(F.col("part") == "train"))
    scored = model.transform(scored_input)
    return scored.select(
        "city_id",
        "forecast_time",
        "part",
        F.when(F.col("observed"), F.col("arrivals")).alias("arrivals"),
        "baseline",
        "expected_arrivals",
    )


def arrival_demand_model(spark: SparkSession, root: str, holdout_days: int = 5) -> DataFrame:
    """Expected arrivals per city forecast slot learnt from the stored flights and forecasts."""
    return demand_forecast(
        read_stored(spark, root, "flight"), read_stored(spark, root, "airports"), read_stored(spark, root, "weather"),
        holdout_days,
    )


def _poisson_deviance(pred, actual):
    y, mu = actual.cast("double"), F.greatest(pred, F.lit(1e-9))
    return 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))


def holdout_errors(forecast: DataFrame) -> DataFrame:
    """Held-out accuracy of the model, of the city/hour baseline alone and of one constant mean:
    mean Poisson deviance and root mean squared error."""
    train_mean = F.lit(forecast.where(F.col("part") == "train").agg(F.avg("arrivals")).first()[0] or 0.0)
    h = forecast.where(F.col("part") == "holdout")
    cols = []
    for name, pred in [("model", F.col("expected_arrivals")), ("baseline", F.col("baseline")), ("constant", train_mean)]:
        cols.append(F.avg(_poisson_deviance(pred, F.col("arrivals"))).alias(f"{name}_deviance"))
        cols.append(F.sqrt(F.avg(F.pow(pred - F.col("arrivals"), 2))).alias(f"{name}_rmse"))
    return h.agg(*cols, F.count(F.lit(1)).alias("slots"))
