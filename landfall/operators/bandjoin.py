"""Band joins of arrivals and forecasts.

Spark plans ``a.key = b.key AND a.t BETWEEN b.s - tol AND b.s + tol`` as an
equi-join on ``key`` with the range as a residual filter, so every flight of
a city meets every forecast of that city. Instead both sides get a time bin
of width ``w = 2 * tol``: each flight sits in the one bin ``floor(t / w)``,
and each forecast is copied into the bins its window ``[s - tol, s + tol]``
touches, from ``floor((s - tol) / w)`` to ``floor((s + tol) / w)`` (at most
two). The join is then an equi-join on ``(key, bin)``, a high-cardinality
key that spreads a busy city over all its time bins, followed by the exact
``BETWEEN``. A flight has one bin and a forecast at most one copy per bin,
so no pair is produced twice. Copying the forecast side, the smaller one,
keeps the shuffled volume at flights + 2 x forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import add_minutes, epoch_micros, minutes_between
from landfall.operators.sizing import broadcast_if_small

WEATHER_MEASURES = ["outlook", "temperature", "feels_like", "wind_speed", "rain_prob"]
BIN = "_band_bin"

def airport_cities(airports: DataFrame) -> DataFrame:
    """The distinct (arrival_icao, city_id) links; NULL on either side never matches."""
    return (
        airports.where(F.col("arrival_icao").isNotNull() & F.col("city_id").isNotNull())
        .select("arrival_icao", "city_id")
        .dropDuplicates()
    )


def flights_by_city(flight: DataFrame, airports: DataFrame, how: str = "inner") -> DataFrame:
    """Each flight row once per city its airport serves (``how='left'`` keeps flights without one)."""
    return flight.join(broadcast_if_small(airport_cities(airports)), "arrival_icao", how)


def with_probe_bins(df: DataFrame, time_col: str, tolerance_minutes: int) -> DataFrame:
    """One row per bin the window ``[t - tol, t + tol]`` touches (a NULL time keeps one row, NULL bin)."""
    tol = tolerance_minutes * 60_000_000
    width = 2 * tol
    t = epoch_micros(F.col(time_col))
    lo = F.floor((t - F.lit(tol)) / F.lit(width)).cast("long")
    hi = F.floor((t + F.lit(tol)) / F.lit(width)).cast("long")
    return df.withColumn(BIN, F.explode_outer(F.sequence(lo, hi)))


def with_home_bin(df: DataFrame, time_col: str, tolerance_minutes: int) -> DataFrame:
    width = 2 * tolerance_minutes * 60_000_000
    return df.withColumn(BIN, F.floor(epoch_micros(F.col(time_col)) / F.lit(width)).cast("long"))


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    tolerance_minutes: int,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``keys`` and ``right_time - tol <= left_time <= right_time + tol``.

    ``left`` rows keep one time bin; ``right`` rows are copied into the bins
    their window touches, so ``right`` should be the smaller side. Returns
    ``left``'s columns followed by ``right``'s non-key columns. With
    ``how='right'`` a right row without a partner appears with NULLs once per
    copy; callers aggregate per right row.
    """
    lb = with_home_bin(left.where(F.col(left_time).isNotNull()) if how in ("inner", "right") else left,
                       left_time, tolerance_minutes).alias("_l")
    rb = with_probe_bins(right.where(F.col(right_time).isNotNull()), right_time, tolerance_minutes).alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    cond.append(F.col(f"_l.{BIN}") == F.col(f"_r.{BIN}"))
    cond.append(
        F.col(f"_l.{left_time}").between(
            add_minutes(F.col(f"_r.{right_time}"), -tolerance_minutes),
            add_minutes(F.col(f"_r.{right_time}"), tolerance_minutes),
        )
    )
    # Key columns come from the preserved side so that outer rows keep their key.
    key_side = "_r" if how in ("right", "right_outer", "rightouter") else "_l"
    cols = [F.col(f"{key_side}.{c}" if c in keys else f"_l.{c}") for c in left.columns]
    cols += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    return lb.join(rb, on, how).select(*cols)


def without_partner(
    left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, tolerance_minutes: int
) -> DataFrame:
    """Rows of ``left`` that :func:`band_join` would pair with no row of ``right``."""
    lb = with_home_bin(left, left_time, tolerance_minutes).alias("_l")
    rb = with_probe_bins(right.where(F.col(right_time).isNotNull()), right_time, tolerance_minutes).alias("_r")
    on = F.col(f"_l.{left_time}").between(
        add_minutes(F.col(f"_r.{right_time}"), -tolerance_minutes), add_minutes(F.col(f"_r.{right_time}"), tolerance_minutes)
    )
    for k in [*keys, BIN]:
        on = on & (F.col(f"_l.{k}") == F.col(f"_r.{k}"))
    return lb.join(rb, on, "left_anti").select(*left.columns)


def flight_weather(
    flight: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    tolerance_minutes: int = 90,
    time_col: str = "arrival_time",
) -> DataFrame:
    """Every flight paired with each forecast of its airport's cities within ``tolerance`` of ``time_col``.

    Ends are included, so a flight exactly between two slots gets both.
    """
    fc = flights_by_city(flight.where(F.col("arrival_icao").isNotNull()), airports)
    w = weather.where(F.col("city_id").isNotNull()).select("city_id", "forecast_time", *WEATHER_MEASURES)
    return band_join(fc, w, ["city_id"], time_col, "forecast_time", tolerance_minutes)


def nearest_weather(
    flight: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    group_cols: list[str],
    tolerance_minutes: int = 90,
    time_col: str = "arrival_time",
    per_city: bool = False,
) -> DataFrame:
    """The closest forecast per group of ``group_cols`` (a flight, or a flight and city).

    Ties go to the earlier forecast, then the lower city id. Groups with no
    forecast in range keep one row with NULL forecast columns. Implemented as
    a left band join followed by an aggregation taking the minimum of a
    (no-match, |gap|, forecast_time, city_id, ...) struct, partially
    aggregated before its shuffle; no window over the flights.
    """
    how = "inner" if per_city else "left"
    fc = flights_by_city(flight, airports, how)
    w = weather.where(F.col("city_id").isNotNull()).select(
        F.col("city_id").alias("_w_city"), "forecast_time", *WEATHER_MEASURES
    )
    fc = fc.withColumn("_w_city", F.col("city_id"))
    joined = band_join(fc, w, ["_w_city"], time_col, "forecast_time", tolerance_minutes, how="left")
    gap = minutes_between(F.col("forecast_time"), F.col(time_col))
    exact_gap = epoch_micros(F.col(time_col)) - epoch_micros(F.col("forecast_time"))
    pick = F.struct(
        F.col("forecast_time").isNull().alias("none"),
        F.abs(exact_gap).alias("abs_gap"),
        F.col("forecast_time").alias("forecast_time"),
        F.when(F.col("forecast_time").isNotNull(), F.col("city_id")).alias("city_id"),
        gap.alias("gap_minutes"),
        *[F.col(m).alias(m) for m in WEATHER_MEASURES],
    )
    best = joined.groupBy(*group_cols).agg(F.min(pick).alias("_pick"))
    picked = ["city_id", "forecast_time", "gap_minutes", *WEATHER_MEASURES]
    return best.select(
        *group_cols,
        *[F.col(f"_pick.{c}").alias(c) for c in picked if c not in group_cols],
    )
