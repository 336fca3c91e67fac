"""Declared schemas of the stored tables, the landed feeds and the reply payloads.

Nothing is inferred: every read names its schema, so a malformed file or
reply fails or nulls predictably instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CITY = _struct(
    ("city_id", ID),
    ("city_name", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DecimalType(9, 6)),
    ("longitude", T.DecimalType(9, 6)),
)

POPULATION = _struct(
    ("population_id", ID),
    ("city_id", ID),
    ("population_size", T.DecimalType(10, 2)),
    ("timestamp_population", T.IntegerType()),
)

AIRPORTS = _struct(("arrival_icao", T.StringType()), ("city_id", ID))

WEATHER = _struct(
    ("weather_id", ID),
    ("city_id", ID),
    ("forecast_time", TS),
    ("outlook", T.StringType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("wind_speed", T.DoubleType()),
    ("rain_prob", T.DoubleType()),
)

FLIGHT = _struct(
    ("flight_id", ID),
    ("flight_num", T.StringType()),
    ("departure_icao", T.StringType()),
    ("arrival_time", TS),
    ("arrival_icao", T.StringType()),
    ("city_name", T.StringType()),
)

# The flight table as loads write it: the stored columns plus the arrival in UTC.
FLIGHT_LOADED = _struct(*[(f.name, f.dataType) for f in FLIGHT.fields], ("arrival_time_utc", TS))

AIRPORT_CATALOG = _struct(
    ("icao", T.StringType()),
    ("name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)

PARAMS = T.ArrayType(_struct(("key", T.StringType()), ("value", T.StringType())))


def _reply(key: str, key_type: T.DataType, with_params: bool = True) -> T.StructType:
    fields = [(key, key_type), ("url", T.StringType())]
    if with_params:
        fields.append(("params", PARAMS))
    fields += [("status", T.IntegerType()), ("body", T.StringType()), ("fetched_at", TS)]
    return _struct(*fields)


FORECAST_REPLIES = _reply("city_id", ID)
AIRPORT_REPLIES = _reply("city_name", T.StringType())
ARRIVAL_REPLIES = _reply("arrival_icao", T.StringType())
CITY_PAGES = _reply("city_name", T.StringType(), with_params=False)

STORED = {
    "city": CITY,
    "population": POPULATION,
    "airports": AIRPORTS,
    "weather": WEATHER,
    "flight": FLIGHT,
    "airport_catalog": AIRPORT_CATALOG,
}

FEEDS = {
    "forecast_replies": FORECAST_REPLIES,
    "airport_replies": AIRPORT_REPLIES,
    "arrival_replies": ARRIVAL_REPLIES,
    "city_pages": CITY_PAGES,
}

# Feed name -> (short feed label, request key column).
FEED_KEYS = {
    "forecast_replies": ("forecast", "city_id"),
    "airport_replies": ("airport", "city_name"),
    "arrival_replies": ("arrival", "arrival_icao"),
    "city_pages": ("page", "city_name"),
}
