"""Golden replies for the JSON flattening: every branch of forecasts, airport searches and arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.operators import replies

AT = dt.datetime(2026, 7, 27, 7, 0)
ENVELOPE = "url string, params array<struct<key:string,value:string>>, status int, body string, fetched_at timestamp_ntz"

# All reply bodies below are made up for the test.
ARRIVALS = (
    '{"arrivals":['
    '{"number":"XY 1","departure":{"airport":{"icao":"LIRF"}},"arrival":{"scheduledTime":{"local":"2026-07-28 08:05+02:00"}}},'
    '{"number":"XY 2","arrival":{"scheduledTime":{"local":"2026-07-28 09:00Z"}}},'
    '{"number":"XY 3","departure":{"airport":{"icao":null}},"arrival":{"scheduledTime":{"local":"2026-07-28 10:00-03:30"}}},'
    '{"number":"XY 4","departure":null,"arrival":{"scheduledTime":{"local":"2026-07-28 11:00+00:00"}}},'
    '{"number":null,"departure":{"airport":null},"arrival":{"scheduledTime":{"local":"2026-07-28 12:00+01:00"}}},'
    '{"departure":{},"arrival":{"scheduledTime":{"local":"2026-07-28 13:00+01:00"}}},'
    '{"number":"XY 7","arrival":{"scheduledTime":{"local":"TBA"}}},'
    '{"number":"XY 8","arrival":{}},'
    '{"number":"XY 9","arrival":{"scheduledTime":{"local":null}}},'
    '{"number":"XY 10","arrival":{"scheduledTime":{"local":"2026-02-30 10:00+01:00"}}}'
    ']}'
)


def _arrival_replies(spark):
    rows = [
        ("EDDB", "u", None, 200, ARRIVALS, AT),
        ("EDDB", "u", None, 200, ARRIVALS, AT),  # the same reply landed twice
        ("EDDH", "u", None, 204, "", AT),
        ("EDDM", "u", None, 200, "{oops", AT),
        ("EDDK", "u", None, 429, '{"message":"Too many requests"}', AT),
    ]
    return spark.createDataFrame(rows, "arrival_icao string, " + ENVELOPE)


def test_arrival_elements(spark):
    el = {r["position"]: r for r in replies.arrival_elements(_arrival_replies(spark)).collect()}
    assert len(el) == 10
    t = dt.datetime
    assert (el[0]["departure_icao"], el[0]["arrival_time"], el[0]["utc_offset_minutes"], el[0]["arrival_time_utc"]) == (
        "LIRF", t(2026, 7, 28, 8, 5), 120, t(2026, 7, 28, 6, 5))
    assert (el[1]["departure_icao"], el[1]["utc_offset_minutes"], el[1]["arrival_time_utc"]) == ("N/D", 0, t(2026, 7, 28, 9, 0))
    assert el[2]["departure_icao"] is None and el[2]["arrival_time_utc"] == t(2026, 7, 28, 13, 30)
    assert el[3]["departure_icao"] == "N/D"
    assert el[4]["flight_num"] is None and el[4]["departure_icao"] == "N/D"
    assert el[5]["flight_num"] is None and el[5]["departure_icao"] == "N/D"
    assert [el[i]["reject_reason"] for i in range(10)] == [
        None, None, None, None, None, None, "bad_time", "no_time", "no_time", "bad_time"]


def test_reply_outcomes(spark):
    got = {(r["request_key"], r["outcome"], r["copies"]) for r in
           replies.reply_summary(_arrival_replies(spark), "arrival_replies").collect()}
    assert got == {("EDDB", "ok", 2), ("EDDH", "http_error", 1), ("EDDM", "bad_json", 1), ("EDDK", "http_error", 1)}


FORECAST = (
    '{"list":['
    '{"dt_txt":"2026-07-28 09:00:00","weather":[{"description":"light rain"}],"main":{"temp":18.37,"feels_like":17.9},'
    '"wind":{"speed":3.4},"pop":0.2},'
    '{"dt_txt":"2026-07-28 12:00:00","weather":[],"main":{"temp":19}},'
    '{"dt_txt":"2026-07-28 15:00:00","weather":[{"description":"clear"}],"main":{"temp":null,"feels_like":20.1},"wind":{}},'
    '{"dt_txt":"2026-07-28T18:00:00","weather":[{"description":"clear"}]},'
    '{"weather":[{"description":"clear"}]},'
    '{"dt_txt":"2026-07-28 21:00:00"}'
    ']}'
)


def test_forecast_elements(spark):
    rows = [(7, "u", None, 200, FORECAST, AT), (8, "u", None, 200, '{"message":"Too many requests"}', AT)]
    df = spark.createDataFrame(rows, "city_id long, " + ENVELOPE)
    el = {r["position"]: r for r in replies.forecast_elements(df).collect()}
    assert sorted(el) == [0, 1, 2, 3, 4, 5]
    first = el[0]
    assert (first["forecast_time"], first["outlook"], first["temperature"], first["feels_like"],
            first["wind_speed"], first["rain_prob"]) == (dt.datetime(2026, 7, 28, 9), "light rain", 18.37, 17.9, 3.4, 0.2)
    assert el[1]["reject_reason"] == "empty_weather"
    assert el[2]["reject_reason"] is None and el[2]["temperature"] is None and el[2]["rain_prob"] is None
    assert [el[i]["reject_reason"] for i in (3, 4, 5)] == ["bad_time", "bad_time", "empty_weather"]
    outcomes = {r["request_key"]: r["outcome"] for r in replies.reply_summary(df, "forecast_replies").collect()}
    assert outcomes == {"7": "ok", "8": "no_list"}


def test_airport_search_items(spark):
    body = '{"items": [{"icao": "EDDB"}, {"icao": "EDDB"}, {"icao": ""}, {"icao": null}, {}, {"icao": " eddt"}]}'
    rows = [("Berlin", "u", None, 200, body, AT), ("Bonn", "u", None, 200, '{"items": []}', AT),
            ("Kiel", "u", None, 200, '{"other": 1}', AT)]
    df = spark.createDataFrame(rows, "city_name string, " + ENVELOPE)
    got = sorted((r["city_name"], r["position"], r["arrival_icao"]) for r in replies.flatten_airport_search(df).collect())
    assert got == [("Berlin", 0, "EDDB"), ("Berlin", 1, "EDDB"), ("Berlin", 5, " eddt")]


def test_only_whole_json_bodies_count(spark):
    # made-up bodies: a repeated key, text after the document, a cut document
    bodies = [('{"x":1,"x":2}', "2"), ('{"a":1} xyz', None), ('{"a":1}]xyz', None), ('{"a":', None), ("", None), (None, None)]
    rows = spark.createDataFrame(bodies, "body string, x string").withColumn("doc", replies.parsed(F.col("body")))
    for row in rows.select("x", F.try_variant_get("doc", "$.x", "string").alias("got"), F.col("doc").isNull().alias("bad")).collect():
        assert row["got"] == row["x"] and row["bad"] == (row["x"] is None)
