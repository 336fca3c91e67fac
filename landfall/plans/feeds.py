"""Jobs over the landed reply feeds: health, typed rows, rejects and feed-level reports.

All read ``<root>/<feed>.parquet`` with the declared envelope schema. A reply
delivered twice counts once everywhere (distinct on every column).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.times import epoch_micros
from landfall.operators.sizing import broadcast_if_small
from landfall.operators import bandjoin, replies
from landfall.sources.tables import Warehouse, read_stored


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_stored(spark, root, name)


def _all_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _feed(spark, root, name) for name in schemas.FEEDS}


# -- SQL building blocks (DuckDB) ------------------------------------------------------

_DISTINCT = "(SELECT *, count(*) AS copies FROM {t} GROUP BY ALL)"

FORECAST_ELEMENTS_SQL = f"""
SELECT city_id, fetched_at, CAST(position AS INTEGER) AS position, forecast_time, outlook, temperature,
       feels_like, wind_speed, rain_prob,
       CASE WHEN forecast_time IS NULL THEN 'bad_time'
            WHEN coalesce(json_array_length(e, '$.weather'), 0) = 0 THEN 'empty_weather' END AS reject_reason
FROM (
  SELECT city_id, fetched_at, position, e,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.dt_txt'), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN TRY_CAST(json_extract_string(e, '$.dt_txt') AS TIMESTAMP) END AS forecast_time,
    json_extract_string(e, '$.weather[0].description') AS outlook,
    TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) AS temperature,
    TRY_CAST(json_extract_string(e, '$.main.feels_like') AS DOUBLE) AS feels_like,
    TRY_CAST(json_extract_string(e, '$.wind.speed') AS DOUBLE) AS wind_speed,
    TRY_CAST(json_extract_string(e, '$.pop') AS DOUBLE) AS rain_prob
  FROM (
    SELECT city_id, fetched_at, unnest(json_extract(body, '$.list[*]')) AS e,
           unnest(generate_series(0, CAST(json_array_length(body, '$.list') AS BIGINT) - 1)) AS position
    FROM {_DISTINCT.format(t="forecast_replies")}
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.list') = 'ARRAY'))
"""

FLATTEN_FORECASTS_SQL = f"""
SELECT city_id, fetched_at, position, forecast_time, outlook, temperature, feels_like, wind_speed, rain_prob
FROM ({FORECAST_ELEMENTS_SQL}) WHERE reject_reason IS NULL
"""

_LOCAL = "json_extract_string(e, '$.arrival.scheduledTime.local')"
_LOCAL_RE = "(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2})(Z|[+-]\\d{2}:\\d{2})"

ARRIVAL_ELEMENTS_SQL = f"""
SELECT arrival_icao, fetched_at, CAST(position AS INTEGER) AS position, flight_num, departure_icao, arrival_time,
       utc_offset_minutes, arrival_time - to_minutes(utc_offset_minutes) AS arrival_time_utc,
       CASE WHEN local IS NULL THEN 'no_time' WHEN arrival_time IS NULL THEN 'bad_time' END AS reject_reason
FROM (
  SELECT arrival_icao, fetched_at, position, {_LOCAL} AS local,
    json_extract_string(e, '$.number') AS flight_num,
    CASE WHEN json_extract(e, '$.departure.airport.icao') IS NULL THEN 'N/D'
         WHEN json_type(json_extract(e, '$.departure.airport.icao')) = 'NULL' THEN NULL
         ELSE json_extract_string(e, '$.departure.airport.icao') END AS departure_icao,
    CASE WHEN regexp_full_match({_LOCAL}, '{_LOCAL_RE}')
         THEN try_strptime(regexp_extract({_LOCAL}, '{_LOCAL_RE}', 1), '%Y-%m-%d %H:%M') END AS arrival_time,
    CASE WHEN NOT regexp_full_match({_LOCAL}, '{_LOCAL_RE}') THEN NULL
         WHEN regexp_extract({_LOCAL}, '{_LOCAL_RE}', 2) = 'Z' THEN 0
         ELSE CAST((CASE WHEN substr(regexp_extract({_LOCAL}, '{_LOCAL_RE}', 2), 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(regexp_extract({_LOCAL}, '{_LOCAL_RE}', 2), 2, 2) AS INTEGER) * 60
                 + CAST(substr(regexp_extract({_LOCAL}, '{_LOCAL_RE}', 2), 5, 2) AS INTEGER)) AS INTEGER) END
      AS utc_offset_minutes
  FROM (
    SELECT arrival_icao, fetched_at, unnest(json_extract(body, '$.arrivals[*]')) AS e,
           unnest(generate_series(0, CAST(json_array_length(body, '$.arrivals') AS BIGINT) - 1)) AS position
    FROM {_DISTINCT.format(t="arrival_replies")}
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.arrivals') = 'ARRAY'))
"""

FLATTEN_ARRIVALS_SQL = f"""
SELECT arrival_icao, fetched_at, position, flight_num, departure_icao, arrival_time, utc_offset_minutes, arrival_time_utc
FROM ({ARRIVAL_ELEMENTS_SQL}) WHERE reject_reason IS NULL
"""

FLATTEN_AIRPORT_SEARCH_SQL = f"""
SELECT city_name, fetched_at, CAST(position AS INTEGER) AS position, json_extract_string(e, '$.icao') AS arrival_icao
FROM (
  SELECT city_name, fetched_at, unnest(json_extract(body, '$.items[*]')) AS e,
         unnest(generate_series(0, CAST(json_array_length(body, '$.items') AS BIGINT) - 1)) AS position
  FROM {_DISTINCT.format(t="airport_replies")}
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY')
WHERE json_extract_string(e, '$.icao') IS NOT NULL AND json_extract_string(e, '$.icao') <> ''
"""


def _classify_sql(table: str, feed: str, key: str, json_feed: bool, needs_list: bool) -> str:
    outcome = "CASE WHEN status <> 200 THEN 'http_error'"
    if json_feed:
        outcome += " WHEN NOT json_valid(body) THEN 'bad_json'"
    if needs_list:
        outcome += " WHEN coalesce(json_type(body, '$.list'), '') <> 'ARRAY' THEN 'no_list'"
    outcome += " ELSE 'ok' END"
    return (
        f"SELECT '{feed}' AS feed, CAST({key} AS VARCHAR) AS request_key, fetched_at, status, "
        f"{outcome} AS outcome, copies FROM {_DISTINCT.format(t=table)}"
    )


CLASSIFY_REPLIES_SQL = "\nUNION ALL ".join(
    [
        _classify_sql("forecast_replies", "forecast", "city_id", True, True),
        _classify_sql("airport_replies", "airport", "city_name", True, False),
        _classify_sql("arrival_replies", "arrival", "arrival_icao", True, False),
        _classify_sql("city_pages", "page", "city_name", False, False),
    ]
)


# -- typed rows ------------------------------------------------------------------------


def flatten_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per 3-hour block of every usable forecast reply."""
    return replies.flatten_forecasts(_feed(spark, root, "forecast_replies"))


def flatten_airport_search(spark: SparkSession, root: str) -> DataFrame:
    """(city, airport code) pairs from every usable airport-search reply; missing codes dropped."""
    return replies.flatten_airport_search(_feed(spark, root, "airport_replies"))


def flatten_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per arrival of every usable arrivals reply, with local and UTC times."""
    return replies.flatten_arrivals(_feed(spark, root, "arrival_replies"))


def reply_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Elements of usable forecast and arrivals replies that cannot be loaded, with the reason."""
    return replies.element_rejects(_feed(spark, root, "forecast_replies"), _feed(spark, root, "arrival_replies"))


REPLY_REJECTS_SQL = f"""
SELECT 'forecast' AS feed, CAST(city_id AS VARCHAR) AS request_key, fetched_at, position, reject_reason AS reason
FROM ({FORECAST_ELEMENTS_SQL}) WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'arrival', arrival_icao, fetched_at, position, reject_reason
FROM ({ARRIVAL_ELEMENTS_SQL}) WHERE reject_reason IS NOT NULL
"""


# -- health ----------------------------------------------------------------------------


def reply_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed reply of the four feeds: usable (``ok``) or why not, and how often it landed."""
    return replies.all_reply_summaries(_all_feeds(spark, root))


def classify_replies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The outcome of every landed reply, stored as ``reply_outcomes``; the failed ones also as ``rejected_replies``."""
    wh = Warehouse.open(spark, root, "classify_replies", store)
    outcomes = wh.write("reply_outcomes", reply_outcomes(spark, root))
    wh.write("rejected_replies", outcomes.where(F.col("outcome") != "ok"))
    return outcomes


def reply_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of the four feeds: distinct replies and rows landed per outcome."""
    c = reply_outcomes(spark, root)
    return c.groupBy("feed", F.to_date("fetched_at").alias("fetch_date"), "outcome").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("copies").alias("copies")
    )


REPLY_STATUS_DAILY_SQL = f"""
SELECT feed, CAST(fetched_at AS DATE) AS fetch_date, outcome, count(*) AS replies, sum(copies) AS copies
FROM ({CLASSIFY_REPLIES_SQL}) GROUP BY ALL
"""


def stale_forecasts(
    spark: SparkSession, root: str, as_of=None, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Cities whose newest usable forecast reply is older than ``max_age`` before ``as_of``, or missing,
    with the number of failed replies since. ``as_of`` defaults to the newest fetch of the feed."""
    fr = _feed(spark, root, "forecast_replies")
    c = replies.classified(fr, "forecast_replies").select("city_id", "fetched_at", "outcome")
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else fr.select(F.max("fetched_at")).scalar()
    per_city = c.groupBy("city_id").agg(
        F.max(F.when(F.col("outcome") == "ok", F.col("fetched_at"))).alias("last_usable")
    )
    failed = (
        c.where(F.col("outcome") != "ok")
        .join(per_city, "city_id")
        .where(F.col("last_usable").isNull() | (F.col("fetched_at") > F.col("last_usable")))
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("failed_since"))
    )
    city = read_stored(spark, root, "city").select("city_id", "city_name")
    limit = F.timestamp_add("SECOND", F.lit(-int(max_age.total_seconds())), as_of_col)
    j = city.join(per_city, "city_id", "left").join(failed, "city_id", "left")
    return j.where(F.col("last_usable").isNull() | (F.col("last_usable") < limit)).select(
        "city_id", "city_name", "last_usable", F.coalesce("failed_since", F.lit(0)).cast("long").alias("failed_since")
    )


STALE_FORECASTS_SQL = f"""
WITH c AS (SELECT city_id, fetched_at, outcome FROM (
             SELECT *, CASE WHEN status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json'
                            WHEN coalesce(json_type(body, '$.list'), '') <> 'ARRAY' THEN 'no_list' ELSE 'ok' END AS outcome
             FROM {_DISTINCT.format(t="forecast_replies")})),
l AS (SELECT city_id, max(CASE WHEN outcome = 'ok' THEN fetched_at END) AS last_usable FROM c GROUP BY city_id),
a AS (SELECT max(fetched_at) AS as_of FROM forecast_replies)
SELECT ci.city_id, ci.city_name, l.last_usable,
       (SELECT count(*) FROM c WHERE c.city_id = ci.city_id AND c.outcome <> 'ok'
          AND (l.last_usable IS NULL OR c.fetched_at > l.last_usable)) AS failed_since
FROM city ci LEFT JOIN l USING (city_id), a
WHERE l.last_usable IS NULL OR l.last_usable < a.as_of - INTERVAL 24 HOUR
"""


# -- forecasts across replies ----------------------------------------------------------


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast per city and slot across all replies (latest fetch, then later block)."""
    f = replies.flatten_forecasts(_feed(spark, root, "forecast_replies"), dedupe=False)
    latest = replies.latest_per_key(f, ["city_id", "forecast_time"], ["fetched_at", "position"])
    return latest.select("city_id", "forecast_time", "fetched_at", *bandjoin.WEATHER_MEASURES)


LATEST_FORECASTS_SQL = f"""
SELECT city_id, forecast_time, fetched_at, outlook, temperature, feels_like, wind_speed, rain_prob FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY fetched_at DESC, position DESC) AS rn
  FROM ({FLATTEN_FORECASTS_SQL})) WHERE rn = 1
"""


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each city slot's forecast changed across the replies that covered it."""
    # A reply landed twice brings equal neighbours, which change none of these figures.
    f = replies.flatten_forecasts(_feed(spark, root, "forecast_replies"), dedupe=False)
    w = Window.partitionBy("city_id", "forecast_time").orderBy("fetched_at", "position")
    prev = F.lag(F.struct("outlook")).over(w)
    with_change = f.withColumn(
        "_changed", F.when(prev.isNotNull() & ~prev["outlook"].eqNullSafe(F.col("outlook")), 1).otherwise(0)
    )
    return with_change.groupBy("city_id", "forecast_time").agg(
        F.countDistinct("fetched_at").alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min(F.struct("fetched_at", (-F.col("position")).alias("p"), "temperature"))["temperature"].alias(
            "first_temperature"
        ),
        F.max(F.struct("fetched_at", "position", "temperature"))["temperature"].alias("last_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("_changed").cast("long").alias("outlook_changes"),
    )


FORECAST_REVISIONS_SQL = f"""
WITH f AS ({FLATTEN_FORECASTS_SQL}),
o AS (SELECT *, lag(outlook) OVER w AS prev_outlook, row_number() OVER w AS rn,
             row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY fetched_at, position DESC) AS first_rn,
             row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY fetched_at DESC, position DESC) AS last_rn
      FROM f WINDOW w AS (PARTITION BY city_id, forecast_time ORDER BY fetched_at, position))
SELECT city_id, forecast_time, count(DISTINCT fetched_at) AS versions, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, any_value(CASE WHEN first_rn = 1 THEN temperature END) AS first_temperature,
       any_value(CASE WHEN last_rn = 1 THEN temperature END) AS last_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       count(CASE WHEN rn > 1 AND outlook IS DISTINCT FROM prev_outlook THEN 1 END) AS outlook_changes
FROM o GROUP BY ALL
"""


# -- arrivals across replies -----------------------------------------------------------


def arrival_offsets(spark: SparkSession, root: str) -> DataFrame:
    """UTC offsets each airport reports for its local arrival times, with counts and time span."""
    a = replies.flatten_arrivals(_feed(spark, root, "arrival_replies"))
    return a.groupBy("arrival_icao", "utc_offset_minutes").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min("arrival_time").alias("first_seen"),
        F.max("arrival_time").alias("last_seen"),
    )


ARRIVAL_OFFSETS_SQL = f"""
SELECT arrival_icao, utc_offset_minutes, count(*) AS arrivals, min(arrival_time) AS first_seen,
       max(arrival_time) AS last_seen
FROM ({FLATTEN_ARRIVALS_SQL}) GROUP BY ALL
"""


def codeshare_groups(spark: SparkSession, root: str) -> DataFrame:
    """Landings (airport, time, origin) sold under two or more flight numbers."""
    a = replies.flatten_arrivals(_feed(spark, root, "arrival_replies")).where(
        F.col("departure_icao").isNotNull() & (F.col("departure_icao") != "N/D")
    )
    g = a.groupBy("arrival_icao", "arrival_time", "departure_icao").agg(
        F.array_sort(F.collect_set("flight_num")).alias("numbers"), F.count(F.lit(1)).alias("rows")
    )
    return g.where(F.size("numbers") >= 2)


CODESHARE_GROUPS_SQL = f"""
SELECT arrival_icao, arrival_time, departure_icao, list_sort(list(DISTINCT flight_num) FILTER (flight_num IS NOT NULL)) AS numbers,
       count(*) AS rows
FROM ({FLATTEN_ARRIVALS_SQL}) WHERE departure_icao IS NOT NULL AND departure_icao <> 'N/D'
GROUP BY ALL HAVING count(DISTINCT flight_num) >= 2
"""


def latest_arrivals(arrival_replies: DataFrame) -> DataFrame:
    """Parsed arrivals, one per numbered (flight_num, arrival_time, arrival_icao): latest fetch, then
    later element. Number-less rows all stay."""
    a = replies.flatten_arrivals(arrival_replies)
    return replies.latest_per_key(
        a, ["flight_num", "arrival_time", "arrival_icao"], ["fetched_at", "position"], keep_null_keys=True
    )


def flight_weather_utc(spark: SparkSession, root: str, tolerance_minutes: int = 90) -> DataFrame:
    """Parsed arrivals paired with forecasts on UTC time (the stored view compares local wall clock)."""
    a = latest_arrivals(_feed(spark, root, "arrival_replies"))
    pairs = bandjoin.flight_weather(
        a.select("arrival_icao", "fetched_at", "position", "flight_num", "arrival_time_utc"),
        read_stored(spark, root, "airports"),
        read_stored(spark, root, "weather"),
        tolerance_minutes,
        time_col="arrival_time_utc",
    )
    return pairs.select(
        "arrival_icao", "fetched_at", "position", "flight_num", "arrival_time_utc",
        "city_id", "forecast_time", "outlook", "temperature", "rain_prob",
    )


FLIGHT_WEATHER_UTC_SQL = f"""
WITH a AS (
  SELECT * FROM ({FLATTEN_ARRIVALS_SQL}) WHERE flight_num IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_num, arrival_time, arrival_icao
                                 ORDER BY fetched_at DESC, position DESC) AS rn
    FROM ({FLATTEN_ARRIVALS_SQL}) WHERE flight_num IS NOT NULL) WHERE rn = 1),
l AS (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL)
SELECT a.arrival_icao, a.fetched_at, a.position, a.flight_num, a.arrival_time_utc, w.city_id, w.forecast_time,
       w.outlook, w.temperature, w.rain_prob
FROM a JOIN l USING (arrival_icao)
JOIN weather w ON w.city_id = l.city_id
 AND a.arrival_time_utc BETWEEN w.forecast_time - INTERVAL 90 MINUTE AND w.forecast_time + INTERVAL 90 MINUTE
"""


def airport_city_names(airports: DataFrame, city: DataFrame) -> DataFrame:
    """(arrival_icao, city_id, city_name) for every airports row whose city exists."""
    return airports.join(city.select("city_id", "city_name"), "city_id").select("arrival_icao", "city_id", "city_name")


def flights_with_city(spark: SparkSession, root: str) -> DataFrame:
    """Parsed arrivals with the cities their airport serves; arrivals without one keep NULLs."""
    a = replies.flatten_arrivals(_feed(spark, root, "arrival_replies"))
    links = airport_city_names(read_stored(spark, root, "airports"), read_stored(spark, root, "city"))
    j = a.join(broadcast_if_small(links), "arrival_icao", "left")
    return j.select(
        "arrival_icao", "fetched_at", "position", "flight_num", "departure_icao", "arrival_time", "city_id", "city_name"
    )


FLIGHTS_WITH_CITY_SQL = f"""
WITH l AS (SELECT a.arrival_icao, a.city_id, c.city_name FROM airports a JOIN city c USING (city_id))
SELECT f.arrival_icao, f.fetched_at, f.position, f.flight_num, f.departure_icao, f.arrival_time, l.city_id, l.city_name
FROM ({FLATTEN_ARRIVALS_SQL}) f LEFT JOIN l USING (arrival_icao)
"""


# -- forecast skill --------------------------------------------------------------------


def forecast_skill_by_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead forecasts can be trusted: per city and lead day (forecast slot minus fetch
    time, whole days), how earlier replies compare with the newest reply for the same slot.

    For every slot, each reply older than the newest one is paired with the newest (an
    equi-join on (city_id, forecast_time) of the flattened blocks with the latest-per-slot
    table); temperature and rain-probability errors are averaged per lead day, NULLs ignored.
    """
    f = replies.flatten_forecasts(_feed(spark, root, "forecast_replies"))
    newest = replies.latest_per_key(f, ["city_id", "forecast_time"], ["fetched_at", "position"]).select(
        "city_id", "forecast_time",
        F.col("fetched_at").alias("_nf"), F.col("temperature").alias("_nt"),
        F.col("rain_prob").alias("_nr"), F.col("outlook").alias("_no"),
    )
    older = f.join(newest, ["city_id", "forecast_time"]).where(F.col("fetched_at") < F.col("_nf"))
    lead = epoch_micros(F.col("forecast_time")) - epoch_micros(F.col("fetched_at"))
    lead_day = F.floor(lead / F.lit(86_400_000_000)).cast("int")
    return older.groupBy("city_id", lead_day.alias("lead_day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("temperature") - F.col("_nt"))).alias("mean_abs_temperature_error"),
        F.avg(F.abs(F.col("rain_prob") - F.col("_nr"))).alias("mean_abs_rain_prob_error"),
        F.avg(F.col("outlook").eqNullSafe(F.col("_no")).cast("double")).alias("same_outlook_share"),
    )


FORECAST_SKILL_BY_LEAD_TIME_SQL = f"""
WITH f AS ({FLATTEN_FORECASTS_SQL}),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY fetched_at DESC, position DESC) AS rn
                     FROM f) WHERE rn = 1)
SELECT f.city_id, CAST(floor((epoch_us(f.forecast_time) - epoch_us(f.fetched_at)) / 86400000000) AS INTEGER) AS lead_day,
       count(*) AS pairs, avg(abs(f.temperature - n.temperature)) AS mean_abs_temperature_error,
       avg(abs(f.rain_prob - n.rain_prob)) AS mean_abs_rain_prob_error,
       avg(CAST(f.outlook IS NOT DISTINCT FROM n.outlook AS DOUBLE)) AS same_outlook_share
FROM f JOIN n ON f.city_id = n.city_id AND f.forecast_time = n.forecast_time
WHERE f.fetched_at < n.fetched_at
GROUP BY ALL
"""
