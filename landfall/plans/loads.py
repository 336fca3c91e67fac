"""Loads: landed replies into the stored tables, keyed upserts, previews and cascades.

Each load reads a :class:`~landfall.sources.tables.Warehouse` (the current
versions of the stored tables and the landed feeds), builds a typed batch,
quarantines what cannot be loaded, and writes the new table as a new
complete version. A load that fails part way leaves the previous version
current. The ``(spark, root)`` jobs run a load against the tables under
``root`` with a fresh store under the session's checkpoint folder.

Rows carry two hidden provenance columns, ``_fetched_at`` and
``_position``, naming the reply element that last wrote them; upserts only
let a strictly newer element overwrite a row, so replays and late replies
never undo newer data. Base tables have no provenance (NULL), which any
reply overrides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import bandjoin, keys, replies
from landfall.operators.integrity import enforce_foreign_key
from landfall.operators.sizing import broadcast_if_small
from landfall.plans.feeds import FLATTEN_ARRIVALS_SQL, FLATTEN_FORECASTS_SQL
from landfall.session import materialize
from landfall.sources.tables import Admit, Warehouse, read_stored

PROVENANCE = ["_fetched_at", "_position"]
WEATHER_KEY = ["city_id", "forecast_time"]
FLIGHT_KEY = ["flight_num", "arrival_time", "arrival_icao"]
WEATHER_COLUMNS = [f.name for f in schemas.WEATHER.fields]
FLIGHT_COLUMNS = [f.name for f in schemas.FLIGHT_LOADED.fields]
REJECT_COLUMNS = ["feed", "request_key", "fetched_at", "position", "reason"]


def with_columns_of(df: DataFrame, schema) -> DataFrame:
    """Adds any column of ``schema`` that ``df`` lacks, as NULL of the declared type."""
    for f in schema.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def with_provenance(df: DataFrame) -> DataFrame:
    if "_fetched_at" not in df.columns:
        df = df.withColumn("_fetched_at", F.lit(None).cast("timestamp_ntz"))
    if "_position" not in df.columns:
        df = df.withColumn("_position", F.lit(None).cast("int"))
    return df


def unusable_replies(replies_df: DataFrame, feed: str) -> DataFrame:
    """Distinct replies that cannot be used, with their outcome (the reply quarantine)."""
    return replies.reply_summary(replies_df, feed).where(F.col("outcome") != "ok")


def quarantine(wh: Warehouse, feed: str, reply_rejects: DataFrame, element_rejects: DataFrame | None, batch: int | None = None) -> None:
    """Records what can't load, in tables of its own for each feed; a replayed batch is recorded once."""
    rejected = {f"quarantine_replies_{feed}": reply_rejects}
    if element_rejects is not None:
        rejected[f"quarantine_elements_{feed}"] = element_rejects.select(*REJECT_COLUMNS)
    for name, rows in rejected.items():
        if batch is None or not wh.has_batch(name, batch):
            wh.write(name, rows, batch=batch)


# -- weather ---------------------------------------------------------------------------


def weather_batch(elements: DataFrame, city: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(batch, rejects) of parsed forecast blocks: one row per (city_id, forecast_time) from the latest
    element, and the elements that cannot load (bad blocks, unknown cities; without ``city`` all are known)."""
    known, rejects = elements.where(F.col("reject_reason").isNull()), elements.where(F.col("reject_reason").isNotNull())
    if city is not None:
        known_ids = broadcast_if_small(city.select("city_id").where(F.col("city_id").isNotNull()).distinct())
        rejects = rejects.unionByName(known.join(known_ids, "city_id", "left_anti").withColumn("reject_reason", F.lit("unknown_city")))
        known = known.join(known_ids, "city_id", "left_semi")
    rejects = rejects.select(
        F.lit("forecast").alias("feed"),
        F.col("city_id").cast("string").alias("request_key"),
        "fetched_at",
        "position",
        F.col("reject_reason").alias("reason"),
    )
    latest = replies.latest_per_key(
        known.select(*replies.FORECAST_COLUMNS), WEATHER_KEY, ["fetched_at", "position"]
    )
    batch = latest.select(
        *[c for c in WEATHER_COLUMNS if c != "weather_id"],
        F.col("fetched_at").alias("_fetched_at"),
        F.col("position").alias("_position"),
    )
    return batch, rejects


def merge_weather(target: DataFrame, batch: DataFrame, last_id: int | None = None) -> DataFrame:
    """Upserts a weather batch: a batch key overwrites all five measures and keeps its id. ``last_id`` as in :func:`keys.upsert`."""
    t = with_provenance(with_columns_of(target, schemas.WEATHER)).select(*WEATHER_COLUMNS, *PROVENANCE)
    return keys.upsert(
        t,
        batch,
        WEATHER_KEY,
        bandjoin.WEATHER_MEASURES,
        "weather_id",
        touch=("_touch_day", F.to_date("forecast_time")),
        newer=PROVENANCE,
        last_id=last_id,
    )


def load_weather_into(
    wh: Warehouse, forecast_replies: DataFrame | None = None, batch_id: int | None = None, admit: Admit | None = None
) -> DataFrame:
    """Parses forecast replies and upserts them into ``weather``; returns the new version.

    ``admit`` chooses the batch rows that may be written, those of unknown cities among them.
    """
    fr = forecast_replies if forecast_replies is not None else wh.feed("forecast_replies")
    read = materialize(replies.forecast_elements(fr, failed=True))
    batch, rejects = weather_batch(read.where("outcome = 'ok'"), None if admit else wh.read("city"))
    batch = materialize(admit("weather", batch) if admit else batch)
    quarantine(wh, "forecast", unusable_replies(read, "forecast_replies"), rejects, batch_id)
    return wh.write("weather", merge_weather(wh.read("weather"), batch), batch=batch_id)


def load_weather(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The weather table after loading every landed forecast reply under ``root``."""
    wh = Warehouse.open(spark, root, "load_weather", store)
    return load_weather_into(wh).select(*WEATHER_COLUMNS)


def weather_upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    """What loading the landed forecast replies would do to each stored weather slot."""
    elements = replies.forecast_elements(read_stored(spark, root, "forecast_replies"))
    batch, _ = weather_batch(elements, read_stored(spark, root, "city"))
    target = read_stored(spark, root, "weather")
    preview = keys.changes_preview(target, batch, WEATHER_KEY, bandjoin.WEATHER_MEASURES, "weather_id")
    delta = F.when(F.col("action") != "insert", F.col("temperature") - F.col("old_temperature"))
    return preview.select("city_id", "forecast_time", "action", delta.alias("temperature_delta"))


# -- airports --------------------------------------------------------------------------


def airports_from_search(airport_replies: DataFrame, city: DataFrame) -> DataFrame:
    """One row per airport code from each city name's latest usable search reply; a code found
    for several city rows goes to the highest city id."""
    usable = replies.usable(airport_replies, "airport_replies")
    latest = usable.groupBy("city_name").agg(F.max("fetched_at").alias("fetched_at"))
    items = replies.flatten_airport_search(airport_replies).join(latest, ["city_name", "fetched_at"], "left_semi")
    pairs = items.select("city_name", "arrival_icao").distinct()
    ids = city.select("city_name", "city_id").where(F.col("city_id").isNotNull())
    return pairs.join(ids, "city_name").groupBy("arrival_icao").agg(F.max("city_id").alias("city_id"))


def orphaned_flights(flight: DataFrame, airports: DataFrame) -> DataFrame:
    """Stored flights per airport code that the airports table no longer lists."""
    return (
        flight.where(F.col("arrival_icao").isNotNull())
        .join(broadcast_if_small(airports.select("arrival_icao").distinct()), "arrival_icao", "left_anti")
        .groupBy("arrival_icao")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def load_airports_into(wh: Warehouse, admit: Admit | None = None) -> DataFrame:
    """Replaces ``airports`` from the latest search replies, with the rows that ``admit`` lets through; reports flights
    left without an airport."""
    ar = wh.feed("airport_replies")
    new = airports_from_search(ar, wh.read("city")).select("arrival_icao", "city_id")
    new = admit("airports", new) if admit else new
    quarantine(wh, "airport", unusable_replies(ar, "airport_replies"), None)
    written = wh.write("airports", new)
    wh.write("report_orphaned_flights", orphaned_flights(wh.read("flight"), written))
    return written


def load_airports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The airports table rebuilt from the landed airport-search replies under ``root``."""
    wh = Warehouse.open(spark, root, "load_airports", store)
    return load_airports_into(wh)


def airport_changes(spark: SparkSession, root: str) -> DataFrame:
    """Airport links the latest search replies would add, remove or keep, per code and city."""
    new = airports_from_search(read_stored(spark, root, "airport_replies"), read_stored(spark, root, "city"))
    old = read_stored(spark, root, "airports").select("arrival_icao", "city_id").distinct()
    j = new.withColumn("_new", F.lit(True)).join(old.withColumn("_old", F.lit(True)), ["arrival_icao", "city_id"], "full")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("kept")
    codes = new.select(F.col("arrival_icao").alias("_code")).distinct().withColumn("_listed", F.lit(True))
    j = j.withColumn("change", change).join(codes, F.col("arrival_icao") == F.col("_code"), "left")
    dropped = (F.col("change") == "removed") & F.col("_listed").isNull()
    return j.select("arrival_icao", "city_id", "change", dropped.alias("code_dropped"))


AIRPORT_CHANGES_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM airport_replies GROUP BY ALL),
u AS (SELECT * FROM r WHERE status = 200 AND json_valid(body)),
l AS (SELECT city_name, max(fetched_at) AS fetched_at FROM u GROUP BY city_name),
i AS (SELECT DISTINCT u.city_name, json_extract_string(e, '$.icao') AS arrival_icao FROM (
        SELECT city_name, fetched_at, unnest(json_extract(body, '$.items[*]')) AS e FROM u
        WHERE json_type(body, '$.items') = 'ARRAY') u JOIN l USING (city_name, fetched_at)
      WHERE json_extract_string(e, '$.icao') IS NOT NULL AND json_extract_string(e, '$.icao') <> ''),
n AS (SELECT i.arrival_icao, max(c.city_id) AS city_id FROM i JOIN city c USING (city_name)
      WHERE c.city_id IS NOT NULL GROUP BY i.arrival_icao),
o AS (SELECT DISTINCT arrival_icao, city_id FROM airports)
SELECT coalesce(n.arrival_icao, o.arrival_icao) AS arrival_icao, coalesce(n.city_id, o.city_id) AS city_id,
       CASE WHEN o.arrival_icao IS NULL THEN 'added' WHEN n.arrival_icao IS NULL THEN 'removed' ELSE 'kept' END AS change,
       n.arrival_icao IS NULL AND NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.arrival_icao = o.arrival_icao) AS code_dropped
FROM n FULL JOIN o ON n.arrival_icao = o.arrival_icao AND n.city_id = o.city_id
"""


# -- flights ---------------------------------------------------------------------------


def airport_names(airports: DataFrame, city: DataFrame) -> DataFrame:
    """Per airport code, the name of the highest city id listed for it (NULL if that city is unknown)."""
    top = airports.where(F.col("city_id").isNotNull()).groupBy("arrival_icao").agg(F.max("city_id").alias("city_id"))
    return top.join(city.select("city_id", "city_name"), "city_id", "left").select("arrival_icao", "city_name")


def flight_batch(elements: DataFrame, airports: DataFrame, city: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(batch, rejects) of parsed arrivals: with their city name, one per non-null key (latest element);
    number-less arrivals all stay."""
    good = elements.where(F.col("reject_reason").isNull()).select(*replies.ARRIVAL_COLUMNS)
    named = good.join(broadcast_if_small(airport_names(airports, city)), "arrival_icao", "left")
    latest = replies.latest_per_key(named, FLIGHT_KEY, ["fetched_at", "position"], keep_null_keys=True)
    batch = latest.select(
        "flight_num",
        "departure_icao",
        "arrival_time",
        "arrival_icao",
        "city_name",
        "arrival_time_utc",
        F.col("fetched_at").alias("_fetched_at"),
        F.col("position").alias("_position"),
    )
    rejects = elements.where(F.col("reject_reason").isNotNull()).select(
        F.lit("arrival").alias("feed"),
        F.col("arrival_icao").alias("request_key"),
        "fetched_at",
        "position",
        F.col("reject_reason").alias("reason"),
    )
    return batch, rejects


def merge_flights(target: DataFrame, batch: DataFrame, skip_seen: bool = False, last_id: int | None = None) -> DataFrame:
    """Upserts a flight batch on (flight_num, arrival_time, arrival_icao); NULL numbers always insert.
    ``last_id`` as in :func:`keys.upsert`.

    With ``skip_seen`` a number-less arrival whose reply element (airport,
    fetch time, position) is already stored is not inserted again, so a
    reply delivered twice to a stream adds its rows once.
    """
    t = with_provenance(with_columns_of(target, schemas.FLIGHT_LOADED)).select(*FLIGHT_COLUMNS, *PROVENANCE)
    if skip_seen:
        seen = t.where(F.col("flight_num").isNull() & F.col("_fetched_at").isNotNull()).select(
            "arrival_icao", "_fetched_at", "_position"
        )
        fresh_nulls = batch.where(F.col("flight_num").isNull()).join(
            seen, ["arrival_icao", "_fetched_at", "_position"], "left_anti"
        )
        batch = materialize(batch.where(F.col("flight_num").isNotNull()).unionByName(fresh_nulls))
    return keys.upsert(
        t,
        batch,
        FLIGHT_KEY,
        ["departure_icao", "city_name", "arrival_time_utc"],
        "flight_id",
        touch=("_touch_day", F.to_date("arrival_time")),
        newer=PROVENANCE,
        last_id=last_id,
    )


def load_flights_into(
    wh: Warehouse,
    arrival_replies: DataFrame | None = None,
    batch_id: int | None = None,
    skip_seen: bool = False,
    refuse_unlisted: bool = False,
    admit: Admit | None = None,
) -> DataFrame:
    """Parses arrival replies and upserts them into ``flight``; returns the current version.

    With no usable arrival the table is left as it is (no new version). Arrivals at an airport
    that ``airports`` doesn't list are reported; ``refuse_unlisted`` also keeps them out of the table.
    ``admit`` chooses the batch rows that may be written.
    """
    ar = arrival_replies if arrival_replies is not None else wh.feed("arrival_replies")
    read = materialize(replies.arrival_elements(ar, failed=True))
    batch, rejects = flight_batch(read.where("outcome = 'ok'"), wh.read("airports"), wh.read("city"))
    batch = materialize(admit("flight", batch) if admit else batch)
    quarantine(wh, "arrival", unusable_replies(read, "arrival_replies"), rejects, batch_id)
    listed, unlisted = enforce_foreign_key(batch, "arrival_icao", wh.read("airports"), "arrival_icao")
    if batch_id is None or not wh.has_batch("report_unlisted_arrivals", batch_id):
        counts = unlisted.groupBy("arrival_icao").agg(F.count(F.lit(1)).alias("flights"))
        wh.write("report_unlisted_arrivals", counts, batch=batch_id)
    if refuse_unlisted:
        batch = materialize(listed)
    if batch.isEmpty():
        return wh.read("flight")
    return wh.write("flight", merge_flights(wh.read("flight"), batch, skip_seen), batch=batch_id)


def load_flights(spark: SparkSession, root: str, store: str | None = None, refuse_unlisted: bool = False) -> DataFrame:
    """The flight table after loading every landed arrivals reply under ``root``."""
    wh = Warehouse.open(spark, root, "load_flights", store)
    return with_columns_of(load_flights_into(wh, refuse_unlisted=refuse_unlisted), schemas.FLIGHT_LOADED).select(*FLIGHT_COLUMNS)


def flight_upsert_changes(spark: SparkSession, root: str) -> DataFrame:
    """What loading the landed arrival replies would do to each stored flight key."""
    elements = replies.arrival_elements(read_stored(spark, root, "arrival_replies"))
    batch, _ = flight_batch(elements, read_stored(spark, root, "airports"), read_stored(spark, root, "city"))
    target = read_stored(spark, root, "flight")
    preview = keys.changes_preview(target, batch, FLIGHT_KEY, ["departure_icao", "city_name"], "flight_id")
    return preview.select("flight_num", "arrival_time", "arrival_icao", "departure_icao", "old_departure_icao", "action")


# -- cascade ---------------------------------------------------------------------------


def cascade_delete(tables: dict[str, DataFrame], condition: str) -> dict[str, DataFrame]:
    """The five tables without the cities matching ``condition`` and everything depending on them.

    Population, weather and airports rows of a deleted city go; flights go
    when their code belongs to a deleted airports row (even if the code is
    also listed for a kept city). NULL references stay.
    """
    city = tables["city"]
    doomed = city.where(F.coalesce(F.expr(condition), F.lit(False)))
    gone_ids = broadcast_if_small(doomed.select("city_id").where(F.col("city_id").isNotNull()).distinct())
    kept = {"city": city.where(~F.coalesce(F.expr(condition), F.lit(False)))}
    for name in ["population", "weather", "airports"]:
        kept[name] = tables[name].join(gone_ids, "city_id", "left_anti")
    gone_codes = broadcast_if_small(
        tables["airports"].join(gone_ids, "city_id", "left_semi").select("arrival_icao").distinct()
    )
    kept["flight"] = tables["flight"].join(gone_codes, "arrival_icao", "left_anti")
    return {name: kept[name].select(*tables[name].columns) for name in tables}


def cascade_delete_city(spark: SparkSession, root: str, condition: str = "country = 'Not found'", store: str | None = None) -> DataFrame:
    """Deletes the cities matching ``condition`` with their dependents, writing all five tables as one
    change; returns rows before, deleted and after per table."""
    wh = Warehouse.open(spark, root, "cascade_delete", store)
    names = ["city", "population", "airports", "weather", "flight"]
    before = {name: wh.read(name) for name in names}
    after = wh.write_together(cascade_delete(before, condition))
    tagged = [before[n].select(F.lit(n).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a")) for n in names]
    tagged += [after[n].select(F.lit(n).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a")) for n in names]
    counts = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
        F.sum("_b").cast("long").alias("rows_before"), F.sum("_a").cast("long").alias("rows_after")
    )
    return counts.select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after"
    )


CASCADE_DELETE_CITY_SQL = """
WITH d AS (SELECT city_id FROM city WHERE country = 'Not found'),
dc AS (SELECT DISTINCT arrival_icao FROM airports WHERE city_id IN (SELECT city_id FROM d)),
c AS (
  SELECT 'city' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE coalesce(country = 'Not found', false)) AS rows_deleted FROM city
  UNION ALL SELECT 'population', count(*), count(*) FILTER (WHERE city_id IN (SELECT city_id FROM d)) FROM population
  UNION ALL SELECT 'airports', count(*), count(*) FILTER (WHERE city_id IN (SELECT city_id FROM d)) FROM airports
  UNION ALL SELECT 'weather', count(*), count(*) FILTER (WHERE city_id IN (SELECT city_id FROM d)) FROM weather
  UNION ALL SELECT 'flight', count(*), count(*) FILTER (WHERE arrival_icao IN (SELECT arrival_icao FROM dc)) FROM flight)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM c
"""


# -- the daily run ---------------------------------------------------------------------


def daily_refresh_into(wh: Warehouse, tolerance_minutes: int = 90) -> DataFrame:
    """Loads weather, then airports, then flights (named through the new airports), and returns
    the new flights paired with the new forecasts."""
    load_weather_into(wh)
    load_airports_into(wh)
    load_flights_into(wh)
    flight = wh.read("flight").select("flight_id", "flight_num", "arrival_time", "arrival_icao")
    pairs = bandjoin.flight_weather(flight, wh.read("airports"), wh.read("weather"), tolerance_minutes)
    return pairs.select(
        "flight_id", "flight_num", "arrival_time", "arrival_icao", "city_id", "forecast_time",
        *bandjoin.WEATHER_MEASURES,
    )


def daily_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The daily run over the tables and landed feeds under ``root``."""
    return daily_refresh_into(Warehouse.open(spark, root, "daily_refresh", store))


# -- DuckDB statements of the loads (surrogate ids of new rows are open: NULL here) ----------

WEATHER_BATCH_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY fetched_at DESC, position DESC) AS rn
  FROM ({FLATTEN_FORECASTS_SQL}) WHERE city_id IN (SELECT city_id FROM city)) WHERE rn = 1
"""

LOAD_WEATHER_SQL = f"""
WITH b AS ({WEATHER_BATCH_SQL})
SELECT w.weather_id, coalesce(w.city_id, b.city_id) AS city_id, coalesce(w.forecast_time, b.forecast_time) AS forecast_time,
  CASE WHEN b.city_id IS NOT NULL THEN b.outlook ELSE w.outlook END AS outlook,
  CASE WHEN b.city_id IS NOT NULL THEN b.temperature ELSE w.temperature END AS temperature,
  CASE WHEN b.city_id IS NOT NULL THEN b.feels_like ELSE w.feels_like END AS feels_like,
  CASE WHEN b.city_id IS NOT NULL THEN b.wind_speed ELSE w.wind_speed END AS wind_speed,
  CASE WHEN b.city_id IS NOT NULL THEN b.rain_prob ELSE w.rain_prob END AS rain_prob
FROM weather w FULL JOIN b ON w.city_id = b.city_id AND w.forecast_time = b.forecast_time
"""

WEATHER_UPSERT_CHANGES_SQL = f"""
WITH b AS ({WEATHER_BATCH_SQL})
SELECT b.city_id, b.forecast_time,
  CASE WHEN w.city_id IS NULL THEN 'insert'
       WHEN b.outlook IS DISTINCT FROM w.outlook OR b.temperature IS DISTINCT FROM w.temperature
         OR b.feels_like IS DISTINCT FROM w.feels_like OR b.wind_speed IS DISTINCT FROM w.wind_speed
         OR b.rain_prob IS DISTINCT FROM w.rain_prob THEN 'update' ELSE 'unchanged' END AS action,
  CASE WHEN w.city_id IS NOT NULL THEN b.temperature - w.temperature END AS temperature_delta
FROM b LEFT JOIN (SELECT * FROM weather QUALIFY row_number() OVER (PARTITION BY city_id, forecast_time ORDER BY weather_id DESC) = 1) w
  ON w.city_id = b.city_id AND w.forecast_time = b.forecast_time
"""

FLIGHT_BATCH_SQL = f"""
WITH n AS (SELECT m.arrival_icao, c.city_name FROM
             (SELECT arrival_icao, max(city_id) AS city_id FROM airports WHERE city_id IS NOT NULL GROUP BY arrival_icao) m
           LEFT JOIN city c USING (city_id)),
a AS (SELECT f.*, n.city_name FROM ({FLATTEN_ARRIVALS_SQL}) f LEFT JOIN n USING (arrival_icao))
SELECT * FROM a WHERE flight_num IS NULL
UNION ALL
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_num, arrival_time, arrival_icao ORDER BY fetched_at DESC, position DESC) AS rn
  FROM a WHERE flight_num IS NOT NULL) WHERE rn = 1
"""

LOAD_FLIGHTS_SQL = f"""
WITH b AS ({FLIGHT_BATCH_SQL})
SELECT f.flight_id, coalesce(f.flight_num, b.flight_num) AS flight_num,
  CASE WHEN b.arrival_icao IS NOT NULL THEN b.departure_icao ELSE f.departure_icao END AS departure_icao,
  coalesce(f.arrival_time, b.arrival_time) AS arrival_time, coalesce(f.arrival_icao, b.arrival_icao) AS arrival_icao,
  CASE WHEN b.arrival_icao IS NOT NULL THEN b.city_name ELSE f.city_name END AS city_name,
  b.arrival_time_utc
FROM flight f FULL JOIN (SELECT * FROM b WHERE flight_num IS NOT NULL) b
  ON f.flight_num = b.flight_num AND f.arrival_time = b.arrival_time AND f.arrival_icao = b.arrival_icao
UNION ALL
SELECT NULL, flight_num, departure_icao, arrival_time, arrival_icao, city_name, arrival_time_utc FROM b WHERE flight_num IS NULL
"""

FLIGHT_UPSERT_CHANGES_SQL = f"""
WITH b AS ({FLIGHT_BATCH_SQL})
SELECT b.flight_num, b.arrival_time, b.arrival_icao, b.departure_icao, f.departure_icao AS old_departure_icao,
  CASE WHEN f.flight_id IS NULL THEN 'insert'
       WHEN b.departure_icao IS DISTINCT FROM f.departure_icao OR b.city_name IS DISTINCT FROM f.city_name THEN 'update'
       ELSE 'unchanged' END AS action
FROM b LEFT JOIN (SELECT * FROM flight QUALIFY row_number() OVER (PARTITION BY flight_num, arrival_time, arrival_icao ORDER BY flight_id DESC) = 1) f
  ON f.flight_num = b.flight_num AND f.arrival_time = b.arrival_time AND f.arrival_icao = b.arrival_icao
"""

LOAD_AIRPORTS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM airport_replies GROUP BY ALL),
u AS (SELECT * FROM r WHERE status = 200 AND json_valid(body)),
l AS (SELECT city_name, max(fetched_at) AS fetched_at FROM u GROUP BY city_name),
i AS (SELECT DISTINCT u.city_name, json_extract_string(e, '$.icao') AS arrival_icao FROM (
        SELECT city_name, fetched_at, unnest(json_extract(body, '$.items[*]')) AS e FROM u
        WHERE json_type(body, '$.items') = 'ARRAY') u JOIN l USING (city_name, fetched_at)
      WHERE json_extract_string(e, '$.icao') IS NOT NULL AND json_extract_string(e, '$.icao') <> '')
SELECT i.arrival_icao, max(c.city_id) AS city_id FROM i JOIN city c USING (city_name)
WHERE c.city_id IS NOT NULL GROUP BY i.arrival_icao
"""
