"""Streaming monitors over the landed feeds.

* ``stream_reply_status`` keeps running counts per feed, hour and outcome
  with Spark's own streaming state: a de-duplication on a reply digest
  (so state holds 32 bytes per reply, not its body) feeding an aggregation,
  emitted in complete mode. No watermark: late replies count in their own
  hour and are never dropped.
* ``stream_arrivals_per_slot`` and ``stream_flight_weather`` need "latest
  reply wins" per flight key, which can move a flight to another window or
  replace its pairs. Each micro-batch appends its own newest elements (and
  their pairs) to a log tagged with the batch id, so its work follows the
  batch; readers reduce the log to the newest element per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.times import floor_time
from landfall.operators import bandjoin, replies
from landfall.plans.feeds import FLATTEN_ARRIVALS_SQL, FLIGHT_WEATHER_UTC_SQL
from landfall.sources.tables import Warehouse
from landfall.streaming.loads import feed_stream, run_until_caught_up

ARRIVAL_KEY = ["flight_num", "arrival_time", "arrival_icao"]
ELEMENT_ID = ["arrival_icao", "fetched_at", "position"]


# -- reply status ----------------------------------------------------------------------


def _status_rows(stream: DataFrame, feed: str) -> DataFrame:
    label, key = schemas.FEED_KEYS[feed]
    return stream.select(
        F.lit(label).alias("feed"),
        F.col(key).cast("string").alias("request_key"),
        "fetched_at",
        replies.outcome(feed, F.col("status"), F.col("body")).alias("outcome"),
        replies.reply_digest(stream).alias("reply_digest"),
    )


def reply_status_counts(streams: dict[str, DataFrame]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [_status_rows(s, feed) for feed, s in streams.items()])
    unique = rows.dropDuplicates(["feed", "reply_digest"])
    return unique.groupBy("feed", floor_time(F.col("fetched_at"), 3600).alias("fetch_hour"), "outcome").agg(
        F.count(F.lit(1)).alias("replies")
    )


def stream_reply_status_into(wh: Warehouse, folder: str, patterns: dict[str, str] | None = None) -> DataFrame:
    spark = wh.spark
    patterns = patterns or {}
    streams = {feed: feed_stream(spark, folder, feed, patterns.get(feed)) for feed in schemas.FEEDS}

    def publish(counts: DataFrame, batch_id: int) -> None:
        if not wh.has_batch("reply_status", batch_id):
            wh.write("reply_status", counts, batch=batch_id)

    query = (
        reply_status_counts(streams)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{wh.store}/_checkpoints/stream_reply_status")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read("reply_status")


def stream_reply_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Running counts of landed replies per feed, hour and outcome, over the feeds under ``root``."""
    wh = Warehouse.open(spark, root, "stream_reply_status", store)
    return stream_reply_status_into(wh, root).select("feed", "fetch_hour", "outcome", "replies")


# -- latest arrivals -------------------------------------------------------------------

PAIR_COLUMNS = [
    "arrival_icao", "fetched_at", "position", "flight_num", "arrival_time_utc",
    "city_id", "forecast_time", "outlook", "temperature", "rain_prob",
]
ARRIVAL_LOG_SCHEMA = (
    "arrival_icao string, fetched_at timestamp_ntz, position int, flight_num string, departure_icao string, "
    "arrival_time timestamp_ntz, utc_offset_minutes int, arrival_time_utc timestamp_ntz, batch long"
)


def _log_arrivals(wh: Warehouse, stream: DataFrame, log: str, more=lambda newest: {}) -> None:
    """Appends each micro-batch's newest element per flight key to ``log``, with the tables that ``more`` makes of them."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if wh.has_batch(log, batch_id):
            return
        parsed = replies.flatten_arrivals(batch).persist()
        try:
            newest = replies.latest_per_key(parsed, ARRIVAL_KEY, ["fetched_at", "position"], keep_null_keys=True)
            newest = newest.withColumn("batch", F.lit(batch_id).cast("long"))
            wh.write_together({**more(newest), log: newest}, batch=batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(stream, apply, f"{wh.store}/_checkpoints/{log}")


def stream_arrivals_into(
    wh: Warehouse, folder: str, pattern: str | None = None, max_files_per_batch: int | None = None
) -> None:
    """Streams arrival replies into ``arrival_log``."""
    _log_arrivals(wh, feed_stream(wh.spark, folder, "arrival_replies", pattern, max_files_per_batch), "arrival_log")


def stream_arrival_weather_into(
    wh: Warehouse,
    folder: str,
    pattern: str | None = None,
    max_files_per_batch: int | None = None,
    tolerance_minutes: int = 90,
) -> None:
    """Streams arrival replies into ``paired_arrival_log``, and their forecasts on UTC time into ``arrival_weather_log``."""
    airports, weather = wh.read("airports"), wh.read("weather")

    def pairs(newest: DataFrame) -> dict[str, DataFrame]:
        arrivals = newest.select(*PAIR_COLUMNS[:5], "batch")
        found = bandjoin.flight_weather(arrivals, airports, weather, tolerance_minutes, time_col="arrival_time_utc")
        return {"arrival_weather_log": found.select(*PAIR_COLUMNS, "batch")}

    stream = feed_stream(wh.spark, folder, "arrival_replies", pattern, max_files_per_batch)
    _log_arrivals(wh, stream, "paired_arrival_log", pairs)


def current_arrivals(wh: Warehouse, log: str = "arrival_log") -> DataFrame:
    """The arrivals that count now: the newest element per flight key over all batches. Those without a number all
    count, once each however often their reply landed."""
    rows = wh.read_all(log)
    if rows is None:
        return wh.spark.createDataFrame([], ARRIVAL_LOG_SCHEMA)
    numbered = replies.latest_per_key(rows, ARRIVAL_KEY, ["fetched_at", "position", "batch"])
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in ARRIVAL_KEY])
    others = rows.where(no_key).groupBy(*replies.ARRIVAL_COLUMNS).agg(F.max("batch").alias("batch"))
    return numbered.unionByName(others)


def current_arrival_weather(wh: Warehouse) -> DataFrame:
    """Pairs of the arrivals that count now, each as written by the batch that brought the arrival."""
    pairs, now = wh.read_all("arrival_weather_log"), current_arrivals(wh, "paired_arrival_log")
    if pairs is None:
        return now.select(*PAIR_COLUMNS[:5]).join(wh.read("weather"), F.lit(False)).select(*PAIR_COLUMNS)
    return pairs.join(now, [*ELEMENT_ID, "batch"], "left_semi").select(*PAIR_COLUMNS)


def current_arrivals_per_slot(wh: Warehouse) -> DataFrame:
    """Arrivals that count now, per airport and 3-hour UTC window."""
    timed = current_arrivals(wh).where(F.col("arrival_time_utc").isNotNull())
    window = floor_time(F.col("arrival_time_utc"), 3 * 3600).alias("window_start")
    return timed.groupBy("arrival_icao", window).agg(F.count(F.lit(1)).alias("arrivals"))


def stream_arrivals_per_slot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Expected arrivals per airport and 3-hour UTC window, from the arrival replies streamed under ``root``."""
    wh = Warehouse.open(spark, root, "stream_arrivals_per_slot", store)
    stream_arrivals_into(wh, root)
    return current_arrivals_per_slot(wh)


def stream_flight_weather(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Arrivals streamed from the replies under ``root`` paired with forecasts on UTC time."""
    wh = Warehouse.open(spark, root, "stream_flight_weather", store)
    stream_arrival_weather_into(wh, root)
    return current_arrival_weather(wh)


STREAM_REPLY_STATUS_SQL = """
WITH r AS (
  SELECT 'forecast' AS feed, fetched_at, CASE WHEN status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN coalesce(json_type(body, '$.list'), '') <> 'ARRAY' THEN 'no_list' ELSE 'ok' END AS outcome
  FROM (SELECT DISTINCT * FROM forecast_replies)
  UNION ALL SELECT 'airport', fetched_at, CASE WHEN status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'ok' END
  FROM (SELECT DISTINCT * FROM airport_replies)
  UNION ALL SELECT 'arrival', fetched_at, CASE WHEN status <> 200 THEN 'http_error' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'ok' END
  FROM (SELECT DISTINCT * FROM arrival_replies)
  UNION ALL SELECT 'page', fetched_at, CASE WHEN status <> 200 THEN 'http_error' ELSE 'ok' END
  FROM (SELECT DISTINCT * FROM city_pages))
SELECT feed, date_trunc('hour', fetched_at) AS fetch_hour, outcome, count(*) AS replies FROM r GROUP BY ALL
"""

STREAM_ARRIVALS_PER_SLOT_SQL = f"""
WITH a AS (
  SELECT * FROM ({FLATTEN_ARRIVALS_SQL}) WHERE flight_num IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_num, arrival_time, arrival_icao
                                 ORDER BY fetched_at DESC, position DESC) AS rn
    FROM ({FLATTEN_ARRIVALS_SQL}) WHERE flight_num IS NOT NULL) WHERE rn = 1)
SELECT arrival_icao, time_bucket(INTERVAL 3 HOUR, arrival_time_utc) AS window_start, count(*) AS arrivals
FROM a WHERE arrival_time_utc IS NOT NULL GROUP BY ALL
"""

STREAM_FLIGHT_WEATHER_SQL = FLIGHT_WEATHER_UTC_SQL
