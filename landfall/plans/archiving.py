"""Landed replies that no load takes anything from any more, moved out of the feeds.

Feeds only grow, and every load reads them whole. Most replies are soon outdone by newer ones. A reply is
live while a load over the whole feeds still takes something from it; all others are spent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import replies
from landfall.operators.sizing import broadcast_if_small
from landfall.plans.feeds import CLASSIFY_REPLIES_SQL, FLATTEN_ARRIVALS_SQL, LATEST_FORECASTS_SQL
from landfall.plans.loads import FLIGHT_KEY, WEATHER_KEY
from landfall.session import materialize
from landfall.sources.tables import Warehouse

#: Where a landed row stands, so that one of several equal replies can be picked without moving bodies.
PLACE = ["_file", "_row"]
STATES = "reply_states"


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows with the greatest ``order`` values of their key; all of them, if several tie."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    return rows.join(best, keys).where(F.struct(*order).eqNullSafe(F.col("_best"))).drop("_best")


def live_replies(feed: str, landed: DataFrame) -> DataFrame:
    """The digests of the replies in ``landed`` that loads still take something from."""
    if feed == "forecast_replies":
        blocks = replies.forecast_elements(landed, dedupe=False, digest=True).where(F.col("reject_reason").isNull())
        live = newest(materialize(blocks.select(*WEATHER_KEY, "fetched_at", "position", replies.REPLY)), WEATHER_KEY, ["fetched_at", "position"])
    elif feed == "arrival_replies":
        arrivals = replies.arrival_elements(landed, dedupe=False, digest=True).where(F.col("reject_reason").isNull())
        arrivals = materialize(arrivals.select(*FLIGHT_KEY, "fetched_at", "position", replies.REPLY))
        # Arrivals without a number never replace each other: all of them load.
        unnumbered = arrivals.where(F.col("flight_num").isNull())
        live = newest(arrivals.where(F.col("flight_num").isNotNull()), FLIGHT_KEY, ["fetched_at", "position"]).unionByName(unnumbered)
    elif feed == "airport_replies":
        live = newest(replies.usable_rows(landed, feed).select("city_name", "fetched_at", replies.REPLY), ["city_name"], ["fetched_at"])
    else:
        pages = landed.select("city_name", "fetched_at", F.coalesce(F.col("status") == 200, F.lit(False)).alias("_ok"), replies.reply_digest(landed).alias(replies.REPLY))
        live = newest(pages, ["city_name"], ["_ok", "fetched_at"])
    return live.select(replies.REPLY).distinct()


def reply_states(feed: str, landed: DataFrame) -> DataFrame:
    """One row per different reply: what it answers, how often it landed, where it first stands, and whether it is live."""
    label, key = schemas.FEED_KEYS[feed]
    rows = landed.select(
        F.col(key).cast("string").alias("request_key"),
        "fetched_at",
        "status",
        replies.reply_digest(landed).alias(replies.REPLY),
        F.struct(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")).alias("_place"),
    )
    each = rows.groupBy("request_key", "fetched_at", "status", replies.REPLY).agg(F.count(F.lit(1)).alias("copies"), F.min("_place").alias("_place"))
    live = live_replies(feed, landed).withColumn("live", F.lit(True))
    return each.join(live, replies.REPLY, "left").select(
        F.lit(label).alias("feed"), "request_key", "fetched_at", "status", "copies", F.coalesce("live", F.lit(False)).alias("live"), "_place.*"
    )


def archive_spent_replies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every landed reply once, and whether it is live.

    Each feed is written anew to the store with its live replies, once each, and its spent ones go to ``archived_<feed>``. All
    of them count as one change, so a run that fails leaves the feeds as they were; those under ``root`` are never touched. A
    further run on the same store works on what the last one left. Loads give the same tables from the new feeds as from the old.
    """
    wh = Warehouse.open(spark, root, "archive_spent_replies", store)
    feeds = {name: wh.read(name) for name in schemas.FEEDS}
    states = wh.write(STATES, reduce(DataFrame.unionByName, (reply_states(name, landed) for name, landed in feeds.items())))
    changed = {}
    for name, landed in feeds.items():
        placed = landed.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        for target, live in ((name, True), (f"archived_{name}", False)):
            chosen = states.where((F.col("feed") == schemas.FEED_KEYS[name][0]) & (F.col("live") == live)).select(*PLACE)
            changed[target] = placed.join(broadcast_if_small(chosen), PLACE, "left_semi").select(*landed.columns)
    wh.write_together(changed)
    return states.drop(*PLACE)


#: Replies are told apart by request and fetch time here.
ARCHIVE_SPENT_REPLIES_SQL = f"""
WITH c AS ({CLASSIFY_REPLIES_SQL}),
l AS (
  SELECT 'forecast' AS feed, CAST(city_id AS VARCHAR) AS request_key, fetched_at FROM ({LATEST_FORECASTS_SQL})
  UNION SELECT 'arrival', arrival_icao, fetched_at FROM (
    SELECT *, rank() OVER (PARTITION BY flight_num, arrival_time, arrival_icao ORDER BY fetched_at DESC, position DESC) AS place
    FROM ({FLATTEN_ARRIVALS_SQL})) WHERE flight_num IS NULL OR place = 1
  UNION SELECT feed, request_key, max(fetched_at) FROM c WHERE feed = 'airport' AND outcome = 'ok' GROUP BY ALL
  UNION SELECT feed, request_key, coalesce(max(fetched_at) FILTER (WHERE status = 200), max(fetched_at)) FROM c WHERE feed = 'page' GROUP BY ALL)
SELECT c.feed, c.request_key, c.fetched_at, c.status, c.copies, l.feed IS NOT NULL AS live
FROM c LEFT JOIN l ON c.feed = l.feed AND c.request_key = l.request_key AND c.fetched_at = l.fetched_at
"""
