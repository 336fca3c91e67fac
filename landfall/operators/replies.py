"""Landed HTTP replies: de-duplication, classification and flattening to typed rows.

Bodies are parsed with ``try_parse_json`` into a VARIANT where they are
read. Unlike ``from_json`` this keeps an absent key (SQL NULL) apart from a
JSON null (a variant null), rejects invalid JSON outright, and lets each
element of a reply be addressed by path. Bodies are never shuffled: a reply
landed twice is recognised by a SHA-256 digest of its row, and flattened
elements are de-duplicated on (digest, position) as small typed rows. Every
flattening keeps the reply's request key, ``fetched_at`` and the element
position, so "last wins" rules downstream have an explicit order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.times import local_wall_clock, parse_forecast_time, to_utc, utc_offset_minutes

JSON_FEEDS = {"forecast_replies", "airport_replies", "arrival_replies"}


REPLY = "_reply"
DOC = "_doc"
_END = "end of reply"


def reply_digest(replies: DataFrame) -> Column:
    """SHA-256 of a landed row (every column): rows equal in all columns are one reply.

    Times count in microseconds, as JSON would cut them to milliseconds.
    """
    exact = {"timestamp": F.unix_micros, "timestamp_ntz": lambda c: F.col(c).cast("string")}
    return F.sha2(F.to_json(F.struct(*[exact.get(t, F.col)(c).alias(c) for c, t in replies.dtypes])), 256)


def _vget(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def parsed(body: Column) -> Column:
    """The body as VARIANT, NULL unless all of it is one JSON value. Of a repeated key the last value counts.

    The parser stops after the first value; inside a list that ends in a mark, text after the body shows.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))
    whole = (_vget(listed, "$[1]", "string") == _END) & _vget(listed, "$[2]", "variant").isNull()
    return F.when(whole, _vget(listed, "$[0]", "variant"))


def outcome_of(feed: str, status: Column, doc: Column | None) -> Column:
    """Outcome from the status and the parsed body (``doc``, NULL when the body is not JSON)."""
    o = F.when(status != 200, "http_error")
    if feed in JSON_FEEDS:
        o = o.when(doc.isNull(), "bad_json")
        if feed == "forecast_replies":
            o = o.when(_vget(doc, "$.list", "array<variant>").isNull(), "no_list")
    return o.otherwise("ok")


def outcome(feed: str, status: Column, body: Column) -> Column:
    """``http_error`` (status not 200), ``bad_json``, ``no_list`` (forecast without an array list) or ``ok``."""
    return outcome_of(feed, status, parsed(body) if feed in JSON_FEEDS else None)


def classified(replies: DataFrame, feed: str) -> DataFrame:
    """Distinct replies of one feed (every column but the body) with ``outcome`` and ``copies``.

    Each landed row is classified where it is read; the de-duplication then
    groups on the envelope and the body's digest, so no body is shuffled.
    """
    envelope = [c for c in replies.columns if c != "body"]
    tagged = replies.select(
        *envelope, reply_digest(replies).alias(REPLY), outcome(feed, F.col("status"), F.col("body")).alias("outcome")
    )
    return tagged.groupBy(*envelope, REPLY, "outcome").agg(F.count(F.lit(1)).alias("copies")).drop(REPLY)


def usable(replies: DataFrame, feed: str) -> DataFrame:
    """Distinct usable replies (outcome ``ok``), each once, without their bodies."""
    return classified(replies, feed).where(F.col("outcome") == "ok")


def usable_rows(replies: DataFrame, feed: str) -> DataFrame:
    """Usable landed rows, not de-duplicated, with the parsed body (``_doc``) and the reply digest."""
    return (
        replies.withColumn(REPLY, reply_digest(replies))
        .withColumn(DOC, parsed(F.col("body")))
        .where(outcome_of(feed, F.col("status"), F.col(DOC)) == "ok")
    )


def _listed(replies: DataFrame, feed: str, path: str, failed: bool) -> DataFrame:
    """One row per element (``position``, ``e``) of the array at ``path`` of every usable reply. With ``failed``,
    rows also have the reply's status and outcome, and a reply that can't be used is one row without an element."""
    key = schemas.FEED_KEYS[feed][1]
    elements = _vget(F.col(DOC), path, "array<variant>")
    if not failed:
        return usable_rows(replies, feed).select(key, "fetched_at", REPLY, F.posexplode(elements).alias("position", "e"))
    read = replies.withColumn(REPLY, reply_digest(replies)).withColumn(DOC, parsed(F.col("body")))
    read = read.withColumn("outcome", outcome_of(feed, F.col("status"), F.col(DOC)))
    found = F.posexplode_outer(F.when(F.col("outcome") == "ok", elements)).alias("position", "e")
    rows = read.select(key, "fetched_at", REPLY, "status", "outcome", found)
    return rows.where((F.col("outcome") != "ok") | F.col("position").isNotNull())


def _once_per_reply(elements: DataFrame, dedupe: bool, failed: bool = False, digest: bool = False) -> DataFrame:
    """Elements of a reply landed twice count once: distinct on (reply digest, element columns),
    a hash aggregation over small typed rows. With ``failed``, ``copies`` says how often each landed.
    The reply digest stays only with ``digest``."""
    if failed:
        elements = elements.groupBy(*elements.columns).agg(F.count(F.lit(1)).alias("copies"))
    elif dedupe:
        elements = elements.distinct()
    return elements if digest else elements.drop(REPLY)


def reply_summary(replies: DataFrame, feed: str) -> DataFrame:
    """feed, request_key (as text), fetched_at, status, outcome, copies."""
    label, key = schemas.FEED_KEYS[feed]
    c = replies if "outcome" in replies.columns else classified(replies, feed)
    return c.select(
        F.lit(label).alias("feed"),
        F.col(key).cast("string").alias("request_key"),
        "fetched_at",
        "status",
        "outcome",
        "copies",
    )


def all_reply_summaries(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [reply_summary(df, name) for name, df in feeds.items()])


# -- forecasts -------------------------------------------------------------------------


def forecast_elements(replies: DataFrame, dedupe: bool = True, failed: bool = False, digest: bool = False) -> DataFrame:
    """Every block of every usable forecast reply, typed, with ``reject_reason`` (NULL if it loads).

    Reasons: ``bad_time`` (dt_txt absent or not ``yyyy-MM-dd HH:mm:ss``) wins
    over ``empty_weather`` (weather absent or an empty array). Each landed row
    is parsed in place; a reply landed twice counts once. ``failed`` adds the replies that can't be
    used, as rows whose ``outcome`` isn't ``ok``, so that one parse serves a load and its quarantine.
    ``digest`` keeps the digest of the reply that each block came in.
    """
    blocks = _listed(replies, "forecast_replies", "$.list", failed)
    e = F.col("e")
    weather = _vget(e, "$.weather", "array<variant>")
    forecast_time = parse_forecast_time(_vget(e, "$.dt_txt", "string"))
    reason = F.when(forecast_time.isNull(), "bad_time").when(
        weather.isNull() | (F.size(weather) == 0), "empty_weather"
    )
    typed = blocks.select(
        "city_id",
        "fetched_at",
        REPLY,
        *(["status", "outcome"] if failed else []),
        F.col("position").cast("int").alias("position"),
        forecast_time.alias("forecast_time"),
        _vget(e, "$.weather[0].description", "string").alias("outlook"),
        _vget(e, "$.main.temp", "double").alias("temperature"),
        _vget(e, "$.main.feels_like", "double").alias("feels_like"),
        _vget(e, "$.wind.speed", "double").alias("wind_speed"),
        _vget(e, "$.pop", "double").alias("rain_prob"),
        reason.alias("reject_reason"),
    )
    return _once_per_reply(typed, dedupe, failed, digest)


FORECAST_COLUMNS = [
    "city_id",
    "fetched_at",
    "position",
    "forecast_time",
    "outlook",
    "temperature",
    "feels_like",
    "wind_speed",
    "rain_prob",
]


def flatten_forecasts(replies: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per loadable block of every usable forecast reply; ``dedupe=False`` keeps those of a
    reply landed twice twice, which saves a shuffle where repeats don't matter."""
    return forecast_elements(replies, dedupe).where(F.col("reject_reason").isNull()).select(*FORECAST_COLUMNS)


# -- airport search --------------------------------------------------------------------


def flatten_airport_search(replies: DataFrame) -> DataFrame:
    """(city_name, fetched_at, position, arrival_icao) per item with a present, non-empty code."""
    u = usable_rows(replies, "airport_replies")
    items = u.select(
        "city_name",
        "fetched_at",
        REPLY,
        F.posexplode(_vget(F.col(DOC), "$.items", "array<variant>")).alias("position", "e"),
    )
    code = _vget(F.col("e"), "$.icao", "string")
    typed = items.where(code.isNotNull() & (code != "")).select(
        "city_name", "fetched_at", REPLY, F.col("position").cast("int").alias("position"), code.alias("arrival_icao")
    )
    return _once_per_reply(typed, True)


# -- arrivals --------------------------------------------------------------------------


def departure_code(e: Column) -> Column:
    """departure.airport.icao; 'N/D' when departure, airport or icao is absent or a parent is null;
    NULL when icao itself is JSON null."""
    v = _vget(e, "$.departure.airport.icao", "variant")
    return F.when(v.isNull(), F.lit("N/D")).when(F.is_variant_null(v), F.lit(None)).otherwise(
        _vget(v, "$", "string")
    )


def arrival_elements(replies: DataFrame, dedupe: bool = True, failed: bool = False, digest: bool = False) -> DataFrame:
    """Every element of every usable arrivals reply, typed, with ``reject_reason``:
    ``no_time`` (scheduled local time absent or null) or ``bad_time`` (not
    ``yyyy-MM-dd HH:mm`` plus ``±hh:mm`` or ``Z``). ``dedupe=False`` keeps a
    reply landed twice as two rows. ``failed`` and ``digest`` work as in :func:`forecast_elements`."""
    elems = _listed(replies, "arrival_replies", "$.arrivals", failed)
    e = F.col("e")
    local = _vget(e, "$.arrival.scheduledTime.local", "string")
    wall = local_wall_clock(local)
    offset = utc_offset_minutes(local)
    reason = F.when(local.isNull(), "no_time").when(wall.isNull() | offset.isNull(), "bad_time")
    typed = elems.select(
        "arrival_icao",
        "fetched_at",
        REPLY,
        *(["status", "outcome"] if failed else []),
        F.col("position").cast("int").alias("position"),
        _vget(e, "$.number", "string").alias("flight_num"),
        departure_code(e).alias("departure_icao"),
        wall.alias("arrival_time"),
        offset.alias("utc_offset_minutes"),
        to_utc(wall, offset).alias("arrival_time_utc"),
        reason.alias("reject_reason"),
    )
    return _once_per_reply(typed, dedupe, failed, digest)


ARRIVAL_COLUMNS = [
    "arrival_icao",
    "fetched_at",
    "position",
    "flight_num",
    "departure_icao",
    "arrival_time",
    "utc_offset_minutes",
    "arrival_time_utc",
]


def flatten_arrivals(replies: DataFrame) -> DataFrame:
    """One typed row per loadable element of every usable arrivals reply."""
    return arrival_elements(replies).where(F.col("reject_reason").isNull()).select(*ARRIVAL_COLUMNS)


def element_rejects(forecast_replies: DataFrame, arrival_replies: DataFrame) -> DataFrame:
    """Elements of usable replies that cannot be loaded, with the reason."""
    f = forecast_elements(forecast_replies).where(F.col("reject_reason").isNotNull()).select(
        F.lit("forecast").alias("feed"),
        F.col("city_id").cast("string").alias("request_key"),
        "fetched_at",
        "position",
        F.col("reject_reason").alias("reason"),
    )
    a = arrival_elements(arrival_replies).where(F.col("reject_reason").isNotNull()).select(
        F.lit("arrival").alias("feed"),
        F.col("arrival_icao").alias("request_key"),
        "fetched_at",
        "position",
        F.col("reject_reason").alias("reason"),
    )
    return f.unionByName(a)


# -- last wins -------------------------------------------------------------------------


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], keep_null_keys: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    A hash aggregation over a (order..., row) struct, pre-aggregated on the
    map side, so a hot key never lands whole in one task. Rows with a NULL
    key part are dropped, or all kept when ``keep_null_keys`` (a NULL never
    collides with anything, not even another NULL).
    """
    others = [c for c in df.columns if c not in keys]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = df.where(~null_key)
    best = keyed.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in others])).alias("_b"))
    picked = best.select(*keys, *[F.col(f"_b._v_{c}").alias(c) for c in others]).select(*df.columns)
    if keep_null_keys:
        return picked.unionByName(df.where(null_key))
    return picked
