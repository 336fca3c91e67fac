"""Lookups in time without a range limit: the nearest known UTC offset, and counts of events in windows.

Neither pairs rows with rows. The nearest known offset only changes half-way between two known times that differ, so
an airport has few spans of one offset, and a time finds its span by its day. A count in a window is the difference of two running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import epoch_micros, to_utc
from landfall.operators.sizing import broadcast_if_small

MINUTE, DAY = 60_000_000, 86_400_000_000


def offset_spans(known: DataFrame) -> DataFrame:
    """Spans of local time in which an airport's nearest known offset is the same: arrival_icao, utc_offset_minutes, after, until.

    ``known`` has arrival_icao, arrival_time and utc_offset_minutes. At equal distance the earlier time counts, then the smaller
    offset. ``after`` (not included) and ``until`` are in half microseconds, as spans end half-way between two times; NULL means without end.
    Known times have whole minutes, so the times of one airport that a task orders are bounded by the span of the feed.
    """
    times = known.groupBy("arrival_icao", epoch_micros(F.col("arrival_time")).alias("at")).agg(F.min("utc_offset_minutes").alias("utc_offset_minutes"))
    order = Window.partitionBy("arrival_icao").orderBy("at")
    before = times.withColumn("_before", F.lag("at").over(order)).withColumn("_offset", F.lag("utc_offset_minutes").over(order))
    changes = before.where(F.col("_before").isNull() | (F.col("_offset") != F.col("utc_offset_minutes")))
    spans = changes.withColumn("after", F.col("_before") + F.col("at"))
    return spans.select("arrival_icao", "utc_offset_minutes", "after", F.lead("after").over(order).alias("until"))


def with_known_offset(flight: DataFrame, known: DataFrame) -> DataFrame:
    """Each flight with ``utc_offset_minutes``, that of its airport's known arrival nearest in time, and ``found_utc``; NULL without any.

    Spans are cut by the days on which there are flights, so that a busy airport is dealt over its days.
    """
    day = F.unix_date(F.to_date("arrival_time"))
    low, high = flight.select(F.min(day)).scalar(), flight.select(F.max(day)).scalar()
    first = F.greatest(low, F.coalesce(F.floor(F.col("after") / (2 * DAY)).cast("int"), low))
    last = F.least(high, F.coalesce(F.floor(F.col("until") / (2 * DAY)).cast("int"), high))
    days = offset_spans(known).select("*", first.alias("_first"), last.alias("_last")).where("_first <= _last")
    days = days.select(F.col("arrival_icao").alias("_icao"), "utc_offset_minutes", "after", "until", F.explode(F.sequence("_first", "_last")).alias("_day"))
    at = 2 * epoch_micros(F.col("arrival_time"))
    inside = (F.col("after").isNull() | (at > F.col("after"))) & (F.col("until").isNull() | (at <= F.col("until")))
    found = flight.join(broadcast_if_small(days), (F.col("arrival_icao") == F.col("_icao")) & (day == F.col("_day")) & inside, "left")
    utc = to_utc(F.col("arrival_time"), F.col("utc_offset_minutes"))
    return found.select(*flight.columns, "utc_offset_minutes", utc.alias("found_utc"))


def counts_around(events: DataFrame, slots: DataFrame, key: str, minutes: int) -> DataFrame:
    """For each (``key``, at) of ``slots`` the number of ``events`` of that key later than ``at - minutes`` and up to ``at + minutes``.

    Both tables have ``key`` and ``at`` (microseconds). Running counts restart each day and the days before are added,
    so that a busy key is dealt over its days.
    """
    reach = minutes * MINUTE
    ends = F.explode(F.array(*(F.struct(F.lit(sign).alias("sign"), (F.col("at") + sign * reach).alias("time")) for sign in (1, -1)))).alias("end")
    asked = slots.select(key, "at").distinct().select(key, "at", ends).select(key, F.col("end.time").alias("time"), "at", F.col("end.sign").alias("sign"), F.lit(0).alias("n"))
    counted = events.groupBy(key, F.col("at").alias("time")).agg(F.count(F.lit(1)).alias("n"))
    both = asked.unionByName(counted, allowMissingColumns=True).withColumn("day", F.floor(F.col("time") / DAY))
    within = F.sum("n").over(Window.partitionBy(key, "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    days = both.groupBy(key, "day").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(key, "day", F.coalesce(before, F.lit(0)).alias("before"))
    running = both.withColumn("within", within).where("sign is not null").join(days, [key, "day"])
    return running.groupBy(key, "at").agg(F.sum(F.col("sign") * (F.col("before") + F.col("within"))).alias("n"))
