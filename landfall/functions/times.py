"""Time expressions. Everything stays in ``timestamp_ntz``: stored times carry no zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Forecast block times: yyyy-MM-dd HH:mm:ss, no zone.
FORECAST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Scheduled local arrival times: yyyy-MM-dd HH:mm followed by ±hh:mm or Z.
LOCAL_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp.

    Built from the calendar day and the wall-clock fields, which carry no
    zone; ``timestamp_diff`` would first cast to a zoned timestamp in the
    session zone and shift across daylight-saving changes.
    """
    day = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated towards zero (negative when ``end`` is earlier)."""
    diff = epoch_micros(end) - epoch_micros(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / F.lit(60_000_000))).cast("long")


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), ts)


def parse_forecast_time(s: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; NULL for any other form or an impossible date."""
    return F.when(s.rlike(FORECAST_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def local_wall_clock(s: Column) -> Column:
    """The wall-clock part of ``yyyy-MM-dd HH:mm±hh:mm``; the offset is dropped, not applied."""
    return F.when(s.rlike(LOCAL_TIME_PATTERN), F.regexp_extract(s, LOCAL_TIME_PATTERN, 1).try_cast("timestamp_ntz"))


def utc_offset_minutes(s: Column) -> Column:
    """The offset of ``yyyy-MM-dd HH:mm±hh:mm`` in minutes east of UTC (``Z`` is 0)."""
    suffix = F.regexp_extract(s, LOCAL_TIME_PATTERN, 2)
    hours = F.substring(suffix, 2, 2).try_cast("int")
    mins = F.substring(suffix, 5, 2).try_cast("int")
    signed = F.when(F.substring(suffix, 1, 1) == "-", -1).otherwise(1) * (hours * 60 + mins)
    return F.when(~s.rlike(LOCAL_TIME_PATTERN), None).when(suffix == "Z", 0).otherwise(signed).cast("int")


def to_utc(wall: Column, offset_minutes: Column) -> Column:
    return add_minutes(wall, -offset_minutes)


def floor_time(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since midnight 1970-01-01 (no zone)."""
    step = seconds * 1_000_000
    micros = F.floor(epoch_micros(ts) / F.lit(step)).cast("long") * F.lit(step)
    return F.timestamp_add("MICROSECOND", micros, _epoch())
