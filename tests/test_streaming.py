"""Streams equal their batch counterparts, whatever the batching, and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir
from landfall.plans import loads
from landfall.sources.tables import Warehouse, read_stored
from landfall.streaming import loads as sloads
from landfall.streaming import monitors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_weather_equals_batch_load(spark, folder):
    root = data_dir(folder)
    assert_same(sloads.stream_weather(spark, root), loads.LOAD_WEATHER_SQL, root, ignore=("weather_id",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_flights_equals_batch_load(spark, folder):
    root = data_dir(folder)
    assert_same(sloads.stream_flights(spark, root), loads.LOAD_FLIGHTS_SQL, root, ignore=("flight_id",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_monitors(spark, folder):
    root = data_dir(folder)
    assert_same(monitors.stream_reply_status(spark, root), monitors.STREAM_REPLY_STATUS_SQL, root)
    assert_same(monitors.stream_arrivals_per_slot(spark, root), monitors.STREAM_ARRIVALS_PER_SLOT_SQL, root)
    assert_same(monitors.stream_flight_weather(spark, root), monitors.STREAM_FLIGHT_WEATHER_SQL, root)


def _land_in_parts(root: str, feed: str, parts: int) -> tuple[str, list[str]]:
    """Copies a feed into a new landing folder as ``parts`` files, in landing order."""
    table = pq.read_table(os.path.join(root, f"{feed}.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{feed}-{i:03d}.parquet"
        names.append(name)
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f".{name}"))
    return landing, names


def _publish(landing: str, names: list[str]) -> None:
    for name in names:
        os.rename(os.path.join(landing, f".{name}"), os.path.join(landing, name))


def test_streams_resume_after_a_stop(spark):
    root = data_dir("sf0.01")
    wh = Warehouse.scratch(spark, root, "test-stream-restart")
    landing, names = _land_in_parts(root, "arrival_replies", 5)
    _publish(landing, names[:2])
    sloads.stream_flights_into(wh, landing, "arrival_replies-*.parquet", max_files_per_batch=1)
    for stream in (monitors.stream_arrivals_into, monitors.stream_arrival_weather_into):
        stream(wh, landing, "arrival_replies-*.parquet", max_files_per_batch=1)
    _publish(landing, names[2:])
    flights = sloads.stream_flights_into(wh, landing, "arrival_replies-*.parquet", max_files_per_batch=2)
    for stream in (monitors.stream_arrivals_into, monitors.stream_arrival_weather_into):
        stream(wh, landing, "arrival_replies-*.parquet", max_files_per_batch=2)
    assert_same(flights.select(*loads.FLIGHT_COLUMNS), loads.LOAD_FLIGHTS_SQL, root, ignore=("flight_id",))
    pairs = monitors.current_arrival_weather(wh).select(*monitors.PAIR_COLUMNS)
    assert_same(pairs, monitors.STREAM_FLIGHT_WEATHER_SQL, root)
    assert_same(monitors.current_arrivals_per_slot(wh), monitors.STREAM_ARRIVALS_PER_SLOT_SQL, root)
    # a batch applied again (as after a crash before its commit) changes nothing
    versions = len(wh.versions("flight"))
    batch = wh.versions("flight")[-1].batch
    apply = sloads._once_per_batch(wh, "flight", lambda b, bid: loads.load_flights_into(wh, b, bid, skip_seen=True))
    apply(spark.read.parquet(os.path.join(landing, names[-1])), batch)
    assert len(wh.versions("flight")) == versions


def test_stream_reads_a_feed_stored_as_part_files(spark, sf001, tmp_path):
    feed = read_stored(spark, sf001, "arrival_replies")
    feed.repartition(3).write.parquet(f"{tmp_path}/arrival_replies.parquet")
    for root in (str(tmp_path), sf001):
        stream = sloads.feed_stream(spark, root, "arrival_replies")
        query = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("landed").count() == feed.count()


def test_second_load_builds_on_the_first(spark, sf001, tmp_path):
    first = loads.load_weather(spark, sf001, store=str(tmp_path)).count()
    again = loads.load_weather(spark, sf001, store=str(tmp_path))
    assert again.count() == first == again.select("weather_id").distinct().count()


def test_replies_a_microsecond_apart_are_two(spark, sf001):
    reply = spark.createDataFrame(spark.read.parquet(f"{sf001}/arrival_replies.parquet").limit(1).collect(), spark.read.parquet(f"{sf001}/arrival_replies.parquet").schema)
    later = reply.withColumn("fetched_at", F.expr("fetched_at + interval 1 microsecond"))
    counts = monitors.reply_status_counts({"arrival_replies": reply.union(later).union(reply)})
    assert [r["replies"] for r in counts.collect()] == [2]
