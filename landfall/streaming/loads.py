"""Streaming loads: forecast and arrival replies into the stored tables as they land.

A file stream over the landing folder feeds ``foreachBatch``; each
micro-batch is applied with the same code as the batch loads and written
as a new complete table version tagged with its batch id. Exactly-once:

* the stream's checkpoint records which files each batch read, so a
  restart resumes after the last committed batch;
* a batch replayed after a crash (written but not yet committed) finds its
  batch id on a table version and is skipped;
* rows remember the reply element that wrote them, and a key is only
  overwritten by a strictly newer element, so late replies never undo
  newer data and a reply landing twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.plans import loads
from landfall.sources.tables import Warehouse


def feed_stream(
    spark: SparkSession, folder: str, feed: str, pattern: str | None = None, max_files_per_batch: int | None = None
) -> DataFrame:
    """A landed feed read as a stream, with its declared schema: everything in ``folder`` whose name
    matches ``pattern`` (default ``<feed>.parquet``), be it a file or a folder of part files."""
    reader = spark.readStream.schema(schemas.FEEDS[feed])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # A glob, even without a wildcard's choice, is resolved for files and folders alike.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or f'{feed}.parque[t]'}")


def run_until_caught_up(stream: DataFrame, apply, checkpoint: str) -> None:
    """Processes everything landed so far in micro-batches, then stops."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _once_per_batch(wh: Warehouse, table: str, load):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if wh.has_batch(table, batch_id):
            return
        batch.persist()
        try:
            load(batch, batch_id)
        finally:
            batch.unpersist()

    return apply


def stream_weather_into(
    wh: Warehouse, folder: str, pattern: str | None = None, max_files_per_batch: int | None = None
) -> DataFrame:
    """Loads every forecast reply landed in ``folder`` into ``weather``; returns the table."""
    apply = _once_per_batch(
        wh, "weather", lambda b, bid: loads.load_weather_into(wh, forecast_replies=b, batch_id=bid)
    )
    stream = feed_stream(wh.spark, folder, "forecast_replies", pattern, max_files_per_batch)
    run_until_caught_up(stream, apply, f"{wh.store}/_checkpoints/stream_weather")
    return wh.read("weather")


def stream_weather(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The weather table after streaming the landed forecast replies under ``root``."""
    wh = Warehouse.open(spark, root, "stream_weather", store)
    return stream_weather_into(wh, root).select(*loads.WEATHER_COLUMNS)


def stream_flights_into(
    wh: Warehouse, folder: str, pattern: str | None = None, max_files_per_batch: int | None = None
) -> DataFrame:
    """Loads every arrivals reply landed in ``folder`` into ``flight``; returns the table."""
    apply = _once_per_batch(
        wh,
        "flight",
        lambda b, bid: loads.load_flights_into(wh, arrival_replies=b, batch_id=bid, skip_seen=True),
    )
    stream = feed_stream(wh.spark, folder, "arrival_replies", pattern, max_files_per_batch)
    run_until_caught_up(stream, apply, f"{wh.store}/_checkpoints/stream_flights")
    return loads.with_columns_of(wh.read("flight"), schemas.FLIGHT_LOADED)


def stream_flights(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The flight table after streaming the landed arrival replies under ``root``."""
    wh = Warehouse.open(spark, root, "stream_flights", store)
    return stream_flights_into(wh, root).select(*loads.FLIGHT_COLUMNS)
