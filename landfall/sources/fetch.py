"""Fetching: call remote services for a table of requests and land each reply once.

Requests are spread over ``partitions`` tasks; each task calls its rows
one after another through the transport and waits so that the whole job
stays at about one call per ``min_interval_s`` (each of ``n`` tasks waits
``n * min_interval_s`` between its calls). The replies are written to the
landing folder in one job and read back from there, so later stages never
call the services again; a task retried by Spark may repeat its calls, but
only the committed attempt lands.

A transport is any picklable callable ``(url, params) -> (status, body)``;
:class:`HttpTransport` is the standard one. Credentials belong to the
transport (e.g. headers), never to the request table.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class HttpTransport:
    """GET ``url?params`` with optional headers; network failures become status 0 with the error text."""

    def __init__(self, headers: dict[str, str] | None = None, timeout_s: float = 30.0):
        self.headers = dict(headers or {})
        self.timeout_s = timeout_s

    def __call__(self, url: str, params: dict[str, str] | None) -> tuple[int, str]:
        query = urllib.parse.urlencode(params or {})
        full = f"{url}?{query}" if query else url
        request = urllib.request.Request(full, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return int(response.status), response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as e:
            return 0, str(e)


def _as_dict(params) -> dict[str, str]:
    if params is None:
        return {}
    if isinstance(params, dict):
        return params
    return {k: v for k, v in params}


def fetch(requests: DataFrame, transport, min_interval_s: float = 0.0, partitions: int = 1) -> DataFrame:
    """Enriches each request row (key columns, ``url``, optional ``params`` map) with
    ``status``, ``body`` and ``fetched_at`` (UTC, no zone)."""
    schema = T.StructType(
        [*requests.schema.fields,
         T.StructField("status", T.IntegerType()),
         T.StructField("body", T.StringType()),
         T.StructField("fetched_at", T.TimestampNTZType())]
    )
    wait = min_interval_s * max(1, partitions)
    has_params = "params" in requests.columns

    def call_all(batches):
        last = None
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for i in range(len(pdf)):
                if last is not None and wait > 0:
                    pause = wait - (time.monotonic() - last)
                    if pause > 0:
                        time.sleep(pause)
                last = time.monotonic()
                params = _as_dict(pdf["params"].iloc[i]) if has_params else {}
                status, body = transport(pdf["url"].iloc[i], params)
                statuses.append(status)
                bodies.append(body)
                times.append(datetime.now(timezone.utc).replace(tzinfo=None))
            if len(pdf):
                yield pdf.assign(status=statuses, body=bodies, fetched_at=pd.to_datetime(times))

    return requests.repartition(partitions).mapInPandas(call_all, schema)


def fetch_and_land(requests: DataFrame, transport, landing_path: str, min_interval_s: float = 0.0, partitions: int = 1) -> DataFrame:
    """Fetches every request once, writes the replies to ``landing_path`` and returns them as landed."""
    replies = fetch(requests, transport, min_interval_s, partitions)
    if "params" in replies.columns and isinstance(replies.schema["params"].dataType, T.MapType):
        replies = replies.withColumn("params", F.map_entries("params"))  # as the landed feeds declare it
    replies.write.mode("errorifexists").parquet(landing_path)
    return requests.sparkSession.read.parquet(landing_path)
