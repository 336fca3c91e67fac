"""Stored tables: a read-only base snapshot plus newer versions written by loads.

A load never rewrites the folder it reads. It writes a new version folder
``<store>/<table>/v<nnnnnnnn>[-b<batch>]`` and readers take the newest one
that holds Spark's ``_SUCCESS`` marker, so a failed or half-written load
leaves the previous version readable. A version that ends in ``-days`` holds
only the days that its change touched, in folders ``day=<date>``; the other
days stay where they are. One writer per table is assumed; this is a folder
convention, not a table format.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.session import scratch_folder

#: Given a table's name and the rows that a load would write to it, returns those that may be written.
Admit = Callable[[str, DataFrame], DataFrame]

_VERSION = re.compile(r"^v(\d{8})(?:-b(\d+))?(?:-t([0-9a-f]+))?(-days)?$")
#: Tables of which a change may write single days, and the column that tells a row's day.
TIMES = {"weather": "forecast_time", "flight": "arrival_time"}


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with its declared schema."""
    schema = schemas.STORED.get(name) or schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty, typed table (the start of a fresh store)."""
    return spark.createDataFrame([], schemas.STORED[name])


CORE_TABLES = ["city", "population", "airports", "weather", "flight"]


def create_tables(spark: SparkSession, root: str) -> None:
    """Writes the five stored tables, empty and typed, as ``<root>/<table>.parquet``.
    Refuses to overwrite existing tables."""
    for name in CORE_TABLES:
        empty_table(spark, name).write.mode("errorifexists").parquet(f"{root}/{name}.parquet")


def in_days(time: str, days: Collection[date]) -> Column:
    """Whether a time lies in one of ``days``. The range of all days is named too, as files can be skipped by it."""
    first, after = (F.lit(str(d)).cast("timestamp_ntz") for d in (min(days), max(days) + timedelta(days=1)))
    return (F.col(time) >= first) & (F.col(time) < after) & F.to_date(time).isin(list(days))


class _Fs:
    """Thin access to the Hadoop file system of a path (works for local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path_cls(path)))

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory()]


@dataclass
class Version:
    number: int
    batch: int | None
    path: str
    days_only: bool = False


@dataclass
class Warehouse:
    """The stored tables of one deployment.

    ``base`` holds the snapshot the store starts from (``<base>/<table>.parquet``);
    ``store`` receives every version written since. Both are plain paths.
    """

    spark: SparkSession
    base: str
    store: str

    @classmethod
    def scratch(cls, spark: SparkSession, base: str, purpose: str) -> "Warehouse":
        """A warehouse over ``base`` whose new versions go to a fresh folder under the checkpoint root."""
        return cls(spark, base.rstrip("/"), scratch_folder(spark, purpose))

    @classmethod
    def open(cls, spark: SparkSession, base: str, purpose: str, store: str | None) -> "Warehouse":
        """A warehouse in the lasting folder ``store``, where runs build on each other; a scratch one without it."""
        return cls(spark, base.rstrip("/"), store.rstrip("/")) if store else cls.scratch(spark, base, purpose)

    # -- versions ---------------------------------------------------------
    def versions(self, name: str) -> list[Version]:
        folder = f"{self.store}/{name}"
        fs = _Fs(self.spark, folder)
        found = []
        for child in fs.children(folder):
            m = _VERSION.match(child)
            if m and m.group(3) and not fs.exists(f"{self.store}/_txn/{m.group(3)}/_SUCCESS"):
                continue
            if m and fs.exists(f"{folder}/{child}/_SUCCESS"):
                batch = int(m.group(2)) if m.group(2) is not None else None
                found.append(Version(int(m.group(1)), batch, f"{folder}/{child}", bool(m.group(4))))
        return sorted(found, key=lambda v: v.number)

    def latest(self, name: str) -> Version | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def has_batch(self, name: str, batch: int) -> bool:
        return any(v.batch == batch for v in self.versions(name))

    def next_number(self, name: str) -> int:
        """The number of the next version: above every folder there is, so one that a failed write left is no obstacle."""
        folder = f"{self.store}/{name}"
        return 1 + max((int(m.group(1)) for c in _Fs(self.spark, folder).children(folder) if (m := _VERSION.match(c))), default=0)

    # -- reads and writes -------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table, else its base snapshot; with the days that were written since."""
        versions = self.versions(name)
        whole = max((i for i, v in enumerate(versions) if not v.days_only), default=-1)
        rows = read_stored(self.spark, self.base, name) if whole < 0 else self.spark.read.parquet(versions[whole].path)
        newest = {day: f"{v.path}/{day}" for v in versions[whole + 1 :] for day in _Fs(self.spark, v.path).children(v.path)}
        if not newest:
            return rows
        replaced = in_days(TIMES[name], [date.fromisoformat(day.removeprefix("day=")) for day in newest])
        return rows.where(~F.coalesce(replaced, F.lit(False))).unionByName(self.spark.read.parquet(*newest.values()), allowMissingColumns=True)

    def feed(self, name: str) -> DataFrame:
        """A landed feed, read with its declared schema."""
        return self.spark.read.schema(schemas.FEEDS[name]).parquet(f"{self.base}/{name}.parquet")

    def write(self, name: str, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Writes ``df`` as the next complete version of ``name`` and returns it as read back."""
        number = self.next_number(name)
        suffix = f"-b{batch}" if batch is not None else ""
        path = f"{self.store}/{name}/v{number:08d}{suffix}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write_together(self, tables: dict[str, DataFrame], batch: int | None = None, days_only: Collection[str] = ()) -> dict[str, DataFrame]:
        """Writes new versions of several tables as one change, and returns what was written.

        Of the tables in ``days_only``, the rows given are all rows of some days and replace those days only.

        Each version folder carries a change id and counts only once the
        change's marker is written, after every table has been written; a
        failure before that leaves all previous versions current.
        """
        change = uuid.uuid4().hex[:16]
        paths = {}
        for name, df in tables.items():
            number = self.next_number(name)
            suffix = f"-b{batch}" if batch is not None else ""
            paths[name] = f"{self.store}/{name}/v{number:08d}{suffix}-t{change}"
            if name in days_only:
                paths[name] += "-days"
                df.withColumn("day", F.to_date(TIMES[name])).hint("rebalance", "day").write.partitionBy("day").mode("errorifexists").parquet(paths[name])
            else:
                df.write.mode("errorifexists").parquet(paths[name])
        self.spark.createDataFrame([(change,)], "change string").write.parquet(f"{self.store}/_txn/{change}")
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Appends rows to a stored table without any duplicate check (a new version holding both)."""
        current = self.read(name)
        return self.write(name, current.unionByName(rows.select(*current.columns)))

    def read_all(self, name: str) -> DataFrame | None:
        """Every version of a log-like table, unioned; None if nothing was written."""
        versions = self.versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(*[v.path for v in versions])

