"""Keys and integrity rules of the stored tables, as table operators.

Parquet tables carry no constraints, so each declared key becomes a check
that returns the offending rows: duplicate key values, dangling references,
type/length/range violations. Checks are plain aggregations and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.sizing import broadcast_if_small

# Declared primary and unique keys: (table, key columns).
UNIQUE_KEYS = [
    ("city", ["city_id"]),
    ("population", ["population_id"]),
    ("airports", ["arrival_icao"]),
    ("weather", ["weather_id"]),
    ("weather", ["city_id", "forecast_time"]),
    ("flight", ["flight_id"]),
    ("flight", ["flight_num", "arrival_time", "arrival_icao"]),
]

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("population", "city_id", "city", "city_id"),
    ("airports", "city_id", "city", "city_id"),
    ("weather", "city_id", "city", "city_id"),
    ("flight", "arrival_icao", "airports", "arrival_icao"),
]

# Declared text lengths (characters).
MAX_LENGTHS = {
    "city": {"city_name": 100, "country": 100},
    "airports": {"arrival_icao": 4},
    "weather": {"outlook": 255},
    "flight": {"flight_num": 25, "departure_icao": 4, "arrival_icao": 4, "city_name": 100},
}

# Required columns besides each table's first column.
NOT_NULL = {"city": ["city_name"]}

# Coordinate ranges (degrees).
RANGES = {"city": {"latitude": (-90, 90), "longitude": (-180, 180)}}


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text; times as ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows; a key with any NULL part never collides."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    g = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return g.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[as_text(F.col(k), types[k]) for k in keys]).alias("key_value"),
        "copies",
    )


def check_unique(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    parts = [duplicate_keys(tables[t], t, k) for t, k in keys]
    return reduce(DataFrame.unionByName, parts)


def dangling_references(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child references with no parent row, with how many child rows hold each."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    missing = refs.join(parents, column, "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.col(column).cast("string").alias("missing_value"),
        "rows",
    )


def check_foreign_keys(tables: dict[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    parts = [dangling_references(tables[c], c, cc, tables[p], pc) for c, cc, p, pc in refs]
    return reduce(DataFrame.unionByName, parts)


def enforce_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> tuple[DataFrame, DataFrame]:
    """Splits ``child`` into rows whose reference holds (or is NULL) and rows that dangle."""
    parents = broadcast_if_small(
        parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    )
    marked = child.join(parents, F.col(column) == F.col("_parent_key"), "left")
    ok = marked.where(F.col(column).isNull() | F.col("_parent_key").isNotNull()).drop("_parent_key")
    bad = marked.where(F.col(column).isNotNull() & F.col("_parent_key").isNull()).drop("_parent_key")
    return ok, bad


def broken_rules(checks: list[tuple[Column, str, str, Column]]) -> Column:
    """An entry (column_name, rule, value) for each (condition, column_name, rule, value) whose condition holds in a row."""
    entries = [
        F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), value.cast("string").alias("value")))
        for broken, column, rule, value in checks
    ]
    return F.filter(F.array(*entries), lambda v: v.isNotNull())


def length_checks(table: str) -> list[tuple[Column, str, str, Column]]:
    return [(F.length(column) > limit, column, "too_long", F.col(column)) for column, limit in MAX_LENGTHS.get(table, {}).items()]


def violations(df: DataFrame, table: str) -> DataFrame:
    """One row per violating row and rule: not_null, too_long or out_of_range.

    All rules of a table are evaluated in one pass over it: each row yields
    an array with one entry per broken rule, which is then exploded.
    """
    first = df.columns[0]
    checks = []
    for column in [first, *NOT_NULL.get(table, [])]:
        checks.append((F.col(column).isNull(), column, "not_null", F.lit(None)))
    checks += length_checks(table)
    for column, (lo, hi) in RANGES.get(table, {}).items():
        checks.append((~F.col(column).between(lo, hi), column, "out_of_range", F.col(column)))
    rows = df.select(F.col(first).cast("string").alias("row_id"), broken_rules(checks).alias("_v")).where(F.size("_v") > 0)
    return rows.select(
        F.lit(table).alias("table_name"),
        "row_id",
        F.explode("_v").alias("_one"),
    ).select("table_name", "row_id", "_one.column_name", "_one.rule", "_one.value")


def check_conformance(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [violations(df, name) for name, df in tables.items()])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerces a batch to a declared schema: missing columns become NULL, values are try-cast."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
