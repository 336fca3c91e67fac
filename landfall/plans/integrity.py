"""Integrity reports over the five stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import integrity
from landfall.sources.tables import read_stored

CORE_TABLES = ["city", "population", "airports", "weather", "flight"]


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_stored(spark, root, name) for name in CORE_TABLES}


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values of declared primary and unique keys held by more than one row."""
    return integrity.check_unique(stored_tables(spark, root))


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'city' AS table_name, 'city_id' AS key_columns, CAST(city_id AS VARCHAR) AS key_value, count(*) AS copies
FROM city WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1
UNION ALL SELECT 'population', 'population_id', CAST(population_id AS VARCHAR), count(*)
FROM population WHERE population_id IS NOT NULL GROUP BY population_id HAVING count(*) > 1
UNION ALL SELECT 'airports', 'arrival_icao', arrival_icao, count(*)
FROM airports WHERE arrival_icao IS NOT NULL GROUP BY arrival_icao HAVING count(*) > 1
UNION ALL SELECT 'weather', 'weather_id', CAST(weather_id AS VARCHAR), count(*)
FROM weather WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING count(*) > 1
UNION ALL SELECT 'weather', 'city_id,forecast_time', CAST(city_id AS VARCHAR) || '|' || strftime(forecast_time, '%Y-%m-%d %H:%M:%S'), count(*)
FROM weather WHERE city_id IS NOT NULL AND forecast_time IS NOT NULL GROUP BY city_id, forecast_time HAVING count(*) > 1
UNION ALL SELECT 'flight', 'flight_id', CAST(flight_id AS VARCHAR), count(*)
FROM flight WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1
UNION ALL SELECT 'flight', 'flight_num,arrival_time,arrival_icao',
       flight_num || '|' || strftime(arrival_time, '%Y-%m-%d %H:%M:%S') || '|' || arrival_icao, count(*)
FROM flight WHERE flight_num IS NOT NULL AND arrival_time IS NOT NULL AND arrival_icao IS NOT NULL
GROUP BY flight_num, arrival_time, arrival_icao HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored references that point at no parent row, with how many rows hold each."""
    return integrity.check_foreign_keys(stored_tables(spark, root))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'population' AS child_table, 'city_id' AS child_column, CAST(city_id AS VARCHAR) AS missing_value, count(*) AS rows
FROM population p WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = p.city_id) GROUP BY city_id
UNION ALL SELECT 'airports', 'city_id', CAST(city_id AS VARCHAR), count(*)
FROM airports p WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = p.city_id) GROUP BY city_id
UNION ALL SELECT 'weather', 'city_id', CAST(city_id AS VARCHAR), count(*)
FROM weather p WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = p.city_id) GROUP BY city_id
UNION ALL SELECT 'flight', 'arrival_icao', arrival_icao, count(*)
FROM flight f WHERE arrival_icao IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.arrival_icao = f.arrival_icao) GROUP BY arrival_icao
"""


def conform_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the declared NOT NULL, text-length and coordinate-range rules."""
    return integrity.check_conformance(stored_tables(spark, root))


def _violation_sql(table: str, first: str, column: str, rule: str, cond: str, value: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST({first} AS VARCHAR) AS row_id, '{column}' AS column_name, "
        f"'{rule}' AS rule, {value} AS value FROM {table} WHERE {cond}"
    )


def _conform_sql() -> str:
    firsts = {"city": "city_id", "population": "population_id", "airports": "arrival_icao",
              "weather": "weather_id", "flight": "flight_id"}
    parts = []
    for table, first in firsts.items():
        for column in [first, *integrity.NOT_NULL.get(table, [])]:
            parts.append(_violation_sql(table, first, column, "not_null", f"{column} IS NULL", "CAST(NULL AS VARCHAR)"))
        for column, limit in integrity.MAX_LENGTHS.get(table, {}).items():
            parts.append(_violation_sql(table, first, column, "too_long", f"length({column}) > {limit}", column))
        for column, (lo, hi) in integrity.RANGES.get(table, {}).items():
            parts.append(_violation_sql(table, first, column, "out_of_range",
                                        f"NOT ({column} BETWEEN {lo} AND {hi})", f"CAST({column} AS VARCHAR)"))
    return "\nUNION ALL ".join(parts)


CONFORM_VIOLATIONS_SQL = _conform_sql()
