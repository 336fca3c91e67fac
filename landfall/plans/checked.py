"""Loading all landed feeds under the declared rules: rows that break one are kept out, stored apart and listed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators.integrity import RANGES, broken_rules, length_checks
from landfall.operators.sizing import broadcast_if_small
from landfall.plans import cities, loads
from landfall.session import materialize
from landfall.sources.tables import Warehouse

REFUSE, REPORT = "refused", "reported"
#: What happens to rows that break a rule of a table; any other pair is refused.
ACTIONS = {("flight", "no_parent"): REPORT}
#: References that are tested on loading: column, parent table.
PARENTS = {"weather": ("city_id", "city"), "flight": ("arrival_icao", "airports")}
_BROKEN = "_broken"


class RuleBook:
    """Tests the rows that loads are about to write, and remembers what broke."""

    def __init__(self, wh: Warehouse, actions: dict[tuple[str, str], str] = ACTIONS):
        self.wh, self.actions, self.found = wh, actions, []

    def _checks(self, table: str, columns: list[str]) -> list[tuple[Column, str, str, Column]]:
        checks = [c for c in length_checks(table) if c[1] in columns]
        for column, (low, high) in RANGES.get(table, {}).items():
            checks.append((~F.col(column).between(low, high), column, "out_of_range", F.col(f"{column}_text")))
        if table in PARENTS:
            column = PARENTS[table][0]
            checks.append((F.col(column).isNotNull() & F.col("_parent").isNull(), column, "no_parent", F.col(column)))
        return checks

    def admit(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows that may be written, in the declared types. Refused ones are stored whole, with their reasons."""
        tested = rows
        if table in PARENTS:
            column, parent = PARENTS[table]
            known = self.wh.read(parent).select(F.col(column).alias("_parent")).where("_parent is not null").distinct()
            tested = rows.join(broadcast_if_small(known), F.col(column) == F.col("_parent"), "left")
        if not (checks := self._checks(table, rows.columns)):
            return rows
        tested = materialize(tested.withColumn(_BROKEN, broken_rules(checks)).select(*rows.columns, _BROKEN))
        refusing = [rule for rule in ("too_long", "out_of_range", "no_parent") if self.actions.get((table, rule), REFUSE) == REFUSE]
        refused = F.exists(_BROKEN, lambda b: b["rule"].isin(refusing))
        self.wh.write(f"quarantine_rows_{table}", tested.where(refused).withColumnRenamed(_BROKEN, "reasons"))
        each = tested.select(F.explode(_BROKEN).alias("b")).groupBy("b.column_name", "b.rule", "b.value").agg(F.count(F.lit(1)).alias("rows"))
        action = F.when(F.col("rule").isin(refusing), REFUSE).otherwise(REPORT)
        self.found.append(each.select(F.lit(table).alias("table_name"), "column_name", "rule", "value", "rows", action.alias("action")))
        kept = tested.where(~refused).drop(_BROKEN)
        declared = {f.name: f.dataType for f in schemas.STORED[table].fields}
        return kept.select(*(F.col(c).try_cast(declared[c]).alias(c) if c in declared else c for c in kept.columns))

    def report(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.found)


def checked_load(spark: SparkSession, root: str, store: str | None = None, actions: dict[tuple[str, str], str] = ACTIONS) -> DataFrame:
    """Loads cities, population, airports, weather and flights from all landed feeds, testing each row before it is written.

    Texts may not be longer than declared, coordinates must exist, and forecasts need their city. Arrivals at airports that
    aren't listed are written and reported, unless ``actions`` says otherwise for (table, rule). Returns each value that broke a
    rule, in how many batch rows, and what was done.
    """
    wh = Warehouse.open(spark, root, "checked_load", store)
    rules = RuleBook(wh, actions)
    cells = cities.chosen_cells(wh.feed("city_pages"))
    cities.load_cities_into(wh, cells, rules.admit)
    cities.load_population_into(wh, cells, rules.admit)
    loads.load_airports_into(wh, rules.admit)
    loads.load_weather_into(wh, admit=rules.admit)
    loads.load_flights_into(wh, admit=rules.admit)
    return rules.report()
