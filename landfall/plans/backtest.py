"""How far predictions of arrivals could have been trusted on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import materialize
from landfall.sources.tables import read_stored

#: Days of history behind a prediction, and the first day predicted, counted from the first stored one.
HISTORY_DAYS, FIRST_PREDICTED = 28, 7


def arrivals_by_block(flight: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals ``n`` per city, 3-hour ``block`` and ``arrival_date``. A flight counts for every city of its airport."""
    at = F.col("arrival_time")
    counts = flight.where(at.isNotNull()).groupBy("arrival_icao", F.to_date(at).alias("arrival_date"), (F.hour(at) - F.hour(at) % 3).alias("block"))
    served = airports.where("city_id IS NOT NULL").select("arrival_icao", "city_id").distinct()
    return counts.agg(F.count("*").alias("n")).join(served, "arrival_icao").groupBy("city_id", "block", "arrival_date").agg(F.sum("n").alias("n"))


def backtest(flight: DataFrame, airports: DataFrame) -> DataFrame:
    """Predicts every day from a week after the first stored one, each from the days before it alone.

    A prediction lies between two means of the last four weeks: of all days, and of the same weekday. How near it comes to the
    latter is fitted, for each predicted day, to the errors of all days before. There is a row for each city and
    block that had a flight on an earlier day. Without flights the result is empty.
    """
    first, last = flight.select(F.to_date(F.min("arrival_time")), F.to_date(F.max("arrival_time"))).first()
    day = F.col("arrival_date")
    known = arrivals_by_block(flight, airports)
    series = known.groupBy("city_id", "block").agg(F.min(day).alias("_begin"))
    days = series.select("city_id", "block", F.explode(F.sequence("_begin", F.lit(last).cast("date"))).alias("arrival_date"))
    every = days.join(known, ["city_id", "block", "arrival_date"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    # One city and block: a row for each day, so a window over it is small.
    in_order = Window.partitionBy("city_id", "block").orderBy(day)
    weeks_back = [F.coalesce(F.lag("n", back).over(in_order), F.lit(0)) for back in range(7, HISTORY_DAYS + 1, 7)]
    age = F.datediff(day, F.lit(first).cast("date"))
    rows = every.select(
        "arrival_date", "city_id", "block", F.col("n").alias("actual"), weeks_back[0].alias("week_before"),
        (F.sum("n").over(in_order.rowsBetween(-HISTORY_DAYS, -1)) / F.least(age, F.lit(HISTORY_DAYS))).alias("_all"),
        (sum(weeks_back[1:], weeks_back[0]) / F.least(F.floor(age / 7), F.lit(HISTORY_DAYS // 7))).alias("_weekday"),
        F.row_number().over(in_order).alias("_nth"),
    ).where((age >= FIRST_PREDICTED) & (F.col("_nth") > 1))
    rows = materialize(rows)

    apart = F.col("_weekday") - F.col("_all")
    fit = rows.groupBy("arrival_date").agg(F.sum((F.col("actual") - F.col("_all")) * apart).alias("_with"), F.sum(apart * apart).alias("_of"))
    before = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day of the history
    share = F.coalesce(F.try_divide(F.sum("_with").over(before), F.sum("_of").over(before)), F.lit(0.0))
    shares = fit.select("arrival_date", F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("_share"))
    predicted = F.col("_all") + F.col("_share") * apart
    return rows.join(F.broadcast(shares), "arrival_date").select(
        "arrival_date", "city_id", "block", "actual", "week_before", F.greatest(predicted, F.lit(0.0)).alias("predicted")
    )


def demand_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per past day, city and 3-hour block beside what the days before would have predicted."""
    return backtest(read_stored(spark, root, "flight"), read_stored(spark, root, "airports"))


DEMAND_BACKTEST_SQL = """
WITH span AS (SELECT min(arrival_time)::DATE AS a, max(arrival_time)::DATE AS z FROM flight),
c AS (SELECT p.city_id, (hour(f.arrival_time) // 3 * 3)::INT AS block, f.arrival_time::DATE AS d, count(*) AS n
      FROM flight f JOIN (SELECT DISTINCT arrival_icao, city_id FROM airports WHERE city_id IS NOT NULL) p USING (arrival_icao)
      WHERE f.arrival_time IS NOT NULL GROUP BY ALL),
g AS (SELECT b.city_id, b.block, t.d::DATE AS d, (t.d::DATE - span.a) AS age
      FROM (SELECT city_id, block, min(d) AS d0 FROM c GROUP BY ALL) b, span, range(span.a + 7, span.z + 1, INTERVAL 1 DAY) t(d) WHERE t.d > b.d0),
r AS (SELECT g.d, g.city_id, g.block, g.age,
             coalesce(sum(c.n) FILTER (c.d = g.d), 0) AS actual, coalesce(sum(c.n) FILTER (c.d = g.d - 7), 0) AS week_before,
             coalesce(sum(c.n) FILTER (c.d < g.d), 0) / least(g.age, 28) AS m,
             coalesce(sum(c.n) FILTER (c.d < g.d AND (g.d - c.d) % 7 = 0), 0) / least(g.age // 7, 4) AS w
      FROM g LEFT JOIN c ON c.city_id = g.city_id AND c.block = g.block AND c.d BETWEEN g.d - 28 AND g.d
      GROUP BY g.d, g.city_id, g.block, g.age),
s AS (SELECT x.d, sum((y.actual - y.m) * (y.w - y.m)) / nullif(sum((y.w - y.m) ** 2), 0) AS s
      FROM (SELECT DISTINCT d FROM r) x LEFT JOIN r y ON y.d < x.d GROUP BY ALL)
SELECT r.d AS arrival_date, city_id, block, actual::BIGINT AS actual, week_before::BIGINT AS week_before,
       m + greatest(0, least(1, coalesce(s.s, 0))) * (w - m) AS predicted
FROM r JOIN s ON s.d = r.d
"""
