"""Predictions of past days: against plain SQL, by their errors, and without knowledge of later days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, data_dir
from landfall.plans.backtest import DEMAND_BACKTEST_SQL, backtest, demand_backtest
from landfall.sources.tables import read_stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert_same(demand_backtest(spark, data_dir(folder)), DEMAND_BACKTEST_SQL, data_dir(folder))


def test_errors_are_well_below_those_of_the_week_before(spark):
    wrong = lambda column: F.sum(F.pow(F.col(column) - F.col("actual"), 2))
    for folder in ("sf0.01", "sf0.1"):
        ours, plain = demand_backtest(spark, data_dir(folder)).agg(wrong("predicted"), wrong("week_before")).first()
        assert ours <= 0.7 * plain, ours / plain


def test_later_flights_change_nothing(spark):
    root, day = data_dir("sf0.01"), "2026-06-20"
    flight, airports = read_stored(spark, root, "flight"), read_stored(spark, root, "airports")
    later = F.col("arrival_time") >= F.lit(day).cast("date")
    changed = flight.where(~later | (F.col("flight_id") % 3 == 0)).unionByName(flight.where(later & (F.col("flight_id") % 5 == 0)))
    columns = ["arrival_date", "city_id", "block", F.round("predicted", 9)]
    known = lambda f: backtest(f, airports).where(F.col("arrival_date") <= F.lit(day).cast("date")).select(*columns)
    assert known(flight).count() > 0 and known(flight).exceptAll(known(changed)).count() == 0


def test_no_flights(spark):
    root = data_dir("sf0.01")
    assert backtest(read_stored(spark, root, "flight").limit(0), read_stored(spark, root, "airports")).count() == 0
