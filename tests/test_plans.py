"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from comparing import assert_same, data_dir
from landfall.plans import arrivals_weather as aw
from landfall.plans import estimates, feeds, geography, integrity, stored_reports

NO_PYTHON = [
    aw.flight_weather, aw.flight_nearest_weather, aw.unmatched_flights, aw.arrivals_per_forecast_slot,
    aw.weather_at_arrival_daily, stored_reports.top_origins_per_city, stored_reports.busiest_airports_daily,
    stored_reports.population_change, stored_reports.weather_slot_gaps, geography.airports_within_radius,
    feeds.flatten_arrivals, feeds.flatten_forecasts, feeds.forecast_revisions, feeds.flight_weather_utc,
    feeds.latest_forecasts, integrity.check_unique_keys, estimates.approx_distinct_flights,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_jobs_stay_in_the_jvm_and_never_pair_everything(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "MapInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert node not in plan, node
    assert "SinglePartition" not in plan


def test_band_join_is_an_equi_join_on_city_and_bin(spark):
    plan = plan_of(aw.flight_weather(spark, data_dir("sf0.1")))
    assert "_band_bin" in plan and ("BroadcastHashJoin" in plan or "SortMergeJoin" in plan)


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns_and_push_filters(spark):
    text = formatted(aw.flight_weather(spark, data_dir("sf0.01")))
    assert "departure_icao" not in text and "city_name" not in text
    assert "PushedFilters: [IsNotNull(arrival_icao)" in text


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    root = data_dir("sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(aw.flight_nearest_weather(spark, root), aw.FLIGHT_NEAREST_WEATHER_SQL, root)
        assert_same(feeds.latest_forecasts(spark, root), feeds.LATEST_FORECASTS_SQL, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_page_bodies_are_parsed_in_place_not_shuffled(spark):
    from landfall.plans import cities

    plan = plan_of(cities.extract_city_geo(spark, data_dir("sf0.01")))
    lines = plan.split("\n")
    python_at = next(i for i, line in enumerate(lines) if "MapInPandas" in line)
    below = [line for i, line in enumerate(lines) if "Exchange" in line and i > python_at]
    # keyed shuffles sit above (after) the page pass; below it at most a round-robin spread of a coarse input
    assert any("Exchange hashpartitioning" in line for i, line in enumerate(lines) if i < python_at)
    assert all("RoundRobinPartitioning" in line for line in below), below


def _exchange_inputs(df) -> list[str]:
    """The input column lists of every shuffle in the formatted plan."""
    text = formatted(df)
    blocks = text.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and " Exchange" in b.split("\n")[0]]


@pytest.mark.parametrize(
    "job", [feeds.flatten_arrivals, feeds.flatten_forecasts, feeds.reply_outcomes, feeds.latest_forecasts,
            feeds.flight_weather_utc, feeds.flatten_airport_search],
    ids=lambda j: j.__name__,
)
def test_reply_bodies_are_never_shuffled_by_key(spark, job):
    exchanges = _exchange_inputs(job(spark, data_dir("sf0.01")))
    keyed = [b for b in exchanges if "hashpartitioning" in b]
    assert keyed
    for block in keyed:
        assert "body" not in block, block
    # the only exchanges that may carry bodies spread a coarse input round-robin over the cores
    for block in exchanges:
        if "body" in block:
            assert "RoundRobinPartitioning" in block, block
