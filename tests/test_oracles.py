"""Each report equals its DuckDB statement over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from comparing import assert_same, data_dir
from landfall.plans import arrivals_weather as aw
from landfall.plans import feeds as fd
from landfall.plans import geography as geo
from landfall.plans import integrity as ig
from landfall.plans import stored_reports as sr

CASES = {
    "flight_weather": (aw.flight_weather, aw.FLIGHT_WEATHER_SQL),
    "flight_nearest_weather": (aw.flight_nearest_weather, aw.FLIGHT_NEAREST_WEATHER_SQL),
    "unmatched_flights": (aw.unmatched_flights, aw.UNMATCHED_FLIGHTS_SQL),
    "arrivals_per_forecast_slot": (aw.arrivals_per_forecast_slot, aw.ARRIVALS_PER_FORECAST_SLOT_SQL),
    "weather_at_arrival_daily": (aw.weather_at_arrival_daily, aw.WEATHER_AT_ARRIVAL_DAILY_SQL),
    "weather_daily_extremes": (sr.weather_daily_extremes, sr.WEATHER_DAILY_EXTREMES_SQL),
    "weather_slot_gaps": (sr.weather_slot_gaps, sr.WEATHER_SLOT_GAPS_SQL),
    "flight_reschedules": (sr.flight_reschedules, sr.FLIGHT_RESCHEDULES_SQL),
    "top_origins_per_city": (sr.top_origins_per_city, sr.TOP_ORIGINS_PER_CITY_SQL),
    "busiest_airports_daily": (sr.busiest_airports_daily, sr.BUSIEST_AIRPORTS_DAILY_SQL),
    "route_counts": (sr.route_counts, sr.ROUTE_COUNTS_SQL),
    "repeated_null_flights": (sr.repeated_null_flights, sr.REPEATED_NULL_FLIGHTS_SQL),
    "arrival_hour_profile": (sr.arrival_hour_profile, sr.ARRIVAL_HOUR_PROFILE_SQL),
    "latest_population": (sr.latest_population, sr.LATEST_POPULATION_SQL),
    "population_change": (sr.population_change, sr.POPULATION_CHANGE_SQL),
    "arrivals_per_million": (sr.arrivals_per_million, sr.ARRIVALS_PER_MILLION_SQL),
    "preview_cities": (sr.preview_cities, sr.PREVIEW_CITIES_SQL),
    "duplicate_cities": (sr.duplicate_cities, sr.DUPLICATE_CITIES_SQL),
    "multi_city_airports": (sr.multi_city_airports, sr.MULTI_CITY_AIRPORTS_SQL),
    "cities_without_airports": (sr.cities_without_airports, sr.CITIES_WITHOUT_AIRPORTS_SQL),
    "check_unique_keys": (ig.check_unique_keys, ig.CHECK_UNIQUE_KEYS_SQL),
    "check_foreign_keys": (ig.check_foreign_keys, ig.CHECK_FOREIGN_KEYS_SQL),
    "conform_violations": (ig.conform_violations, ig.CONFORM_VIOLATIONS_SQL),
    "airports_within_radius": (geo.airports_within_radius, geo.AIRPORTS_WITHIN_RADIUS_SQL),
    "metro_clusters": (geo.metro_clusters, geo.METRO_CLUSTERS_SQL),
    "forecast_skill_by_lead_time": (fd.forecast_skill_by_lead_time, fd.FORECAST_SKILL_BY_LEAD_TIME_SQL),
    "city_arrival_share_daily": (sr.city_arrival_share_daily, sr.CITY_ARRIVAL_SHARE_DAILY_SQL),
    "flatten_forecasts": (fd.flatten_forecasts, fd.FLATTEN_FORECASTS_SQL),
    "flatten_arrivals": (fd.flatten_arrivals, fd.FLATTEN_ARRIVALS_SQL),
    "flatten_airport_search": (fd.flatten_airport_search, fd.FLATTEN_AIRPORT_SEARCH_SQL),
    "classify_replies": (fd.classify_replies, fd.CLASSIFY_REPLIES_SQL),
    "reply_rejects": (fd.reply_rejects, fd.REPLY_REJECTS_SQL),
    "reply_status_daily": (fd.reply_status_daily, fd.REPLY_STATUS_DAILY_SQL),
    "stale_forecasts": (fd.stale_forecasts, fd.STALE_FORECASTS_SQL),
    "latest_forecasts": (fd.latest_forecasts, fd.LATEST_FORECASTS_SQL),
    "forecast_revisions": (fd.forecast_revisions, fd.FORECAST_REVISIONS_SQL),
    "arrival_offsets": (fd.arrival_offsets, fd.ARRIVAL_OFFSETS_SQL),
    "codeshare_groups": (fd.codeshare_groups, fd.CODESHARE_GROUPS_SQL),
    "flight_weather_utc": (fd.flight_weather_utc, fd.FLIGHT_WEATHER_UTC_SQL),
    "flights_with_city": (fd.flights_with_city, fd.FLIGHTS_WITH_CITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


ZONE_SENSITIVE = [
    "flight_weather", "flight_nearest_weather", "weather_at_arrival_daily", "flight_reschedules",
    "weather_slot_gaps", "flatten_arrivals", "flight_weather_utc", "forecast_revisions",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_zone(spark, name):
    job, sql = CASES[name]
    root = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, root), sql, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
