"""Golden pages for the encyclopedia reader: every branch of country, coordinates and population."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from landfall.operators import pages

# All page bodies below are invented for the test.
PAGE_A = """<span class="geo">52.52; 13.405</span>
<table class="infobox">
<tr><th class="infobox-label">Country</th><td class="infobox-data"><a>Germany</a></td></tr>
<tr><th class="infobox-header">Population<div>(2023)</div></th></tr>
<tr><th class="infobox-label">City</th><td class="infobox-data">3,685,265</td></tr>
</table>"""

PAGE_B = """<table class="infobox">
<tr><th class="infobox-header">Population (2022-12-31)</th></tr>
<tr><th class="infobox-label">Metro</th><td class="infobox-data">5,425,628</td></tr>
<tr><th class="infobox-label">• City</th><td class="infobox-data">{city}</td></tr>
</table>"""

PAGE_B_FIFTH = """<table class="infobox">
<tr><th class="infobox-header">Population (2022-12-31)</th></tr>
<tr><th class="infobox-label">Metro</th><td class="infobox-data">5,425,628</td></tr>
<tr><th class="infobox-label">Rank</th><td class="infobox-data">1</td></tr>
<tr><th class="infobox-label">Rank</th><td class="infobox-data">2</td></tr>
<tr><th class="infobox-label">Rank</th><td class="infobox-data">3</td></tr>
<tr><th class="infobox-label">• City</th><td class="infobox-data">1,964,021</td></tr>
</table>"""

BARE_ROW = "<table><tr><th>Population</th><td>3685265</td></tr></table>"
NO_TR = "<div>Population</div><table><tr><td>1,000</td></tr></table>"
TWO_LINKS = """<table class="infobox"><tr><th class="infobox-label">Country</th>
<td class="infobox-data"><a>United</a> <a>Kingdom</a></td></tr></table>"""
NBSP_COUNTRY = """<table class="infobox"><tr><th class="infobox-label">Country</th>
<td class="infobox-data"> Fensolland <br> </td></tr></table>"""


def geo(body: str) -> str:
    return f'<p>text</p><span class="geo">{body}</span>'


CASES = [
    # name, status, body, country, lat, lon, population, size, year, method
    ("a", 200, PAGE_A, "Germany", 52.52, 13.405, 3685265, Decimal("3.69"), 2023, "primary"),
    ("b", 200, PAGE_B.format(city="1,964,021"), "Not found", None, None, 1964021, Decimal("1.96"), 2022, "fallback"),
    ("footnote", 200, PAGE_B.format(city="1,964,021[2]"), "Not found", None, None, 19640212, Decimal("19.64"), 2022, "fallback"),
    ("no digits", 200, PAGE_B.format(city="n/a"), "Not found", None, None, 0, Decimal("0.00"), 2022, "fallback"),
    ("fifth row", 200, PAGE_B_FIFTH, "Not found", None, None, 0, Decimal("0.00"), 2022, "none"),
    ("bare row", 200, BARE_ROW, "Not found", None, None, 3685265, Decimal("3.69"), 3685, "primary"),
    ("no tr", 200, NO_TR, "Not found", None, None, 1000, Decimal("0.00"), 2024, "primary"),
    ("no tr, city row", 200, NO_TR + PAGE_B.format(city="1,964,021"), "Not found", None, None, 1964021, Decimal("1.96"), 2022, "fallback"),
    ("no tr, no city row", 200, NO_TR + PAGE_B_FIFTH, "Not found", None, None, 1000, Decimal("0.00"), 2022, "primary"),
    ("empty", 200, "<html><body><p>nothing here</p></body></html>", "Not found", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("two links", 200, TWO_LINKS, "UnitedKingdom", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("nbsp", 200, NBSP_COUNTRY, "Fensolland", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("bad lon", 200, geo("52.5; abc"), "Not found", 52.5, None, 0, Decimal("0.00"), 2024, "none"),
    ("bad lat", 200, geo("abc; 13.4"), "Not found", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("three parts", 200, geo("1;2;3"), "Not found", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("geo-dec only", 200, '<span class="geo-dec">52.5°N 13.4°E</span>', "Not found", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("spaced geo", 200, geo(" -21.2112 ; -36.0562 "), "Not found", -21.2112, -36.0562, 0, Decimal("0.00"), 2024, "none"),
    ("not found page", 404, PAGE_A, "Not found", None, None, 0, Decimal("0.00"), 2024, "none"),
    ("round down", 200, PAGE_B.format(city="1,015,000"), "Not found", None, None, 1015000, Decimal("1.01"), 2022, "fallback"),
    ("round even", 200, PAGE_B.format(city="1,125,000"), "Not found", None, None, 1125000, Decimal("1.12"), 2022, "fallback"),
    ("round zero", 200, PAGE_B.format(city="5,000"), "Not found", None, None, 5000, Decimal("0.00"), 2022, "fallback"),
]


@pytest.fixture(scope="module")
def facts(spark):
    at = dt.datetime(2026, 7, 1, 7, 0)
    rows = [(name, "https://encyclopedia.example/wiki/x", status, body, at) for name, status, body, *_ in CASES]
    rows.append(rows[0])  # the same page landed twice counts once
    df = spark.createDataFrame(rows, "city_name string, url string, status int, body string, fetched_at timestamp_ntz")
    raw = pages.page_cells(df).cache()
    g = {r["city_name"]: r for r in pages.geo_columns(raw).collect()}
    p = {r["city_name"]: r for r in pages.population_columns(raw).collect()}
    assert len(g) == len(CASES)
    return g, p


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_page_case(facts, case):
    name, _, _, country, lat, lon, population, size, year, method = case
    g, p = facts
    assert (g[name]["country"], g[name]["latitude"], g[name]["longitude"]) == (country, lat, lon)
    got = p[name]
    assert (got["population"], got["population_size"], got["census_year"], got["method"]) == (population, size, year, method)


def test_reader_tolerates_broken_markup():
    # Unclosed cells and a stray end tag, invented for the test.
    raw = pages.read_page('<table class="infobox"><tr><th class="infobox-label">Country<td class="infobox-data">X</table></div>')
    assert raw["country_text"] is None
    raw = pages.read_page('<table class="infobox"><tr><th class="infobox-label">Country</th><td class="infobox-data">Y<br>Z</td></tr>')
    assert raw["country_text"] == "YZ"
