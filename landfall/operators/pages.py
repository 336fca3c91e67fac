"""City facts from encyclopedia pages: country, coordinates, population and census year.

One Python pass per page (``mapInPandas``, Arrow batches) walks the HTML
tree and returns only raw cell texts; every rule that turns those texts
into values (splitting, number parsing, defaults, rounding) is a native
column expression afterwards, so it runs in the JVM and is testable as SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import html
from landfall.functions.text import digits_only, first_year, strip_unicode

RAW_SCHEMA = (
    "city_name string, fetched_at timestamp_ntz, status int, country_text string, geo_text string, "
    "primary_td string, primary_tr string, header_text string, city_cell string"
)

# Decimal numbers as coordinates may be written (optional sign, digits, point, exponent).
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


RAW_FIELDS = ["country_text", "geo_text", "primary_td", "primary_tr", "header_text", "city_cell"]


def read_page(body: str) -> dict:
    """Raw cell texts of one page (``None`` where an element is missing)."""
    root = html.parse(body)
    out = dict.fromkeys(RAW_FIELDS)

    for th in root.find_all("th", "infobox-label"):
        if th.only_string() == "Country":
            td = th.next_sibling("td", "infobox-data")
            if td is not None:
                out["country_text"] = td.stripped_text()
            break

    geo = root.find("span", "geo")
    if geo is not None:
        out["geo_text"] = geo.text()

    order = html.document_order(root)
    for i, node in enumerate(order):
        if isinstance(node, html.Text) and node.value == "Population" and not html.in_non_text(node):
            for later in order[i + 1 :]:
                if isinstance(later, html.Element) and later.name == "td":
                    out["primary_td"] = later.text()
                    break
            tr = node.parent if node.parent.name == "tr" else node.parent.ancestor("tr")
            if tr is not None:
                out["primary_tr"] = tr.text()
            break

    rows = []
    seen = set()
    for table in root.find_all("table", "infobox"):
        for tr in table.find_all("tr"):
            if id(tr) not in seen:
                seen.add(id(tr))
                rows.append(tr)
    order_index = {id(n): k for k, n in enumerate(order)}
    rows.sort(key=lambda r: order_index[id(r)])
    for k, row in enumerate(rows):
        header = row.find("th", "infobox-header")
        if header is not None and "Population" in header.text():
            out["header_text"] = header.text()
            for nxt in rows[k + 1 : k + 5]:
                label = nxt.find("th", "infobox-label")
                if label is not None and "City" in label.text():
                    cell = nxt.find("td", "infobox-data")
                    if cell is not None:
                        out["city_cell"] = cell.text()
                        break
            break
    return out


def _read_batches(batches):
    for pdf in batches:
        records = []
        for name, fetched_at, status, body in zip(pdf["city_name"], pdf["fetched_at"], pdf["status"], pdf["body"]):
            raw = read_page(body) if status == 200 and isinstance(body, str) else dict.fromkeys(RAW_FIELDS)
            records.append({"city_name": name, "fetched_at": fetched_at, "status": status, **raw})
        if not records:
            continue
        yield pd.DataFrame.from_records(
            records,
            columns=["city_name", "fetched_at", "status", *RAW_FIELDS],
        )


def raw_cells(pages: DataFrame) -> DataFrame:
    """The page pass: raw cell texts per landed page row, computed where the row is read.

    Bodies never cross the network: each row is parsed in place (bodies of
    failed fetches are not even shipped to Python), and only the small
    extracted texts are shuffled afterwards by :func:`distinct_cells`.
    """
    p = pages.select(
        "city_name", "fetched_at", "status", F.when(F.col("status") == 200, F.col("body")).alias("body")
    )
    return p.mapInPandas(_read_batches, RAW_SCHEMA)


def distinct_cells(raw: DataFrame) -> DataFrame:
    """One row per (city_name, fetched_at); a page landed twice counts once."""
    fields = ["status", *RAW_FIELDS]
    best = raw.groupBy("city_name", "fetched_at").agg(F.max(F.struct(*fields)).alias("_p"))
    return best.select("city_name", "fetched_at", *[F.col(f"_p.{f}").alias(f) for f in fields])


def page_cells(pages: DataFrame) -> DataFrame:
    """Raw cell texts of every distinct landed page."""
    return distinct_cells(raw_cells(pages))


def _number(text: Column) -> Column:
    t = strip_unicode(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def geo_columns(raw: DataFrame) -> DataFrame:
    """country (default 'Not found'), latitude and longitude as doubles.

    The geo text must split on ';' into exactly two parts; a bad latitude
    nulls both, a bad longitude only itself. ``latitude_text`` and ``longitude_text`` are the parts as the page has them, trimmed.
    """
    parts = F.split(F.col("geo_text"), ";")
    two = F.col("geo_text").isNotNull() & (F.size(parts) == 2)
    lat = F.when(two, _number(F.get(parts, 0)))
    lon = F.when(two & lat.isNotNull(), _number(F.get(parts, 1)))
    return raw.select(
        "city_name",
        "fetched_at",
        "status",
        F.coalesce(F.col("country_text"), F.lit("Not found")).alias("country"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.when(lat.isNotNull(), strip_unicode(F.get(parts, 0))).alias("latitude_text"),
        F.when(lon.isNotNull(), strip_unicode(F.get(parts, 1))).alias("longitude_text"),
    )


def millions(population: Column) -> Column:
    """People to millions, rounded to two places half to even, as decimal(10,2)."""
    return (F.rint(population.cast("double") / F.lit(1e6) * F.lit(100.0)) / F.lit(100.0)).try_cast("decimal(10,2)")


def population_columns(raw: DataFrame) -> DataFrame:
    """population, population_size (millions), census_year and the method that found them.

    A figure outside of any table row stands only if the infobox has no City row; its year is then the header's.
    """
    td = strip_unicode(F.replace(F.col("primary_td"), F.lit(","), F.lit("")))
    primary_value = F.when(td.rlike(INTEGER_PATTERN), td.try_cast("long"))
    primary_ok = primary_value.isNotNull() & F.col("primary_tr").isNotNull()
    city_digits = digits_only(F.col("city_cell"))
    fallback_value = F.when(F.col("city_cell").isNotNull(), F.coalesce(F.nullif(city_digits, F.lit("")).try_cast("long"), F.lit(0)))
    method = (
        F.when(primary_ok, "primary")
        .when(F.col("header_text").isNotNull() & F.col("city_cell").isNotNull(), "fallback")
        .when(primary_value.isNotNull(), "primary")
        .otherwise("none")
    )
    population = F.when(method == "fallback", fallback_value).otherwise(F.coalesce(primary_value, F.lit(0))).cast("long")
    year = F.when(primary_ok, first_year(F.col("primary_tr"))).otherwise(first_year(F.col("header_text")))
    year = F.coalesce(F.nullif(year, F.lit(0)), F.lit(2024))
    return raw.select(
        "city_name",
        "fetched_at",
        "status",
        population.alias("population"),
        millions(population).alias("population_size"),
        year.cast("int").alias("census_year"),
        method.alias("method"),
    )
