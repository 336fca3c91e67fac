"""Distance join: points of one table within a radius of points of another.

A radius join has no equality key, so Spark would plan a nested loop. Both
sides are put on a latitude/longitude grid instead. A point of the probing
side lists every cell its radius can reach: latitudes within the angular
radius, and longitudes within ``asin(sin(d) / cos(lat))`` of its own,
widened towards the poles (the whole ring once the cap covers a pole) and
wrapped at ±180°. The join is an equi-join on the cell, followed by the
exact haversine filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.geo import EARTH_RADIUS_KM, haversine_km


def _grid(radius_km: float) -> tuple[float, int, float]:
    """(latitude cell in degrees, number of longitude cells, longitude cell in degrees)."""
    cell = max(math.degrees(radius_km / EARTH_RADIUS_KM), 1e-3)
    n_lon = max(1, math.ceil(360.0 / cell))
    return cell, n_lon, 360.0 / n_lon


def _lat_cell(lat: Column, cell: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(cell)).cast("long")


def _lon_cell(lon: Column, lon_cell: float, n_lon: int) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(lon_cell)).cast("long"), F.lit(n_lon))


def cells_of(df: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Adds ``_lat_cell`` and ``_lon_cell``: the one cell each point lies in."""
    cell, n_lon, lon_cell = _grid(radius_km)
    return df.withColumn("_lat_cell", _lat_cell(F.col(lat), cell)).withColumn(
        "_lon_cell", _lon_cell(F.col(lon), lon_cell, n_lon)
    )


def reach_cells(df: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """One row per cell a point's radius can reach (``_lat_cell``, ``_lon_cell``)."""
    cell, n_lon, lon_cell = _grid(radius_km)
    margin = 1e-9
    d = math.degrees(radius_km / EARTH_RADIUS_KM) + margin
    la, lo = F.col(lat).cast("double"), F.col(lon).cast("double")
    near_pole = (F.abs(la) + F.lit(d)) >= F.lit(90.0)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(d))) / F.cos(F.radians(F.abs(la))))))
    lo_raw = F.floor((lo - dlon + F.lit(180.0)) / F.lit(lon_cell)).cast("long")
    hi_raw = F.floor((lo + dlon + F.lit(180.0)) / F.lit(lon_cell)).cast("long")
    whole_ring = near_pole | ((hi_raw - lo_raw + 1) >= F.lit(n_lon))
    lon_cells = F.when(whole_ring, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lo_raw, hi_raw), lambda x: F.pmod(x, F.lit(n_lon)))
    )
    lat_cells = F.sequence(_lat_cell(la - F.lit(d), cell), _lat_cell(la + F.lit(d), cell))
    return df.withColumn("_lat_cell", F.explode(lat_cells)).withColumn("_lon_cell", F.explode(F.array_distinct(lon_cells)))


def within_radius(
    centers: DataFrame,
    points: DataFrame,
    radius_km: float,
    center_cols: tuple[str, str] = ("latitude", "longitude"),
    point_cols: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """Pairs of (center, point) at most ``radius_km`` apart, with ``distance_km``.

    Columns of both sides are kept; clashing coordinate names are suffixed
    ``_c`` (centers) and ``_p`` (points). Rows with a NULL coordinate take no part.
    """
    clat, clon = center_cols
    plat, plon = point_cols
    c = centers.where(F.col(clat).isNotNull() & F.col(clon).isNotNull())
    p = points.where(F.col(plat).isNotNull() & F.col(plon).isNotNull())
    c = c.withColumnRenamed(clat, "_clat").withColumnRenamed(clon, "_clon")
    p = p.withColumnRenamed(plat, "_plat").withColumnRenamed(plon, "_plon")
    probes = reach_cells(c, "_clat", "_clon", radius_km)
    homes = cells_of(p, "_plat", "_plon", radius_km)
    j = probes.join(homes, ["_lat_cell", "_lon_cell"]).drop("_lat_cell", "_lon_cell")
    dist = haversine_km(
        F.col("_clat").cast("double"), F.col("_clon").cast("double"), F.col("_plat"), F.col("_plon")
    )
    return j.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)
