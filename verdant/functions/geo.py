"""Geometry on the sphere: distances, offsets and GeoJSON points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2))
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


GEOJSON_POINT = "struct<type: string, coordinates: array<double>>"


def geojson_point_lon_lat(geo) -> tuple[Column, Column]:
    """(lon, lat) of a GeoJSON Point; NULLs for anything else.

    Key order and white space do not matter.  Invalid JSON, another geometry
    type or fewer than two coordinates give NULL for both.
    """
    parsed = F.from_json(_col(geo), GEOJSON_POINT, {"mode": "PERMISSIVE"})
    ok = (parsed["type"] == F.lit("Point")) & (F.size(parsed["coordinates"]) >= 2)
    lon = F.when(ok, F.try_element_at(parsed["coordinates"], F.lit(1)))
    lat = F.when(ok, F.try_element_at(parsed["coordinates"], F.lit(2)))
    return lon, lat


def geojson_point(lon, lat) -> Column:
    """GeoJSON Point text with coordinates [lon, lat]."""
    return F.to_json(F.struct(F.lit("Point").alias("type"),
                              F.array(_col(lon), _col(lat)).alias("coordinates")))
