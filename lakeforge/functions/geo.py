"""Geospatial expressions on (longitude, latitude) degrees.

Distances are great-circle metres on a sphere (haversine).  Lines are arrays of
positions, each position an ``array<double>`` of longitude, latitude and an
optional altitude that is ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8

# The cafe's fixed location that distances are measured from.
CAFE_LNG = -104.97300245114094
CAFE_LAT = 39.76471253574085

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
POINT_WKT = rf"^POINT\(({_NUMBER}) ({_NUMBER})\)\z"

# Shapes as other tools write them: any letter case, and blanks between the parts.
_POSITION = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_RING = rf"\({_POSITION}(?:,{_POSITION})*+\)"
SHAPES_WKT = {"POINT": rf"(?i)^\s*POINT\s*\({_POSITION}\)\s*\z", "LINESTRING": rf"(?i)^\s*LINESTRING\s*{_RING}\s*\z",
              "POLYGON": rf"(?i)^\s*POLYGON\s*\(\s*{_RING}(?:\s*,\s*{_RING})*+\s*\)\s*\z"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(lng1: Column, lat1: Column, lng2: Column, lat2: Column,
              radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; NULL when any coordinate is NULL."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def distance_to(lng: Column | str, lat: Column | str,
                origin: tuple[float, float] = (CAFE_LNG, CAFE_LAT)) -> Column:
    """Distance in metres from a fixed (lng, lat) origin."""
    return haversine(F.lit(origin[0]), F.lit(origin[1]),
                     _col(lng).cast("double"), _col(lat).cast("double"))


def point_lng(wkt: Column | str) -> Column:
    """Longitude of 'POINT(lng lat)' text; NULL for other text."""
    w = _col(wkt)
    return F.when(w.rlike(POINT_WKT), F.regexp_extract(w, POINT_WKT, 1).cast("double"))


def point_lat(wkt: Column | str) -> Column:
    """Latitude of 'POINT(lng lat)' text; NULL for other text."""
    w = _col(wkt)
    return F.when(w.rlike(POINT_WKT), F.regexp_extract(w, POINT_WKT, 2).cast("double"))


def shape_kind(wkt: Column | str) -> Column:
    """'POINT', 'LINESTRING' or 'POLYGON' for such WKT text; NULL for other text."""
    w = _col(wkt)
    return F.coalesce(*[F.when(w.rlike(pattern), F.lit(kind)) for kind, pattern in SHAPES_WKT.items()])


def shape_rings(wkt: Column | str) -> Column:
    """Positions of a WKT shape, one array for a point or line and one for each ring of a polygon; NULL for other text."""
    def positions(ring: Column) -> Column:
        return F.transform(F.split(ring, ","), lambda p: F.transform(F.regexp_extract_all(p, F.lit(_NUMBER), F.lit(0)), lambda n: n.cast("double")))

    w = _col(wkt)
    return F.when(shape_kind(w).isNotNull(), F.transform(F.regexp_extract_all(w, F.lit(r"\(([^()]+)\)"), F.lit(1)), positions))


def fixed_text(x: Column | str, scale: int = 8) -> Column:
    """Decimal text with exactly ``scale`` digits after the point, rounded half up."""
    return _col(x).cast(f"decimal(38,{scale})").cast("string")


def line_length(positions: Column | str) -> Column:
    """Length in metres along consecutive positions; 0 for a single position.

    Consecutive pairs come from zipping the line with itself shifted by one,
    so each vertex is visited once and the line never leaves its row.
    """
    pos = _col(positions)
    n = F.size(pos)

    def segment(a: Column, b: Column) -> Column:
        return haversine(F.try_element_at(a, F.lit(1)), F.try_element_at(a, F.lit(2)),
                         F.try_element_at(b, F.lit(1)), F.try_element_at(b, F.lit(2)))

    segments = F.zip_with(F.slice(pos, 1, n - 1), F.slice(pos, 2, n - 1), segment)
    total = F.aggregate(segments, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(pos.isNull(), F.lit(None).cast("double")).when(n <= 1, F.lit(0.0)).otherwise(total)


def lngs(positions: Column | str) -> Column:
    return F.transform(_col(positions), lambda p: F.try_element_at(p, F.lit(1)))


def lats(positions: Column | str) -> Column:
    return F.transform(_col(positions), lambda p: F.try_element_at(p, F.lit(2)))


def search_lng_halfwidth(lat: Column, radius_m: float) -> Column:
    """Largest longitude difference (degrees) at which a point within ``radius_m``
    of a point at latitude ``lat`` can lie; 180 near the poles."""
    r_deg = math.degrees(radius_m / EARTH_RADIUS_M)
    cos_band = F.cos(F.radians(F.least(F.abs(lat) + F.lit(r_deg), F.lit(90.0))))
    ratio = F.lit(math.sin(radius_m / (2 * EARTH_RADIUS_M))) / cos_band
    return F.when((cos_band <= 0) | (ratio >= 1), F.lit(180.0)).otherwise(
        F.degrees(F.lit(2.0) * F.asin(ratio)) * F.lit(1.0 + 1e-9) + F.lit(1e-12))
