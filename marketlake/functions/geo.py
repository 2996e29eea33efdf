"""Geographic expressions evaluated inside Spark (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Bounding box of valid points for the marketplace's country, in degrees.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -30.0)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def in_country(lat: Column, lng: Column) -> Column:
    """True for a point inside the valid bounding box."""
    return lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
