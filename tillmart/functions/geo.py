"""Coordinate validation and distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: Column | str, lng: Column | str) -> Column:
    """Check coordinate bounds. Return false if either is out of range, otherwise null if either is null."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two ``lat``/``lng`` structs in degrees, or null if either is null."""
    lat_term = sin(radians(destination["lat"] - origin["lat"]) / 2) ** 2
    lng_term = sin(radians(destination["lng"] - origin["lng"]) / 2) ** 2
    haversine = (
        lat_term
        + cos(radians(origin["lat"])) * cos(radians(destination["lat"])) * lng_term
    )
    # Floating-point error can push the haversine of antipodal points just above 1, where arcsine is undefined.
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(
        origin.isNotNull() & destination.isNotNull(), central_angle * EARTH_RADIUS_KM
    )
