"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def is_valid_point(lat: Column, lng: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which exporters write for an unknown location."""
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between two points in km, or null if any coordinate is null."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = sin(radians(lng_b - lng_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
