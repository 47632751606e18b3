"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km for coordinates in degrees, or null if any is null."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    h = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    # Floating-point error can push h just outside [0, 1]. Avoid least(), which would turn a null into a distance.
    clamped = when(h > 1, 1.0).otherwise(F.abs(h))
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
