"""Great-circle distance from latitudes and longitudes, as a column and for single values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in kilometres; null when any coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot; ``least`` would skip a null and invent a distance.
    return F.lit(2.0 * radius) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def kilometres(lat1: float | None, lon1: float | None, lat2: float | None, lon2: float | None) -> float | None:
    """``haversine_km`` of single values, for folds on executors; None when any coordinate is missing or NaN."""
    if any(v is None or math.isnan(v) for v in (lat1, lon1, lat2, lon2)):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    half = math.sin((math.radians(lon2) - math.radians(lon1)) / 2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * half**2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))
