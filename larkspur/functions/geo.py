"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat: Column, lon: Column, lat0: float, lon0: float) -> Column:
    """Haversine distance in metres between (lat, lon) and a fixed centre, on a sphere of
    radius 6,371 km. Null when either coordinate is null."""
    phi1, phi2 = F.radians(F.lit(lat0)), F.radians(lat)
    dphi = F.radians(lat - F.lit(lat0))
    dlmb = F.radians(lon - F.lit(lon0))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(1 - a)))
