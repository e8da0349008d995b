"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.schemas import EARTH_RADIUS_M


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))).  A null or NaN
    coordinate gives null or NaN, which never passes a ``<=`` radius test.
    """
    phi1 = F.radians(_col(lat1))
    lam1 = F.radians(_col(lon1))
    phi2 = F.radians(_col(lat2))
    lam2 = F.radians(_col(lon2))
    dphi = phi2 - phi1
    dlam = lam2 - lam1
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))
