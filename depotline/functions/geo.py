"""Great-circle distance and transit-day banding for shipping estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used for every distance.
EARTH_RADIUS_MILES = 3958.8
# Miles covered per transit day, and the cap on transit days.
MILES_PER_TRANSIT_DAY = 450
MAX_TRANSIT_DAYS = 7
# Tiers that ship one day faster.
PREMIUM_TIERS = ("Gold", "Platinum")


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle miles between two positions given in degrees.

    Null when any coordinate is null (``least`` would otherwise skip the null).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    half_lat, half_lon = F.sin(dlat / 2), F.sin(dlon / 2)
    h = half_lat * half_lat + F.cos(p1) * F.cos(p2) * (half_lon * half_lon)
    miles = F.lit(EARTH_RADIUS_MILES) * (2 * F.asin(F.least(F.lit(1.0), F.sqrt(h))))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, miles)


def base_transit_days(miles: Column) -> Column:
    """One day per started 450 miles, capped at 7; null for a null distance."""
    days = F.least(F.lit(MAX_TRANSIT_DAYS),
                   (F.floor(miles / MILES_PER_TRANSIT_DAY) + 1).cast("int"))
    return F.when(miles.isNotNull(), F.greatest(F.lit(1), days).cast("int"))


def is_premium_tier(tier: Column) -> Column:
    """Gold or Platinum after stripping spaces and tabs; case-sensitive."""
    stripped = F.regexp_replace(tier, r"^[ \t]+|[ \t]+$", "")
    return F.coalesce(stripped.isin(*PREMIUM_TIERS), F.lit(False))


def tier_transit_days(base_days: Column, tier: Column) -> Column:
    """Premium tiers take one day off, never below one day; null stays null
    (``greatest`` alone would turn a null into 1)."""
    discounted = F.when(is_premium_tier(tier), F.greatest(F.lit(1), base_days - 1)).otherwise(base_days)
    return F.when(base_days.isNotNull(), discounted).cast("int")
