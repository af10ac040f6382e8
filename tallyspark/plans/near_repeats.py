"""Incidents that soon follow others close by.

Distances are taken between points on the unit sphere, which needs no special case at the poles
or at the 180th meridian. A grid of cubes twice as wide as the greatest distance, and spans of as
many days as an incident may look back, limit the candidates: each incident is sent to the cubes and
spans in which it can be a forerunner, few of them, as most of a cube's neighbours are out of reach.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date
from tallyspark.plans.incidents import latest_reports

EARTH_RADIUS_KM = 6371.0


def _degrees(name: str, most: int) -> Column:
    return F.col(name).between(-most, most)  # false for NaN, which sorts above every number


def _touched(low: Column, high: Column, width: float) -> Column:
    """A row for each cell of a grid that the interval touches."""
    return F.explode(F.sequence(F.floor(low / width), F.floor(high / width)))


def _cube(numbers: list[Column], width: float) -> Column:
    """A cube's three numbers as one, which takes less room in every row sent."""
    per_axis = math.ceil(1 / width) + 4
    x, y, z = numbers
    return ((x * per_axis + y) * per_axis + z).alias("cube")


def within_reach(spots: DataFrame, width: float, days: int) -> DataFrame:
    """A copy of each spot for every cube that has points within ``width`` of it, and for every
    span that has one of the ``days`` days after it."""
    side, day = 2 * width, F.unix_date("incident_date")
    copies = spots.select("incident_date", "n", "x", "y", "z", _touched(day + 1, day + days, days).alias("span"))
    reach = width * (1 + 1e-9)  # rounding must not lose a cube
    for c in "xyz":
        copies = copies.select("*", _touched(F.col(c) - reach, F.col(c) + reach, side).alias(f"c{c}"))
    cube = [F.col(f"c{c}") for c in "xyz"]
    outside = [F.greatest(k * side - F.col(c), F.col(c) - (k + 1) * side, F.lit(0.0)) for k, c in zip(cube, "xyz")]
    from_centre = F.sqrt(sum((k + 0.5) ** 2 for k in cube)) * side  # some cubes miss the sphere's surface
    near = (sum(x**2 for x in outside) <= reach**2) & (F.abs(from_centre - 1) <= 0.87 * side)
    return copies.where(near).select("incident_date", "n", "x", "y", "z", "span", _cube(cube, width))


def near_repeat_incidents(incidents: DataFrame, km: float = 5.0, days: int = 14) -> DataFrame:
    """(incident_id, incident_date, forerunners, days_since_last) for every incident that follows
    others 1 to ``days`` days later and at most ``km`` away along the earth's surface.

    Each incident counts once, as in its latest report; those without a real date or valid
    coordinates are left out. Incidents of one day at one spot (feeds often send a city's centre)
    are joined as a single point with their number. Adaptive execution splits a crowded cell
    over several tasks; its forerunners are counted before they are sent on.
    """
    width = 2 * math.sin(km / EARTH_RADIUS_KM / 2)  # the distance as a straight line between unit vectors
    rows = latest_reports(incidents, ["incident_date", "latitude", "longitude"]).select(
        "incident_id", strict_date("incident_date").alias("incident_date"), "latitude", "longitude"
    )
    rows = rows.where(F.col("incident_date").isNotNull() & _degrees("latitude", 90) & _degrees("longitude", 180))
    spots = rows.groupBy("incident_date", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = spots.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    span = F.floor(F.unix_date("incident_date") / days).alias("span")
    later = spots.select("*", span, _cube([F.floor(F.col(c) / (2 * width)) for c in "xyz"], width)).alias("later")
    earlier = within_reach(spots, width, days).alias("earlier")
    apart = sum((F.col(f"later.{c}") - F.col(f"earlier.{c}")) ** 2 for c in "xyz")
    gap = F.date_diff("later.incident_date", "earlier.incident_date")
    same_cell = [F.col(f"later.{c}") == F.col(f"earlier.{c}") for c in ("span", "cube")]
    pairs = later.join(earlier, [*same_cell, gap.between(1, days), apart <= width**2])
    place = ["incident_date", "latitude", "longitude"]
    found = pairs.groupBy(*[F.col(f"later.{c}").alias(c) for c in place]).agg(
        F.sum("earlier.n").alias("forerunners"), F.min(gap).alias("days_since_last")
    )
    return rows.join(found, place).select("incident_id", "incident_date", "forerunners", "days_since_last")
