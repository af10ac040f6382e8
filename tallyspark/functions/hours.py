"""Hour of day from ``h:m:s`` text and hour-range predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.numbers import strict_int

# Night: from 20:00 up to, but not including, 06:00.
NIGHT_START = 20
NIGHT_END = 6


def hour_of(time: Column | str) -> Column:
    """Integer before the first ':' (the whole text when there is none), with no range check,
    so '24:00:00' gives 24. NULL when that text is not a strict 32-bit integer."""
    c = F.col(time) if isinstance(time, str) else time
    return strict_int(F.substring_index(c, ":", 1))


def in_hours(hour: Column | str, start: int, end: int) -> Column:
    """Half-open hour range [start, end); it wraps past midnight when start > end."""
    h = F.col(hour) if isinstance(hour, str) else hour
    if start <= end:
        return (h >= start) & (h < end)
    return (h >= start) | (h < end)


def is_night(hour: Column | str) -> Column:
    """Night is hour >= 20 or hour < 6; out-of-range hours such as 24 count as night."""
    return in_hours(hour, NIGHT_START, NIGHT_END)
