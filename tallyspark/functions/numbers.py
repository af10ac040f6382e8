"""Integer parsing, casualty arithmetic and percentage rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only. Surrounding spaces, 'n/a' and
# non-ASCII digits are rejected (Spark's own cast would trim spaces).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """The field as INT when it is an optional sign followed by ASCII digits within the 32-bit
    range, else NULL. ``try_cast`` keeps the result independent of ANSI mode."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def casualties(killed: Column | str, injured: Column | str) -> Column:
    """killed + injured as BIGINT, so sums never wrap; NULL when either count is NULL."""
    return _col(killed).cast("long") + _col(injured).cast("long")


def casualties_or_zero(killed: Column | str, injured: Column | str) -> Column:
    """killed + injured where a NULL count adds 0."""
    return F.coalesce(_col(killed).cast("long"), F.lit(0)) + F.coalesce(
        _col(injured).cast("long"), F.lit(0)
    )


def percent(n: Column | str, total: Column | str) -> Column:
    """Percentage rounded to two decimals in double arithmetic, in this exact order:
    floor(n / total * 100 * 100 + 0.5) / 100. Other orders round differently (23 of 160 gives
    14.37 here, 14.38 as n * 10000 / total)."""
    ratio = _col(n).cast("double") / _col(total).cast("double")
    return F.floor(ratio * 100.0 * 100.0 + 0.5) / 100.0
