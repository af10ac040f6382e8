"""Row filters shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "0"
TOTAL_LABEL = "total"


def drop_unknown(df: DataFrame, col: str, sentinel: str = UNKNOWN) -> DataFrame:
    """Drops rows whose ``col`` is exactly the unknown marker (and NULLs); '00' or ' 0' stay.
    The rows leave both the counts and any total taken afterwards."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != sentinel))


def drop_total_row(df: DataFrame, label: str, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Drops the grand-total line from saved counts before shares are taken."""
    return df.where(F.col(label) != total_label)


def at_least(df: DataFrame, measure: str, n: int) -> DataFrame:
    """Keeps aggregated groups whose ``measure`` is at least ``n`` (a HAVING clause)."""
    return df.where(F.col(measure) >= int(n))
