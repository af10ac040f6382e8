"""Date handling. Dates arrive as unvalidated text; the year and month keys are text pieces
kept byte for byte, while the calendar analyses accept only real ``yyyy-MM-dd`` dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_piece(date: Column | str) -> Column:
    """Text before the first '-', or the whole text when there is none ('' stays '')."""
    return F.substring_index(_col(date), "-", 1)


def month_piece(date: Column | str) -> Column:
    """Second '-' piece of the date text, NULL when there is none. Trailing empty pieces are
    dropped before splitting, as a plain string split on '-' does, so '2016-' has no month.
    '5' and '05' stay different keys."""
    trimmed = F.regexp_replace(_col(date), r"-+\z", "")
    return F.get(F.split(trimmed, "-", -1), 1)


def strict_date(date: Column | str) -> Column:
    """DATE when the text is exactly ``yyyy-MM-dd`` and a real calendar date, else NULL."""
    c = _col(date)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
