"""Splitting of comma-separated feed lines.

Feed lines are not CSV: quotes mean nothing, nothing is trimmed and a quoted comma shifts the
later fields. Trailing empty fields are dropped before splitting (a line ending in ',' has one
field less), while inner empty fields are kept as empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """ARRAY<STRING> of the fields of ``value`` after dropping trailing empty fields."""
    c = F.col(value) if isinstance(value, str) else value
    escaped = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    trimmed = F.regexp_replace(c, escaped + r"+\z", "")
    return F.split(trimmed, escaped, -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``, NULL when the line is shorter."""
    return F.get(fields, i)
