"""Grouped sums and counts.

Every aggregate here is a plain ``groupBy``/``rollup``, so Spark plans a partial (map-side)
aggregate before the shuffle: a hot key such as one state holding a third of all rows is
collapsed to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str | Column], measure: Column, name: str) -> DataFrame:
    """One row per key with the sum of ``measure``."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """One row per key with its number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_with_total(
    df: DataFrame,
    key: str,
    name: str = "n",
    total_label: str = "total",
    flag: str = "is_total",
) -> DataFrame:
    """Rows per key plus one grand-total row labelled ``total_label``.

    The total row is told apart by ``grouping()``, not by its label, so a key that happens to
    be spelled like the total label stays an ordinary row and is counted once. Empty input
    gives no rows at all (``rollup`` emits no total for an empty group set).
    """
    g = "__grouping"
    rolled = df.rollup(key).agg(F.count(F.lit(1)).alias(name), F.grouping(key).alias(g))
    is_total = F.col(g) == 1
    return rolled.select(
        F.when(is_total, F.lit(total_label)).otherwise(F.col(key)).alias(key),
        F.col(name),
        is_total.alias(flag),
    )


def global_sum(
    df: DataFrame, measure: Column, label: str, label_col: str = "label", name: str = "n"
) -> DataFrame:
    """One row holding the sum of ``measure`` under a constant label; no row on empty input
    (a constant-key ``groupBy``, unlike a bare ``agg``, emits nothing for no input)."""
    return df.groupBy(F.lit(label).alias(label_col)).agg(F.sum(measure).alias(name))
