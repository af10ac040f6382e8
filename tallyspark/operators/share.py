"""Percentage shares of a total.

Shares are taken over aggregated rows - one per color, state or label - so the total is a
window sum over those rows: no second scan of the input and no driver round trip. With no
grouping the window holds every aggregated row in one task, which is meant for key domains
of bounded size (colors, states, months).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numbers import percent


def share_within(
    df: DataFrame, n: str, by: Sequence[str] = (), name: str = "pct", total_name: str | None = None
) -> DataFrame:
    """Adds ``name`` = percent(n, sum of n within the row's group; all rows when ``by`` is
    empty). Rows of a group whose total is zero are dropped."""
    group_total = F.sum(F.col(n)).over(Window.partitionBy(*by))
    out = df.withColumn("__group_total", group_total).where(F.col("__group_total") != 0)
    out = out.withColumn(name, percent(F.col(n), F.col("__group_total")))
    if total_name:
        return out.withColumnRenamed("__group_total", total_name)
    return out.drop("__group_total")


def share_of_total(df: DataFrame, n: str = "n", name: str = "pct") -> DataFrame:
    """Adds ``name`` = percent(n, sum of n over all rows). A zero total gives no rows."""
    return share_within(df, n, (), name)
