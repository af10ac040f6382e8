"""Ranking operators.

Ranks are computed on aggregated rows (one row per state, month, color, city, word ...).
Global ranks without a grouping key run in one task, so they are meant for aggregates of a
bounded key domain; per-group ranks are partitioned by the group. ``top_k_with_ties`` is cut
map-side before its shuffle, so a group holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(measure: str | Column) -> Column:
    c = F.col(measure) if isinstance(measure, str) else measure
    return c.desc()


def rank_desc(
    df: DataFrame, measure: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Adds rank = 1 + number of rows (of the same group) with a strictly larger measure, so
    equal measures share a rank and the next rank is skipped. Every row is kept."""
    w = Window.partitionBy(*by).orderBy(_desc(measure))
    return df.withColumn(name, F.rank().over(w))


def collapse_ties(
    df: DataFrame, label: str, measure: str, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Keeps one row per distinct measure (per group): the greatest label in byte order.
    The other labels sharing that measure are dropped. ``extra`` columns must be functions of
    the measure (such as a share of a fixed total) and are carried along."""
    return df.groupBy(*by, measure, *extra).agg(F.max(label).alias(label))


def ranked_collapsed(
    df: DataFrame,
    label: str,
    measure: str,
    by: Sequence[str] = (),
    name: str = "rank",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Collapses equal measures to their greatest label, then numbers the survivors 1, 2, ...
    from the largest measure down. Columns: by..., label, measure, extra..., rank."""
    collapsed = collapse_ties(df, label, measure, by, extra)
    w = Window.partitionBy(*by).orderBy(_desc(measure))
    return collapsed.select(*by, label, measure, *extra, F.row_number().over(w).alias(name))


def top_k_with_ties(
    df: DataFrame,
    k: int,
    measure: str,
    by: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group (1 + rows with a strictly larger measure) is <= k;
    ties at the cut are all kept.

    Spark plans a rank filter like this with a partial window group limit in every map task
    before the shuffle: each task keeps only its own top k (with ties) of every group, which
    always contains the rows of the group's top k. So a group holding a large share of the
    rows is cut where it is read, and the shuffle carries at most k + ties rows per group
    and task; the final, exact rank runs after it.
    """
    w = Window.partitionBy(*by).orderBy(_desc(measure))
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
