"""Report versioning: repeats, corrections and the latest report of each key.

Feeds deliver some reports twice (byte-for-byte copies) and send corrections later under the
same id. Both operators aggregate by the id where the rows are read and again after the one
shuffle, so an id with very many reports never travels whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_reports(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``; rows equal in the keys are copies, so any one is kept."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``. Rows tied on
    ``order_col`` must be copies, so the choice among them does not matter.

    Callers should project to the columns they need first; only those travel in the shuffle.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__latest"))
    return latest.select(key, *[F.col("__latest")[c].alias(c) for c in others])
