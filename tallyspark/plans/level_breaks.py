"""When a state's monthly casualties moved to a lastingly higher or lower level."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.incidents import clean_incidents_table


def best_cuts(x: list[int], least: int = 6) -> list[int]:
    """Where to cut the series into runs of ``least`` values or more: the division with the
    smallest sum of squared differences from the runs' means and a price per cut, which follows
    the noise between neighbours. Among equals the fewest runs count, then the earlier cut.

    Sums are exact. The best division of every rest of the series into every number of runs
    follows from those of shorter rests."""
    n = len(x)
    if n < 2 * least:
        return []
    total, squares = [0], [0]
    for v in x:
        total.append(total[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((total[b] - total[a]) ** 2, b - a)

    @lru_cache(None)
    def rest(start: int, cuts: int) -> tuple[Fraction, tuple[int, ...]]:
        if not cuts:
            return spread(start, n), ()
        found = []
        for cut in range(start + least, n - least * cuts + 1):
            cost, later = rest(cut, cuts - 1)
            found.append((spread(start, cut) + cost, (cut, *later)))
        return min(found)

    price = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / (n - 1) * math.log(n)
    options = [rest(0, cuts) for cuts in range(n // least)]
    return list(min((float(cost) + price * len(cuts), len(cuts), cuts) for cost, cuts in options)[2])


def state_casualty_level_breaks(incidents: DataFrame, least: int = 6) -> DataFrame:
    """(state_key, first_month, last_month, casualties, level) per run of months in which a
    state's casualties kept one level; see ``best_cuts``.

    Each incident counts once, in the month of its date; months without any between a state's
    first and last incident count 0. Spark sums the incidents, and each state's months, a few
    hundred numbers at most, are then divided by themselves."""
    rows = clean_incidents_table(incidents).select("state_key", "incident_date", "casualties").dropna()
    month = F.year("incident_date") * 12 + F.month("incident_date") - 1
    months = rows.groupBy("state_key", month.alias("month")).agg(F.sum("casualties").alias("casualties"))

    def runs(state: pd.DataFrame) -> pd.DataFrame:
        series = state.set_index("month")["casualties"]
        first, last = int(series.index.min()), int(series.index.max())
        x = [int(v) for v in series.reindex(range(first, last + 1), fill_value=0)]
        ends = [0, *best_cuts(x, least), len(x)]

        def name(i: int) -> str:
            return f"{(first + i) // 12:04}-{(first + i) % 12 + 1:02}"

        return pd.DataFrame(
            [(state["state_key"].iloc[0], name(a), name(b - 1), sum(x[a:b]), sum(x[a:b]) / (b - a)) for a, b in zip(ends, ends[1:])],
            columns=["state_key", "first_month", "last_month", "casualties", "level"],
        )

    return months.groupBy("state_key").applyInPandas(runs, "state_key string, first_month string, last_month string, casualties long, level double")
