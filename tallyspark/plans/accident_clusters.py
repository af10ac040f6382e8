"""Each district's most unusual stretch of weeks with too many accidents (a space-time scan).

Every stretch of up to eight weeks in every district is compared with what the district's share of
all accidents makes likely. So many stretches are tried that some look unusual by chance alone;
how often follows from replicates in which the accidents' dates are dealt out anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date

MONDAY = dt.date(1970, 1, 5)


def scores(counts: np.ndarray, weekly: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of weeks up to the longest: that number, and for every district (row) and
    first week the accidents, the expected ones and the log-likelihood ratio of an excess (0
    without one). weekly: all districts' accidents per week."""
    n, own = weekly.sum(), counts.sum(1, keepdims=True)
    sums = np.concatenate([np.zeros_like(own), counts.cumsum(1)], 1)
    whole = np.concatenate([[0], weekly.cumsum()])
    for weeks in range(1, min(longest, len(weekly)) + 1):
        c = sums[:, weeks:] - sums[:, :-weeks]
        e = own * (whole[weeks:] - whole[:-weeks]) / n
        more = c > e
        inside = c * np.log(np.where(more, c, 1) / np.where(more, e, 1))
        rest = (n - c) * np.log(np.where(more & (c < n), n - c, 1) / np.where(more & (c < n), n - e, 1))
        yield weeks, c, e, np.where(more, inside + rest, 0.0)


def unusual_accident_clusters(accidents: DataFrame, longest: int = 8, replicates: int = 1999, seed: int = 1) -> DataFrame:
    """(district, first_week, weeks, accidents, expected, score, p_value) per district with more
    accidents than expected in some stretch of weeks, for the one with the highest score.

    Each accident counts once; those without a district or a real date are left out. p_value is
    the share of replicates in which any district has a stretch that scores as high. Spark counts
    the accidents per district and week and runs the replicates; these need the totals per district
    and per week alone, however many accidents there are (up to a billion)."""
    spark = accidents.sparkSession
    once = accidents.select("accident_id", "district", strict_date("acc_date").alias("day")).dropDuplicates(["accident_id"]).dropna(subset=["district", "day"])
    week = F.floor(F.date_diff("day", F.lit(MONDAY)) / 7)
    cells = once.groupBy("district", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = dict(cells.groupBy("week").agg(F.sum("n")).collect())
    schema = "district string, first_week date, weeks int, accidents long, expected double, score double"
    if not totals:
        return spark.createDataFrame([], f"{schema}, p_value double")
    first = min(totals)
    weekly = np.array([totals.get(w, 0) for w in range(first, max(totals) + 1)])
    districts = np.array([r[1] for r in cells.groupBy("district").agg(F.sum("n")).orderBy("district").collect()])

    def highest(district: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1, len(weekly)), np.int64)
        counts[0, district["week"] - first] = district["n"]
        best = None
        for weeks, c, e, score in scores(counts, weekly, longest):
            at = int(np.argmax(score[0] >= score[0].max() - 1e-9))  # the earliest of equals
            if score[0, at] > 0 and (best is None or score[0, at] > best[-1] + 1e-9):
                best = district["district"].iloc[0], MONDAY + dt.timedelta(7 * (first + at)), weeks, int(c[0, at]), float(e[0, at]), float(score[0, at])
        return pd.DataFrame([best] if best else [], columns=["district", "first_week", "weeks", "accidents", "expected", "score"])

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            top = []
            for number in batch["id"]:
                pick, left, rows = np.random.default_rng([seed, number]), weekly.copy(), []
                for size in districts:
                    rows.append(pick.multivariate_hypergeometric(left, size, method="marginals"))
                    left = left - rows[-1]
                top.append(max(float(score.max()) for *_, score in scores(np.array(rows), weekly, longest)))
            yield pd.DataFrame({"top": top})

    observed = cells.groupBy("district").applyInPandas(highest, schema)
    by_chance = np.sort([r.top for r in spark.range(replicates).mapInPandas(replicate, "top double").collect()])
    known = F.lit([float(v) for v in by_chance])
    as_high = F.size(F.filter(known, lambda top: top >= F.col("score") - 1e-9))
    return observed.withColumn("p_value", as_high / replicates)
