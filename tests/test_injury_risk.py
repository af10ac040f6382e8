"""The logistic regression of injuries against an exact solution by Newton's method."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.plans.injury_risk import FACTORS, count_combinations, injury_risk_factors
from tallyspark.sources.tables import read_table


def _exact(rows) -> dict:
    """Odds ratio of each (factor, value) at the minimum of the penalised likelihood."""
    values = sorted({(f, r[f]) for r in rows for f in FACTORS})
    place = {v: i for i, v in enumerate(values)}
    x = np.zeros((len(rows), len(values) + 1))
    x[:, -1] = 1
    for i, r in enumerate(rows):
        x[i, [place[f, r[f]] for f in FACTORS]] = 1
    y, n = np.array([r.injured for r in rows]), np.array([r.n for r in rows])
    penalty, effects = np.diag([1.0] * len(values) + [0]), np.zeros(len(values) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ effects))
        slope = x.T @ (n * (p - y)) + penalty @ effects
        effects -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x + penalty, slope)
    assert np.abs(slope).max() < 1e-6
    return {v: np.exp(effects[i]) for v, i in place.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_solution(spark, data_root, scale):
    accidents = read_table(spark, f"{data_root}/{scale}", "accidents")
    expected = _exact(count_combinations(accidents).collect())
    got = injury_risk_factors(accidents).collect()
    assert {(r.factor, r.value) for r in got} == expected.keys() and len(got) == len(expected)
    for r in got:
        assert r.odds_ratio == pytest.approx(expected[r.factor, r.value], rel=0.002)
    total = accidents.where("injured is not null").select("accident_id").distinct().count()
    assert {f: sum(r.accidents for r in got if r.factor == f) for f in FACTORS} == dict.fromkeys(FACTORS, total)


def test_equal_outcomes_and_repeats(spark, sf0001):
    accidents = read_table(spark, sf0001, "accidents")
    for same in (0, 2):
        got = injury_risk_factors(accidents.withColumn("injured", F.lit(same))).collect()
        assert got and {r.odds_ratio for r in got} == {1.0}
    assert injury_risk_factors(accidents.limit(0)).count() == 0
    one = accidents.where("acc_time is not null").limit(40).withColumns({"weather": F.lit(" Rain "), "vehicle_color": F.lit("0")})
    got = {(r.factor, r.value): r for r in injury_risk_factors(one.union(one)).collect()}
    assert got["weather", "rain"].accidents == one.select("accident_id").where("injured is not null").distinct().count()
    assert got["vehicle_color", "unknown"].odds_ratio == pytest.approx(1)
