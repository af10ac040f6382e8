"""The scan for unusual accident clusters: plain scores, a planted cluster, and few false alarms."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from tallyspark.plans.accident_clusters import unusual_accident_clusters
from tallyspark.sources.tables import read_table

SCHEMA = "accident_id long, district string, acc_date string"


def _plain(rows) -> dict:
    """Highest score, first week and length per district, by trying every stretch of weeks."""
    cells = Counter((d, day - dt.timedelta(day.weekday())) for d, day in rows)
    weeks = [min(w for _, w in cells) + dt.timedelta(7 * i) for i in range((max(w for _, w in cells) - min(w for _, w in cells)).days // 7 + 1)]
    n, best = len(rows), {}
    weekly, own = Counter(), Counter()
    for (d, w), k in cells.items():
        weekly[w] += k
        own[d] += k
    for d in own:
        for length in range(1, 9):
            for i in range(len(weeks) - length + 1):
                c = sum(cells[d, w] for w in weeks[i : i + length])
                e = own[d] * sum(weekly[w] for w in weeks[i : i + length]) / n
                if c > e:
                    score = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if c < n else 0)
                    if d not in best or score > best[d][-1] + 1e-9:
                        best[d] = weeks[i], length, c, pytest.approx(e), score
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores(spark, data_root, scale):
    accidents = read_table(spark, f"{data_root}/{scale}", "accidents")
    once = {r.accident_id: r for r in accidents.select("accident_id", "district", "acc_date").collect()}.values()
    rows = []
    for r in once:
        try:
            if r.district is not None and r.acc_date and len(r.acc_date) == 10:
                rows.append((r.district, dt.date.fromisoformat(r.acc_date)))
        except ValueError:
            pass
    got = {r.district: tuple(r)[1:6] for r in unusual_accident_clusters(accidents, replicates=9).collect()}
    assert got == {d: (*b[:-1], pytest.approx(b[-1])) for d, b in _plain(rows).items()}


def test_planted_cluster_and_even_data(spark):
    pick, start = random.Random(5), dt.date(2016, 1, 4)
    rows = [(i, f"d{i % 10}", (start + dt.timedelta(pick.randrange(700))).isoformat()) for i in range(4000)]
    even = unusual_accident_clusters(spark.createDataFrame(rows, SCHEMA), replicates=400).collect()
    assert sum(r.p_value < 0.05 for r in even) <= 1
    # Made up for the test: thirty more accidents in one district within three weeks.
    planted = [(10_000 + i, "d3", (start + dt.timedelta(350 + i % 21)).isoformat()) for i in range(30)]
    got = {r.district: r for r in unusual_accident_clusters(spark.createDataFrame(rows + planted + planted, SCHEMA), replicates=400).collect()}
    assert got["d3"].p_value < 0.01 and got["d3"].weeks <= 4
    assert abs((got["d3"].first_week - start).days - 350) <= 7
    assert sum(r.p_value < 0.05 for r in got.values()) <= 2
    assert unusual_accident_clusters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chance_of_a_table_small_enough_to_shuffle(spark):
    """p_value against shuffling the dates themselves."""
    pick, start = random.Random(6), dt.date(2016, 1, 4)
    rows = [(i, "ab"[i % 3 == 0], (start + dt.timedelta(pick.randrange(60))).isoformat()) for i in range(60)]
    got = {r.district: r for r in unusual_accident_clusters(spark.createDataFrame(rows, SCHEMA)).collect()}
    districts, days = [r[1] for r in rows], [dt.date.fromisoformat(r[2]) for r in rows]
    tops = []
    for _ in range(400):
        pick.shuffle(days)
        tops.append(max(b[-1] for b in _plain(list(zip(districts, days))).values()))
    for r in got.values():
        assert r.p_value == pytest.approx(sum(t >= r.score - 1e-9 for t in tops) / 400, abs=0.08)
