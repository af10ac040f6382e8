"""Level breaks, tag rules and place sketches against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs.incidents import reporting_places_by_span
from tallyspark.plans import place_sketches
from tallyspark.plans.incidents import clean_incidents_table
from tallyspark.plans.level_breaks import best_cuts, state_casualty_level_breaks
from tallyspark.plans.tag_rules import characteristic_rules
from tallyspark.sources.tables import read_table


def _all_divisions(n: int, least: int):
    for cuts in range(n // least):
        for places in itertools.combinations(range(least, n - least + 1), cuts):
            if all(b - a >= least for a, b in zip(places, places[1:])):
                yield list(places)


def test_cuts_are_the_best_of_all():
    pick = random.Random(1)
    for n in (1, 5, 11, 12, 13, 18, 24):
        for levels in ([5], [0, 9], [3, 3, 8], [2, 30, 2]):
            x = [pick.choice([0, 1, 2]) * pick.choice([0, 1]) + levels[i * len(levels) // n] for i in range(n)]
            price = sum((a - b) ** 2 for a, b in zip(x, x[1:])) / max(1, n - 1) * math.log(n)

            def cost(cuts):
                runs = [x[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
                return sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + price * len(cuts)

            expected = min(_all_divisions(n, 6), key=lambda c: (round(cost(c), 6), len(c), c), default=[])
            assert best_cuts(x) == expected, x


def test_runs_cover_each_series(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    runs = state_casualty_level_breaks(incidents).orderBy("state_key", "first_month").collect()
    for a, b in zip(runs, runs[1:]):
        if a.state_key == b.state_key:
            year, month = map(int, a.last_month.split("-"))
            assert b.first_month == f"{year + month // 12}-{month % 12 + 1:02}"
    rows = clean_incidents_table(incidents).select("state_key", "incident_date", "casualties").dropna()
    assert sum(r.casualties for r in runs) == rows.agg(F.sum("casualties")).first()[0]
    assert len(runs) > len({r.state_key for r in runs}) - 1 > 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_of_all_tag_sets(spark, data_root, scale):
    incidents = read_table(spark, f"{data_root}/{scale}", "incidents")
    latest: dict = {}
    for r in incidents.select("incident_id", "reported_at", "characteristics").collect():
        if r.incident_id not in latest or r.reported_at > latest[r.incident_id][0]:
            latest[r.incident_id] = r.reported_at, frozenset(t for t in r.characteristics or [] if t is not None)
    carried = [tags for _, tags in latest.values() if tags]
    sets = Counter(frozenset(s) for tags in carried for k in range(1, len(tags) + 1) for s in itertools.combinations(tags, k))
    n, expected = len(carried), {}
    for tags, together in sets.items():
        if len(tags) > 1 and together >= 10 and together >= 0.001 * n:
            for then in tags:
                confidence = together / sets[tags - {then}]
                expected[tuple(sorted(tags - {then})), then] = together, confidence, confidence / (sets[frozenset([then])] / n)
    got = {(tuple(r.if_tags), r.then_tag): tuple(r[2:]) for r in characteristic_rules(incidents).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
    assert characteristic_rules(incidents.limit(0)).count() == 0


def test_places_by_span(spark, sf001, tmp_path):
    incidents = read_table(spark, sf001, "incidents")
    exact: dict = {}
    for r in incidents.select("state", "city_or_county", "reported_at").dropna().collect():
        day = r.reported_at.date()
        for key in (("month", day.replace(day=1)), ("year", day.replace(month=1, day=1)), ("all", None)):
            exact.setdefault(key, set()).add((r.state, r.city_or_county))
    got = reporting_places_by_span(spark, sf001, str(tmp_path / "days")).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.est_places == pytest.approx(len(exact[r.span, None if r.span == "all" else r.first_day]), rel=0.05)
        assert r.span != "year" or r.last_day == r.first_day.replace(month=12, day=31)


def test_new_days_are_added_to_stored_summaries(spark, sf001, tmp_path):
    incidents, table = read_table(spark, sf001, "incidents"), str(tmp_path / "days")
    place_sketches.add_reports(incidents.where("reported_at < '2016-07-01'"), table)
    before = place_sketches.places_between(spark, table, "2015-01-01", "2015-12-31")
    place_sketches.add_reports(incidents.where("reported_at >= '2016-06-01'"), table)  # June comes again
    assert place_sketches.places_between(spark, table, "2015-01-01", "2015-12-31") == before > 0
    june = incidents.where("reported_at >= '2016-06-01' and reported_at < '2016-07-01'").select("state", "city_or_county").dropna().distinct().count()
    assert place_sketches.places_between(spark, table, "2016-06-01", "2016-06-30") == pytest.approx(june, rel=0.05)
    assert place_sketches.places_between(spark, table, "1990-01-01", "1990-01-02") == 0
    assert dt.date(2016, 6, 1) in {r.first_day for r in place_sketches.places_by_span(spark.read.parquet(table)).collect()}
