"""Near repeats against a plain version, at the poles, the 180th meridian and in a crowded cell."""

from __future__ import annotations

import datetime as dt
import math
import random

from tallyspark.plans.near_repeats import near_repeat_incidents, within_reach
from tests.rows import assert_same_rows

SCHEMA = "incident_id long, incident_date string, latitude double, longitude double, reported_at timestamp"
START = dt.date(2016, 2, 20)


def _distance(a, b) -> float:
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _rows(pick: random.Random, places, n: int, start: int = 0):
    for i in range(n):
        lat, lon = pick.choice(places)
        lat, lon = min(90.0, max(-90.0, lat + pick.uniform(-0.05, 0.05))), (lon + pick.uniform(-0.05, 0.05) + 180) % 360 - 180
        yield start + i, (START + dt.timedelta(pick.randint(0, 60))).isoformat(), lat, lon, dt.datetime(2017, 1, 1)


def test_plain_version(spark):
    pick = random.Random(1)
    rows = list(_rows(pick, [(90, 0), (-90, 70), (10, 180), (0, 0), (41.9, -87.6)], 400))
    rows += [(1000 + i, d, 89.99, lon, dt.datetime(2017, 1, 1)) for i, (d, lon) in enumerate([("2016-03-01", 0.0), ("2016-03-02", 180.0), ("2016-03-03", -90.0)])]
    expected = []
    for i, d, *a in ((r[0], dt.date.fromisoformat(r[1]), r[2], r[3]) for r in rows):
        gaps = [g for r in rows if 1 <= (g := (d - dt.date.fromisoformat(r[1])).days) <= 14 and _distance(a, r[2:4]) <= 5]
        if gaps:
            expected.append((i, d, len(gaps), min(gaps)))
    # An older report elsewhere, and incidents without a usable day or place, change nothing.
    rows += [(0, "2016-03-01", 0.0, 0.0, dt.datetime(2016, 1, 1)), (2000, "2016-3-1", 0.0, 0.0, dt.datetime(2017, 1, 1))]
    rows += [(2001 + i, "2016-03-01", lat, lon, dt.datetime(2017, 1, 1)) for i, (lat, lon) in enumerate([(None, 0.0), (math.nan, 0.0), (91.0, 0.0), (0.0, 181.0)])]
    assert len(expected) > 200
    assert_same_rows(near_repeat_incidents(spark.createDataFrame(rows, SCHEMA)).collect(), expected)


def test_crowded_cell_is_split(spark):
    pick, day = random.Random(2), dt.date(1970, 1, 1) + dt.timedelta(14 * 1200)  # the first day of a span
    crowd = [(i, (day + dt.timedelta(i % 14)).isoformat(), 41.9 + pick.random() / 500, -87.6 + pick.random() / 500, dt.datetime(2017, 1, 1)) for i in range(4000)]
    others = _rows(pick, [(lat, lon) for lat in range(-80, 80, 9) for lon in range(-170, 170, 13)], 1000, 5000)
    rows = spark.createDataFrame([*crowd, *others], SCHEMA)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = near_repeat_incidents(rows.repartition(20))
        counted = {r.incident_id: r.forerunners for r in found.collect()}
        assert all(counted.get(i, 0) >= sum(j % 14 < i % 14 for j in range(4000)) for i in range(0, 4000, 97))
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_incidents_are_sent_to_few_cells(spark):
    pick, width, rows = random.Random(3), 5 / 6371, []
    for i in range(2000):
        lat, lon = math.asin(pick.uniform(-1, 1)), pick.uniform(-math.pi, math.pi)
        rows.append((START + dt.timedelta(i % 60), 1, math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    spots = spark.createDataFrame(rows, "incident_date date, n long, x double, y double, z double")
    copies = within_reach(spots, width, 14)
    assert copies.distinct().count() == copies.count() < 12 * len(rows)
