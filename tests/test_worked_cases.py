"""Analyses over a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from tallyspark.plans import analytics, incidents
from tallyspark.plans import text as txt
from tallyspark.sources.tables import TABLE_SCHEMAS


def reports(spark, *rows):
    """Incident reports from (id, date, state, killed, injured, latitude, longitude, tags, month of arrival)."""
    full = [(i, day, state, "C", "A", k, n, lat, lon, tags, None, dt.datetime(2016, month, 20)) for i, day, state, k, n, lat, lon, tags, month in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["incidents"])


def corrected(spark):
    return reports(
        spark,
        (1, "2016-01-05", "Ohio", 1, 1, None, None, ["gang", "gang", None], 1),
        (1, "2016-01-05", "Ohio", 1, 1, None, None, ["gang", "gang", None], 1),  # delivered twice
        (1, "2016-01-05", "Ohio", 1, 4, None, None, ["home"], 3),
        (2, "2016-01-09", "Ohio", 0, 2, None, None, ["home", "home"], 2),
        (2, "2016-02-09", "Ohio", 0, 2, None, None, ["home", "home"], 4),
        (3, "2016/01/09", "Utah", 9, 9, None, None, None, 5),
    )


def test_revisions(spark):
    got = sorted(map(tuple, incidents.incident_revisions(corrected(spark)).collect()))
    assert got == [(1, 2, 2, 5, 3), (2, 2, 2, 2, 0)]


def test_tags_of_latest_reports(spark):
    assert [tuple(r) for r in incidents.characteristic_tag_counts(corrected(spark)).collect()] == [("home", 2, 7)]


def test_months_as_known(spark):
    got = sorted(map(tuple, incidents.monthly_casualties_as_known(corrected(spark)).collect()))
    assert got == [
        ("2016-01", "2016-01", 1, 2),
        ("2016-01", "2016-02", 2, 4),
        ("2016-01", "2016-03", 2, 7),
        ("2016-01", "2016-04", 1, 5),
        ("2016-01", "2016-05", 1, 5),
        ("2016-02", "2016-04", 1, 2),
        ("2016-02", "2016-05", 1, 2),
    ]


def test_lines_without_report_and_reports_without_line(spark):
    at = [dt.datetime(2016, month, 20) for month in range(13) if month]
    lines = [
        ("f", 1, 1, "2016-01-05", at[0]),
        ("f", 2, 1, "2016-01-05", at[2]),
        ("f", 3, 2, "2016-01-10", at[1]),  # the date changed in loading
        ("f", 4, None, None, at[1]),
        ("f", 4, None, None, at[1]),
        ("f", 5, 2, "2016-02-09", at[3]),
    ]
    got = incidents.feed_line_reconciliation(spark.createDataFrame(lines, TABLE_SCHEMAS["feed_receipts"]), corrected(spark))
    assert sorted(map(repr, (tuple(r)[:5] for r in got.collect()))) == sorted(map(repr, [
        ("incidents", "f", 3, 2, "2016-01-10"),
        ("incidents", "f", 4, None, None),
        ("incidents", "f", 4, None, None),
        ("feed", None, None, 2, "2016-01-09"),
        ("feed", None, None, 3, "2016/01/09"),
    ]))


def test_hotspots_north_south_and_across_the_date_line(spark):
    places = [(70.0, 20.0), (-45.0, 170.0), (0.0, 180.0)]
    rows = [(i, "2016-01-01", "S", 1, 0, places[i % 3][0], (places[i % 3][1] + (i % 2 - 0.5) + 180) % 360 - 180, [], 1) for i in range(120)]
    got = sorted((round(r.center_latitude), round(r.center_longitude) % 360, r.incidents) for r in analytics.incident_hotspot_clusters(reports(spark, *rows), k=3).collect())
    assert got == [(-45, 170, 40), (0, 180, 40), (70, 20, 40)]


def test_tfidf_splits_a_word_of_every_document(spark):
    rows = [(i, 1, f"the the word{i}") for i in range(3000)]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["text_lines"])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        terms = txt.tfidf_top_terms(lines.repartition(8), k=1)
        got = terms.collect()
        assert "skew=true" in terms._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert {r.doc_id: r.word for r in got} == {i: f"word{i}" for i in range(3000)}
    assert all(math.isclose(r.score, math.log(3000) / 3) for r in got)
