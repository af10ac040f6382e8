"""Queries without an exact SQL statement, checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.plans import analytics
from tallyspark.plans import text as txt
from tallyspark.sources.tables import read_table


def test_approx_distinct_words_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = txt.word_count_strip_lower(lines).count()
    est = txt.approx_distinct_words(lines).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = {r["word"]: r["n"] for r in txt.word_count_strip_lower(lines).collect()}
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r["word"]: r["est_n"] for r in txt.approx_top_words(lines).collect()}
    assert len(got) == min(100, len(exact))
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
        assert exact[w] >= c100 - 0.002 * total
    for w, n in exact.items():
        if n > c100 + 0.002 * total:
            assert w in got


def test_quantiles_are_values_with_small_rank_error(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    rows = incidents.where("state IS NOT NULL AND n_killed IS NOT NULL AND n_injured IS NOT NULL")
    values = {}
    for r in rows.select("state", (F.col("n_killed") + F.col("n_injured")).alias("c")).collect():
        values.setdefault(r["state"], []).append(r["c"])
    for r in analytics.casualty_quantiles_by_state(incidents).collect():
        vals = sorted(values[r["state"]])
        n = len(vals)
        assert r["reports"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not a value of {r['state']}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_cities_within_five_percent(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    rows = incidents.where("state IS NOT NULL AND city_or_county IS NOT NULL")
    exact = {r["state"]: r["n"] for r in rows.groupBy("state").agg(F.countDistinct("city_or_county").alias("n")).collect()}
    for r in analytics.distinct_cities_per_state_approx(incidents).collect():
        assert abs(r["est_cities"] - exact[r["state"]]) <= 0.05 * exact[r["state"]]


def _incident_schema():
    return (
        "incident_id bigint, incident_date string, state string, city_or_county string, "
        "address string, n_killed int, n_injured int, latitude double, longitude double, "
        "characteristics array<string>, notes string, reported_at timestamp"
    )


def test_hotspots_recover_separated_clusters(spark):
    # Made-up incidents around three far-apart centres.
    rnd = random.Random(7)
    centres = [(40.0, -75.0), (34.0, -118.0), (41.8, -87.6)]
    rows = []
    for i in range(600):
        lat, lon = centres[i % 3]
        rows.append((i, "2016-01-01", "S", "C", "A", 1, i % 2, lat + rnd.uniform(-0.2, 0.2),
                     lon + rnd.uniform(-0.2, 0.2), [], None, dt.datetime(2016, 1, 2)))
    df = spark.createDataFrame(rows, _incident_schema())
    clusters = analytics.incident_hotspot_clusters(df, k=3).collect()
    assert sorted(r["incidents"] for r in clusters) == [200, 200, 200]
    assert sum(r["casualties"] for r in clusters) == sum(1 + i % 2 for i in range(600))
    for lat, lon in centres:
        assert min(math.hypot(r["center_latitude"] - lat, r["center_longitude"] - lon) for r in clusters) < 0.1


def test_forecast_predicts_held_out_months(spark):
    # Made-up monthly series: a trend plus a yearly pattern, three held-out months at the end.
    season = [5, 3, 4, 6, 8, 10, 12, 11, 9, 7, 6, 5]
    rows, i = [], 0
    months = [(2014 + m // 12, m % 12 + 1) for m in range(51)]
    for y, m in months[:48]:
        t = (y - 2014) * 12 + m - 1
        for _ in range(10 + t // 4 + season[m - 1]):
            rows.append((i, f"{y}-{m:02d}-15", "Ohio", "C", "A", 1, 0, None, None, [], None,
                         dt.datetime(y, m, 20)))
            i += 1
    df = spark.createDataFrame(rows, _incident_schema())
    got = {r["month"]: r["forecast"] for r in analytics.state_casualty_forecast(df, horizon=3).collect()}
    for y, m in months[48:]:
        t = (y - 2014) * 12 + m - 1
        actual = 10 + t // 4 + season[m - 1]
        assert abs(got[f"{y}-{m:02d}"] - actual) <= 1.5


def test_word_counts_agree_with_python(spark):
    # Made-up lines mixing the separators, specials and scripts the cleaners care about.
    lines = ["a_b c-d\te", "Ünï 한국 x\x0by", "", "q  q\r\nq", "ok! ok? ok."]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(lines)], "doc_id bigint, line_no int, text string")
    import re
    kept = re.compile(r"[^가-힣0-9a-zA-Z \t\n\x0b\f\r_]")
    expected = Counter()
    for t in lines:
        expected.update(w for w in re.split(r"[ \t\n\r\f]+", kept.sub(" ", t)) if w)
    got = {r["word"]: r["n"] for r in txt.word_count_clean(df).collect()}
    assert got == dict(expected)
