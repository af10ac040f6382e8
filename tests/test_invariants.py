"""Laws that tie queries together, plan properties, and a run of every job over the smallest
tables and the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import accidents as accident_jobs
from tallyspark.jobs import analytics as analytics_jobs
from tallyspark.jobs import feeds as feed_jobs
from tallyspark.jobs import incidents as incident_jobs
from tallyspark.jobs import saved as saved_jobs
from tallyspark.jobs import streams as stream_jobs
from tallyspark.jobs import text as text_jobs
from tallyspark.plans import accidents as acc
from tallyspark.plans import feeds
from tallyspark.plans import incidents as inc
from tallyspark.plans import text as txt
from tallyspark.sources.tables import read_table
from tests.rows import assert_same_rows

JOB_MODULES = [incident_jobs, accident_jobs, feed_jobs, saved_jobs, text_jobs, analytics_jobs, stream_jobs]


def all_jobs():
    jobs = {}
    for module in JOB_MODULES:
        for name, obj in vars(module).items():
            if name.startswith("_") or not callable(obj) or not inspect.isfunction(obj):
                continue
            if obj.__module__.startswith("tallyspark.jobs") and list(inspect.signature(obj).parameters)[:2] == ["spark", "tables_dir"]:
                jobs[name] = obj
    return jobs


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.fixture(scope="module")
def incidents(spark, sf001):
    return read_table(spark, sf001, "incidents")


@pytest.fixture(scope="module")
def text_lines(spark, sf001):
    return read_table(spark, sf001, "text_lines")


def test_sums_agree_across_keys(incidents):
    full = incidents.where("state IS NOT NULL AND incident_date IS NOT NULL")
    assert total(inc.casualties_by_state(full), "casualties") == total(inc.casualties_by_year(full), "casualties")
    by_month = inc.casualties_by_year_month(incidents).groupBy("month").agg(F.sum("casualties").alias("casualties"))
    assert_same_rows(by_month.collect(), inc.casualties_by_month(incidents).collect(), "year-month pooled")


def test_repartitioning_changes_nothing(incidents):
    assert_same_rows(
        inc.casualties_by_state(incidents.repartition(13)).collect(),
        inc.casualties_by_state(incidents).collect(),
        "repartitioned",
    )


def test_folding_makes_case_and_spaces_irrelevant(incidents):
    shouted = incidents.withColumn("state", F.concat(F.lit("  "), F.upper("state"), F.lit(" ")))
    assert_same_rows(
        inc.normalized_state_totals(shouted).collect(),
        inc.normalized_state_totals(incidents).collect(),
        "folded states",
    )


def test_collapsed_ranking_has_one_row_per_distinct_total(incidents):
    distinct_totals = inc.casualties_by_state(incidents).select("casualties").distinct().count()
    assert inc.casualties_state_ranked_collapsed(incidents).count() == distinct_totals


def test_word_count_laws(text_lines):
    assert total(txt.word_count_clean(text_lines), "n") == total(txt.word_count_clean_upper(text_lines), "n")
    assert total(txt.word_count_upper(text_lines), "n") == total(txt.word_count_lower(text_lines), "n")
    freq = txt.word_document_frequency(text_lines)
    assert freq.where("docs > n").count() == 0
    assert_same_rows(
        freq.select("word", "n").collect(), txt.word_count_strip_lower(text_lines).collect(), "doc frequency n"
    )
    n5 = {r.word for r in txt.word_count_frequent(text_lines, 5).collect()}
    n6 = {r.word for r in txt.word_count_frequent(text_lines, 6).collect()}
    assert n6 <= n5
    assert total(txt.char_count(text_lines), "n") == total(txt.char_count_per_doc(text_lines), "chars")


def test_bigram_law(text_lines):
    words = text_lines.select(F.size(txt.word_column("text")).alias("k")).where("k IS NOT NULL")
    expected = words.agg(F.sum(F.greatest(F.col("k") - 1, F.lit(0)))).first()[0]
    assert total(txt.word_bigram_counts(text_lines), "n") == expected


def test_character_frequency_law(text_lines):
    assert total(txt.character_frequency(text_lines), "n") == total(text_lines, F.length("text"))


def test_night_counts_laws(spark, sf001):
    accidents = read_table(spark, sf001, "accidents")
    counts = acc.night_color_counts(accidents)
    colors = counts.where("NOT is_total")
    assert counts.where("is_total").first()["n"] == total(colors, "n")
    assert_same_rows(
        acc.color_counts_in_hours(accidents, 20, 6).collect(),
        colors.select("color", "n").collect(),
        "hour range 20-6",
    )


def test_feed_lines_split_into_records_and_quarantine(spark, sf001):
    for table, records, quarantine in [
        ("incident_lines", feeds.incident_records, feeds.incident_quarantine),
        ("accident_lines", feeds.accident_records, feeds.accident_quarantine),
    ]:
        lines = read_table(spark, sf001, table)
        keys = lines.select("file_name", "line_no")
        both = records(lines).select("file_name", "line_no").unionByName(quarantine(lines).select("file_name", "line_no"))
        assert_same_rows(both.collect(), keys.collect(), table)


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_job_runs_with_stable_schema(spark, data_root, name):
    job = all_jobs()[name]
    small = job(spark, os.path.join(data_root, "sf0.001"))
    odd = job(spark, os.path.join(data_root, "odd"))
    assert small.schema.simpleString() == odd.schema.simpleString()
    odd.collect()


@pytest.mark.parametrize("name", ["report_delay_by_year", "rolling_30day_state_casualties", "casualties_by_weekday",
                                  "streaming_hourly_report_counts", "streaming_daily_casualties_watermark",
                                  "night_color_share_trend", "state_report_lateness"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001, name):
    job = all_jobs()[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = job(spark, sf0001).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = job(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(shifted, utc, name)
