"""Streaming jobs give the same result however a table is cut into files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import streams
from tallyspark.plans.feeds import incident_records
from tallyspark.sources.tables import read_table, stream_table

TABLES = ["incidents", "accidents", "text_lines", "incident_lines"]


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory) -> str:
    """The smallest tables, each as a folder of four parts."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        read_table(spark, f"{data_root}/sf0.001", name).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        streams.streaming_state_casualties,
        streams.streaming_night_color_counts,
        streams.streaming_word_count,
        streams.streaming_hourly_report_counts,
        streams.streaming_daily_casualties_watermark,
        streams.upsert_incident_reports,
    ],
)
def test_parts_and_one_file_agree(spark, sf0001, parts, job):
    whole, cut = job(spark, sf0001), job(spark, parts)
    assert whole.count() > 0
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()


def test_feed_files_that_span_parts_are_ingested_whole(spark, parts, tmp_path):
    expected = incident_records(read_table(spark, parts, "incident_lines").dropDuplicates(["file_name", "line_no"])).count()
    work = str(tmp_path)
    assert streams.incremental_incident_ingest(spark, parts, work).count() == expected
    # Delivered again as a new part, and read after a restart: nothing is added.
    again = read_table(spark, parts, "incident_lines").where(F.col("line_no") % 2 == 0).coalesce(1)
    again.write.mode("append").parquet(f"{parts}/incident_lines.parquet")
    assert streams.incremental_incident_ingest(spark, parts, work).count() == expected


@pytest.mark.parametrize("job", [streams.streaming_hourly_report_counts, streams.streaming_daily_casualties_watermark])
def test_windows_count_reports_delivered_later(spark, sf0001, tmp_path, job):
    reports = read_table(spark, sf0001, "incidents")
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    for odd in (1, 0):  # the second half, with reports of the same hours, comes after a restart
        reports.where(F.abs(F.hash("incident_id")) % 2 == odd).coalesce(2).write.mode("append").parquet(f"{folder}/incidents.parquet")
        got = job(spark, folder, work)
    assert got.exceptAll(job(spark, sf0001)).isEmpty()
    assert got.agg(F.sum("reports")).first()[0] == job(spark, sf0001).agg(F.sum("reports")).first()[0]


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        stream_table(spark, str(tmp_path), "incidents")
