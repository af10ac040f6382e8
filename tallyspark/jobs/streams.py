"""Streaming jobs over the Parquet tables of a folder.

Each job streams one table with the file source, runs until the available data is processed,
and returns the maintained result. Checkpoint and output go to ``work_dir``, by default a fresh
folder under the shared folder (``spark.checkpoint.dir``); running a job again with the same
``work_dir`` resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import new_run_dir
from tallyspark.sources.tables import stream_table
from tallyspark.streaming import ingest, overdue, totals, windows

BATCH_BYTES = 1 << 30


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = (work_dir or new_run_dir(spark, name)).rstrip("/")
    return f"{base}/output", f"{base}/checkpoint"


def _arriving(spark: SparkSession, tables_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    """The table as a stream in batches of ``files_per_batch`` files, or else of ``BATCH_BYTES``. A
    batch has a cost of its own, so their number should follow the data and not its files."""
    return stream_table(spark, tables_dir, table, files_per_batch, None if files_per_batch else BATCH_BYTES)


def streaming_state_casualties(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running casualty totals per state (as written) over the incident report stream."""
    out, ck = _dirs(spark, "streaming_state_casualties", work_dir)
    source = _arriving(spark, tables_dir, "incidents", files_per_batch)
    totals.run_update_query(totals.state_casualty_totals(source), out, ck)
    return totals.current_totals(spark, out, ["state"], ["state", "casualties"])


def streaming_night_color_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Running night accident counts per color, with the total, over the accident stream."""
    out, ck = _dirs(spark, "streaming_night_color_counts", work_dir)
    source = _arriving(spark, tables_dir, "accidents", files_per_batch)
    totals.run_update_query(totals.night_color_running_counts(source), out, ck)
    return totals.current_totals(spark, out, ["color", "is_total"], ["color", "n", "is_total"])


def streaming_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running cleaned word counts over the stream of text lines."""
    out, ck = _dirs(spark, "streaming_word_count", work_dir)
    source = _arriving(spark, tables_dir, "text_lines", files_per_batch)
    totals.run_update_query(totals.clean_word_running_counts(source), out, ck)
    return totals.current_totals(spark, out, ["word"], ["word", "n"])


def streaming_hourly_report_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Reports and casualties per hour of arrival. An hour closes, and is appended to the table
    ``<work_dir>/output/closed``, once a report has arrived an hour after its end; the result
    also holds the hours still open. No report is dropped, however the table is cut into files."""
    out, ck = _dirs(spark, "streaming_hourly_report_counts", work_dir)
    windows.run_window_query(windows.hourly_reports(_arriving(spark, tables_dir, "incidents", files_per_batch)), out, ck)
    return windows.current_windows(spark, out, "window_start").drop("closed")


def streaming_daily_casualties_watermark(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                         lateness: str = "30 days", files_per_batch: int | None = None) -> DataFrame:
    """(day, reports, casualties, late_reports, closed): casualties per incident day. A day closes
    ``lateness`` after its end; reports that arrive later are only counted as late."""
    out, ck = _dirs(spark, "streaming_daily_casualties_watermark", work_dir)
    windows.run_window_query(windows.daily_casualties(_arriving(spark, tables_dir, "incidents", files_per_batch), lateness), out, ck)
    return windows.current_windows(spark, out, "day")


def upsert_incident_reports(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Streams incident reports into the table keyed by incident_id; returns the table. Each run
    ends with a snapshot of one row per incident, on which the next run builds."""
    out, ck = _dirs(spark, "upsert_incident_reports", work_dir)
    ingest.run_report_upsert(_arriving(spark, tables_dir, "incidents", files_per_batch), out, ck)
    ingest.compact_report_table(spark, out)
    return ingest.read_report_table(spark, out)


def incremental_incident_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Ingests incident feed lines exactly once; returns the records table."""
    out, ck = _dirs(spark, "incremental_incident_ingest", work_dir)
    ingest.run_feed_ingest(_arriving(spark, tables_dir, "incident_lines", files_per_batch), out, ck)
    return ingest.ingested_records(spark, out)


def overdue_feed_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Feed lines whose report had not come when both tables had moved an hour past them."""
    out, ck = _dirs(spark, "overdue_feed_lines", work_dir)
    receipts, incidents = (stream_table(spark, tables_dir, name, files_per_batch) for name in ("feed_receipts", "incidents"))
    overdue.run_overdue_query(overdue.lines_and_reports(receipts, incidents), out, ck)
    return overdue.overdue_lines(spark, out)
