"""Exactly-once ingestion of feed files and the latest-report incident table.

Both jobs run as Structured Streaming queries with ``foreachBatch``. The file source records
in its checkpoint which input files each micro-batch read, so a restart never reads a file
twice or skips one. Every output of a micro-batch goes to the folder of its batch id and is
overwritten on a replay, so each line lands exactly once however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.latest import latest_per_key
from tallyspark.plans.incidents import INCIDENT_COLUMNS
from tallyspark.sources.feeds import (
    INCIDENT_RECORD_COLUMNS,
    parse_incident_lines,
    quarantined,
    valid_records,
)
from tallyspark.streaming.sinks import BATCH_COLUMN, compact, init_table, read_appended, start_query, with_snapshot, write_batch

# ---------------------------------------------------------------------------------------------
# Incremental ingest of incident feed files
# ---------------------------------------------------------------------------------------------


def _ingest_paths(output_dir: str) -> dict[str, str]:
    base = output_dir.rstrip("/")
    return {"records": f"{base}/records", "quarantine": f"{base}/quarantine", "lines": f"{base}/lines"}


def ingest_feed_batch(lines: DataFrame, batch_id: int, output_dir: str) -> None:
    """Parses one micro-batch of feed lines and writes records, quarantine and the numbers of
    the ingested lines under ``output_dir``.

    A line is known by its file name and line number: one that an earlier batch has ingested is
    skipped, and copies within the batch are written once. A feed file may therefore arrive in
    several batches, or again. The check reads only batches with a smaller id, so replaying
    this batch gives the same result. Of these it needs the names that the batch may hold, so
    Parquet skips the earlier lines when file names go up with time.
    """
    spark = lines.sparkSession
    paths = _ingest_paths(output_dir)
    seen = spark.read.parquet(paths["lines"]).where(F.col(BATCH_COLUMN) < batch_id)
    if batch_id > 0:
        first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
        seen = seen.where(F.col("file_name").between(first, last))
    fresh = lines.dropDuplicates(["file_name", "line_no"]).join(
        seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    )
    parsed = parse_incident_lines(fresh).persist()
    try:
        write_batch(valid_records(parsed, INCIDENT_RECORD_COLUMNS), paths["records"], batch_id)
        write_batch(quarantined(parsed), paths["quarantine"], batch_id)
        write_batch(parsed.select("file_name", "line_no"), paths["lines"], batch_id)
    finally:
        parsed.unpersist()


def run_feed_ingest(line_stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                    name: str | None = None, interval: str | None = None):
    """Starts the ingest of a stream of feed lines (value, file_name, line_no); see
    ``start_query`` for the trigger choices."""
    spark = line_stream.sparkSession
    paths = _ingest_paths(output_dir)
    sample = parse_incident_lines(spark.createDataFrame([], line_stream.schema))
    init_table(spark, paths["records"], valid_records(sample, INCIDENT_RECORD_COLUMNS).schema)
    init_table(spark, paths["quarantine"], quarantined(sample).schema)
    init_table(spark, paths["lines"], sample.select("file_name", "line_no").schema)
    writer = (
        line_stream.writeStream.foreachBatch(lambda df, bid: ingest_feed_batch(df, bid, output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(writer, available_now, interval, name)


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The records table: one row per valid line of every ingested feed file."""
    return read_appended(spark, _ingest_paths(output_dir)["records"]).select(*INCIDENT_RECORD_COLUMNS)


def ingested_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantine table: one row per invalid line of every ingested feed file."""
    return read_appended(spark, _ingest_paths(output_dir)["quarantine"])


# ---------------------------------------------------------------------------------------------
# Upsert of incident reports into a table keyed by incident_id
# ---------------------------------------------------------------------------------------------


def upsert_reports_batch(reports: DataFrame, batch_id: int, table_dir: str) -> None:
    """Applies one batch of reports to the keyed table as an insert-or-update.

    The batch is reduced to the latest report of each incident and stored as the batch's
    delta. Reading the table keeps, per incident, the report with the greatest reported_at
    over all deltas, so an older or repeated report never replaces a newer one, and the
    result does not depend on how reports were split into batches or replayed.
    """
    latest = latest_per_key(reports.select(*INCIDENT_COLUMNS), "incident_id", "reported_at")
    write_batch(latest.select(*INCIDENT_COLUMNS), table_dir, batch_id)


def run_report_upsert(report_stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                      name: str | None = None, interval: str | None = None):
    """Starts the upsert of a stream of incident reports into ``table_dir``; see
    ``start_query`` for the trigger choices."""
    init_table(report_stream.sparkSession, table_dir, report_stream.select(*INCIDENT_COLUMNS).schema)
    writer = (
        report_stream.writeStream.foreachBatch(lambda df, bid: upsert_reports_batch(df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(writer, available_now, interval, name)


def _latest_reports(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*INCIDENT_COLUMNS), "incident_id", "reported_at")


def read_report_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: per incident_id, every column of its latest report (read from the
    newest snapshot plus the deltas after it)."""
    deltas = with_snapshot(spark, table_dir, spark.read.parquet(table_dir))
    return _latest_reports(deltas).select(*INCIDENT_COLUMNS)


def compact_report_table(spark: SparkSession, table_dir: str) -> int | None:
    """Writes a one-row-per-incident snapshot covering every delta so far; later reads start
    from it. Returns the covered batch id."""
    return compact(spark, table_dir, _latest_reports)


__all__ = [
    "compact_report_table",
    "ingest_feed_batch",
    "ingested_quarantine",
    "ingested_records",
    "read_report_table",
    "run_feed_ingest",
    "run_report_upsert",
    "upsert_reports_batch",
]
