"""Event-time windows that close, and are right however the reports are cut into files.

Spark's own watermark drops every row behind the greatest time seen so far. Files of one table
rarely arrive in time order, so it would drop reports that were never late. These jobs keep one
running total per window instead, hours or days being few whatever the number of reports. The
stream's clock, the greatest arrival time seen, only decides when a window closes; whether a
report is late follows from its own times.

Each batch writes the totals that it changed under ``<output>/totals`` and appends the windows
that it closed under ``<output>/closed``. With reports in order of arrival, every window is
appended once; if one gets further reports after that, it is appended again with its new total.
What still waits to close is kept under ``<output>/waiting``, from where the next batch starts, so
that a batch never reads all earlier ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date
from tallyspark.functions.numbers import casualties, casualties_or_zero
from tallyspark.streaming.sinks import batch_path, compact_latest, init_table, read_appended, read_latest, start_query, write_batch


def hourly_reports(incidents: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """(window_start, reports, casualties) per hour of reported_at, with the time when the hour
    closes and its latest report. A NULL count adds 0."""
    hours = incidents.groupBy(F.window("reported_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(casualties_or_zero("n_killed", "n_injured")).alias("casualties"),
        F.max("reported_at").alias("latest_report"),
    )
    closes = F.col("w.end") + F.expr(f"interval {lateness}")
    return hours.select(F.col("w.start").alias("window_start"), "reports", "casualties", closes.alias("closes_at"), "latest_report")


def midnight(day: Column) -> Column:
    """The day's first moment in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def daily_casualties(incidents: DataFrame, lateness: str = "30 days") -> DataFrame:
    """(day, reports, casualties, late_reports) per incident day, with the time when the day
    closes and its latest report. Reports that arrive once their day has closed, ``lateness``
    after its end, count as late and add no casualties. Reports without a real date or with a
    NULL count are left out."""
    rows = incidents.select(strict_date("incident_date").alias("day"), casualties("n_killed", "n_injured").alias("c"), "reported_at").dropna()
    closes = midnight(F.date_add("day", 1)) + F.expr(f"interval {lateness}")
    on_time = F.col("reported_at") < F.col("closes_at")
    days = rows.withColumn("closes_at", closes).groupBy("day", "closes_at").agg(
        F.count_if(on_time).alias("reports"),
        F.coalesce(F.sum(F.when(on_time, F.col("c"))), F.lit(0)).alias("casualties"),
        F.count_if(~on_time).alias("late_reports"),
        F.max("reported_at").alias("latest_report"),
    )
    return days.select("day", "reports", "casualties", "late_reports", "closes_at", "latest_report")


def _clock(totals: DataFrame):
    """The greatest arrival time in the totals, in microseconds (0 before the first report)."""
    return totals.agg(F.max(F.unix_micros("latest_report"))).first()[0] or 0


def _left_waiting(spark: SparkSession, output_dir: str, key: str, batch_id: int) -> DataFrame:
    """The windows that the batch before ``batch_id`` left open, and the one with its latest report.
    A first batch has none before it, and older tables keep none: these start from the totals."""
    try:
        return spark.read.parquet(batch_path(f"{output_dir}/waiting", batch_id - 1))
    except AnalysisException:
        return read_latest(spark, f"{output_dir}/totals", [key], before=batch_id)


def update_windows(changed: DataFrame, batch_id: int, output_dir: str) -> None:
    """Stores the totals that one micro-batch changed and appends the windows that it closed.
    It looks only at earlier batches, so replaying the batch gives the same."""
    spark, key = changed.sparkSession, changed.columns[0]
    write_batch(changed, f"{output_dir}/totals", batch_id)
    changed = spark.read.parquet(batch_path(f"{output_dir}/totals", batch_id))
    earlier = _left_waiting(spark, output_dir, key, batch_id)
    before = _clock(earlier)
    now = max(before, _clock(changed))
    closes = F.unix_micros("closes_at")
    others = earlier.join(changed.select(key), key, "left_anti")
    write_batch(changed.unionByName(others.where(closes > before)).where(closes <= now), f"{output_dir}/closed", batch_id)
    left = (closes > now) | (F.unix_micros("latest_report") == now)
    write_batch(changed.unionByName(others).where(left), f"{output_dir}/waiting", batch_id)


def run_window_query(windowed: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                     name: str | None = None, interval: str | None = None):
    """Starts ``windowed``, a streaming ``hourly_reports`` or ``daily_casualties``; see
    ``start_query`` for the trigger choices. A run that ends by itself then merges the totals of
    its batches into one snapshot, on which later batches build."""
    spark = windowed.sparkSession
    for part in ("totals", "closed"):
        init_table(spark, f"{output_dir}/{part}", windowed.schema)
    writer = (
        windowed.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: update_windows(changed, batch_id, output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    query = start_query(writer, available_now, interval, name)
    if available_now:
        compact_latest(spark, f"{output_dir}/totals", windowed.columns[:1])
    return query


def current_windows(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """Every window's total so far, and whether it has closed."""
    totals = read_latest(spark, f"{output_dir}/totals", [key])
    closed = F.unix_micros("closes_at") <= _clock(totals)
    return totals.withColumn("closed", closed).drop("closes_at", "latest_report")


def closed_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The windows as they were appended when they closed."""
    return read_appended(spark, f"{output_dir}/closed").drop("closes_at", "latest_report")
