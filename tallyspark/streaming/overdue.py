"""Feed lines whose incident report has not reached the incident table in time.

Lines and reports arrive as two streams. A line waits until both streams have moved an hour past
it; by then its report has come or is overdue. A batch keeps only what still waits and the two
clocks, and the next one starts from there, so its cost follows the lag of the streams and not
their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.streaming.sinks import BATCH_COLUMN, init_table, read_appended, start_query, write_batch

LINE_COLUMNS = ["file_name", "line_no", "incident_id", "incident_date", "reported_at"]
SECOND = 1_000_000


def lines_and_reports(receipts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Both streams as one: the lines, and of the reports what lines are matched by."""
    lines = receipts.select(*LINE_COLUMNS, F.lit("line").alias("kind"))
    reports = incidents.select("incident_id", "reported_at", F.lit("report").alias("kind"))
    return lines.unionByName(reports, allowMissingColumns=True)


def find_overdue(arrived: DataFrame, batch_id: int, output_dir: str, allowed_seconds: int = 3600) -> None:
    """Appends the lines that one micro-batch shows to be overdue to ``<output>/overdue`` and
    stores what still waits. It starts from the batch before, so a replay gives the same."""
    spark = arrived.sparkSession

    def before(part: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/{part}").where(F.col(BATCH_COLUMN) == batch_id - 1).drop(BATCH_COLUMN)

    time = F.unix_micros("reported_at").alias("clock")
    clocks = arrived.select("kind", time).union(before("clocks")).groupBy("kind").agg(F.max("clock").alias("clock"))
    write_batch(clocks, f"{output_dir}/clocks", batch_id)
    both = [r.clock for r in spark.read.parquet(f"{output_dir}/clocks/{BATCH_COLUMN}={batch_id}").collect()]
    settled = min(both) - allowed_seconds * SECOND if len(both) == 2 else -(1 << 62)

    known = arrived.unionByName(before("waiting"))
    reports = known.where("kind = 'report'")
    missing = known.where("kind = 'line'").join(reports, ["incident_id", "reported_at"], "left_anti").select(arrived.columns)
    late = F.unix_micros("reported_at") < settled
    write_batch(missing.where(late).drop("kind"), f"{output_dir}/overdue", batch_id)
    write_batch(missing.unionByName(reports.select(arrived.columns)).where(~late), f"{output_dir}/waiting", batch_id)


def run_overdue_query(arrivals: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                      name: str | None = None, interval: str | None = None):
    """Starts the watch over a stream of ``lines_and_reports``; see ``start_query`` for the
    trigger choices."""
    spark = arrivals.sparkSession
    init_table(spark, f"{output_dir}/clocks", "kind string, clock long")
    init_table(spark, f"{output_dir}/waiting", arrivals.schema)
    init_table(spark, f"{output_dir}/overdue", arrivals.drop("kind").schema)
    writer = arrivals.writeStream.foreachBatch(lambda rows, batch_id: find_overdue(rows, batch_id, output_dir))
    return start_query(writer.option("checkpointLocation", checkpoint_dir), available_now, interval, name)


def overdue_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line found overdue so far, once."""
    return read_appended(spark, f"{output_dir}/overdue").select(*LINE_COLUMNS)
