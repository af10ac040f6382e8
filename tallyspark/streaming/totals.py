"""Running totals kept up to date as records stream in.

Each job is the batch plan applied to a streaming DataFrame: Spark keeps the running
aggregate in its state store (checkpointed under ``checkpoint_dir``), emits the keys updated
by each micro-batch (output mode 'update'), and ``foreachBatch`` writes them to an idempotent
batch-keyed table. The current totals are, per key, the row of the latest batch. Totals have
no time window, so no report is ever dropped as late.

Restarting a job with the same ``checkpoint_dir`` and ``output_dir`` resumes where it
stopped: a micro-batch that was planned but not committed is replayed with the same id and
rows, and overwrites its own output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import accidents as accident_plans
from tallyspark.plans import incidents as incident_plans
from tallyspark.plans import text as text_plans
from tallyspark.streaming.sinks import batch_writer, init_table, read_latest, start_query


def run_update_query(
    aggregated: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    name: str | None = None,
    interval: str | None = None,
):
    """Starts ``aggregated`` (a streaming aggregate) in update mode into ``output_dir``; see
    ``start_query`` for the trigger choices."""
    spark = aggregated.sparkSession
    init_table(spark, output_dir, aggregated.schema)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(batch_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start_query(writer, available_now, interval, name)


def state_casualty_totals(incident_stream: DataFrame) -> DataFrame:
    """Streaming aggregate (state, casualties) over every report, as casualties_by_state."""
    return incident_plans.casualties_by_state(incident_stream)


def night_color_running_counts(accident_stream: DataFrame) -> DataFrame:
    """Streaming aggregate (color, is_total, n): night counts per color plus the total.

    Streaming aggregation has no ``rollup``, so each counted row is emitted twice - once under
    its color and once under the total key - and both are counted by one aggregate. The
    ``is_total`` flag, not the label, tells the total apart, so a color written 'total' stays
    an ordinary color.
    """
    rows = accident_plans.night_rows(accident_stream).select("color")
    keys = F.array(
        F.struct(F.col("color").alias("color"), F.lit(False).alias("is_total")),
        F.struct(F.lit("total").alias("color"), F.lit(True).alias("is_total")),
    )
    doubled = rows.select(F.explode(keys).alias("k")).select("k.color", "k.is_total")
    return doubled.groupBy("color", "is_total").agg(F.count(F.lit(1)).alias("n"))


def clean_word_running_counts(text_stream: DataFrame) -> DataFrame:
    """Streaming aggregate (word, n) with the cleaning of word_count_clean."""
    return text_plans.word_count_clean(text_stream)


def current_totals(spark: SparkSession, output_dir: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The latest total of every key written so far, in the given column order."""
    return read_latest(spark, output_dir, keys).select(*columns)
