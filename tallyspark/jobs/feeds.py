"""Feed-line jobs over ``<tables_dir>/incident_lines.parquet`` and
``<tables_dir>/accident_lines.parquet`` (value, file_name, line_no).

Jobs that write results put them in a fresh folder under the shared folder unless an output
path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import feeds as plan
from tallyspark.plans import line_repair
from tallyspark.session import new_run_dir
from tallyspark.sources.feeds import (
    ACCIDENT_RECORD_COLUMNS,
    INCIDENT_RECORD_COLUMNS,
    QUARANTINE_COLUMNS,
    parse_accident_lines as parse_accidents,
    parse_incident_lines as parse_incidents,
)
from tallyspark.sources.tables import read_table


def _write_parsed(spark, tables_dir, table, parse, columns, name, output, status):
    output = output or new_run_dir(spark, name)
    written = plan.write_parsed(parse(read_table(spark, tables_dir, table)), columns, output)
    return written.where(F.col(plan.PARSED_STATUS) == status)


def parse_incident_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parses incident feed lines, writes the valid records and the quarantined lines as two
    tables under ``output``, and returns the records table."""
    records = _write_parsed(spark, tables_dir, "incident_lines", parse_incidents,
                               INCIDENT_RECORD_COLUMNS, "parse_incident_lines", output, "records")
    return records.select(*INCIDENT_RECORD_COLUMNS)


def quarantine_incident_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """As ``parse_incident_lines``, returning the quarantine table instead."""
    quarantine = _write_parsed(spark, tables_dir, "incident_lines", parse_incidents,
                                  INCIDENT_RECORD_COLUMNS, "quarantine_incident_lines", output, "quarantine")
    return quarantine.select(*QUARANTINE_COLUMNS)


def repair_incident_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the records recovered from quarantined incident lines to ``<output>/repaired`` and
    the lines that stay in quarantine to ``<output>/quarantine``; returns the records."""
    output = output or new_run_dir(spark, "repair_incident_lines")
    again = line_repair.read_again(read_table(spark, tables_dir, "incident_lines")).persist()
    try:
        again.where("killed is not null").select(*INCIDENT_RECORD_COLUMNS).write.parquet(f"{output}/repaired")
        again.where("killed is null").select(*QUARANTINE_COLUMNS).write.parquet(f"{output}/quarantine")
    finally:
        again.unpersist()
    return spark.read.parquet(f"{output}/repaired")


def parse_accident_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parses accident feed lines, writes records and quarantine, returns the records."""
    records = _write_parsed(spark, tables_dir, "accident_lines", parse_accidents,
                               ACCIDENT_RECORD_COLUMNS, "parse_accident_lines", output, "records")
    return records.select(*ACCIDENT_RECORD_COLUMNS)


def quarantine_accident_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """As ``parse_accident_lines``, returning the quarantine table instead."""
    quarantine = _write_parsed(spark, tables_dir, "accident_lines", parse_accidents,
                                  ACCIDENT_RECORD_COLUMNS, "quarantine_accident_lines", output, "quarantine")
    return quarantine.select(*QUARANTINE_COLUMNS)


def _totals_job(by: str, doc: str):
    def job(spark: SparkSession, tables_dir: str, output: str | None = None, policy: str = "drop") -> DataFrame:
        flag = plan.check_key_flag(by)
        output = output or new_run_dir(spark, f"{flag}_casualties_job")
        lines = read_table(spark, tables_dir, "incident_lines")
        return plan.casualty_totals_job(lines, output, flag, policy)

    job.__doc__ = doc
    return job


year_casualties_from_lines = _totals_job(
    "year",
    "(year, casualties) from valid incident feed lines; writes `year TAB casualties` lines in "
    "key order under `output`.",
)
year_casualties_from_lines.__name__ = "year_casualties_from_lines"
month_casualties_ranked_from_lines = _totals_job(
    "month",
    "(month, casualties, rank) from valid incident feed lines, equal totals collapsed; writes the "
    "month totals in key order and the ranked lines to `output/Rank`.",
)
month_casualties_ranked_from_lines.__name__ = "month_casualties_ranked_from_lines"
state_casualties_ranked_from_lines = _totals_job(
    "state",
    "(state, casualties, rank) from valid incident feed lines, equal totals collapsed; writes the "
    "state totals in key order and the ranked lines to `output/Rank`.",
)
state_casualties_ranked_from_lines.__name__ = "state_casualties_ranked_from_lines"

def month_casualties_from_lines(spark: SparkSession, tables_dir: str, output: str | None = None,
                                policy: str = "drop") -> DataFrame:
    """(month, casualties) from valid incident feed lines, all years pooled; writes
    `month TAB casualties` lines in key order."""
    output = output or new_run_dir(spark, "month_casualties")
    return plan.write_casualty_totals(read_table(spark, tables_dir, "incident_lines"), output, "month", policy)


def state_casualties_from_lines(spark: SparkSession, tables_dir: str, output: str | None = None,
                                policy: str = "drop") -> DataFrame:
    """(state, casualties) from valid incident feed lines, states as written; writes
    `state TAB casualties` lines in key order."""
    output = output or new_run_dir(spark, "state_casualties")
    return plan.write_casualty_totals(read_table(spark, tables_dir, "incident_lines"), output, "state", policy)


def night_color_counts_from_lines(spark: SparkSession, tables_dir: str, output: str | None = None,
                                  policy: str = "drop") -> DataFrame:
    """(color, n, is_total): night counts per color plus the total row from accident feed
    lines; writes the `color TAB n` lines and the total line in label order."""
    output = output or new_run_dir(spark, "night_color_counts")
    _, with_total = plan.write_night_color_counts(read_table(spark, tables_dir, "accident_lines"), output, policy)
    return with_total


def night_color_share_from_lines(spark: SparkSession, tables_dir: str, output: str | None = None,
                                 policy: str = "drop") -> DataFrame:
    """The night accident job over accident feed lines: writes the color counts with the total
    line, then the shares by descending count to ``<output>Sort``; returns the shares."""
    output = output or new_run_dir(spark, "night_color_job") + "/out"
    return plan.night_color_job(read_table(spark, tables_dir, "accident_lines"), output, policy)
