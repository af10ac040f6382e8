"""Saved result lines of earlier runs: ``label<TAB>integer``, one file per run.

A run's lines arrive as rows (run_name, line_no, value). Trailing empty pieces are dropped,
then the value is split at every tab: piece 0 is the label (byte for byte) and piece 1 the
measure, a strict 32-bit integer. Lines with fewer than two pieces or a bad measure are
malformed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.fields import field, split_fields
from tallyspark.functions.numbers import strict_int
from tallyspark.sources.lines import read_lines


def parse_saved_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds label, measure (BIGINT) and valid (BOOLEAN) to every line."""
    pieces = split_fields(F.col(value), sep="\t")
    out = lines.withColumn("__pieces", pieces)
    out = out.withColumn("label", field(F.col("__pieces"), 0))
    out = out.withColumn("measure", strict_int(field(F.col("__pieces"), 1)).cast("long"))
    out = out.withColumn("valid", (F.size("__pieces") >= 2) & F.col("measure").isNotNull())
    return out.drop("__pieces")


def valid_saved_lines(lines: DataFrame, policy: str = "drop", value: str = "value") -> DataFrame:
    """Parsed lines that are valid. With policy 'fail' a malformed line raises instead."""
    parsed = parse_saved_lines(lines, value)
    if policy == "drop":
        return parsed.where(F.col("valid"))
    if policy == "fail":
        message = F.concat(F.lit("malformed saved line: "), F.coalesce(F.col(value), F.lit("")))
        return parsed.withColumn(
            "measure", F.when(F.col("valid"), F.col("measure")).otherwise(F.raise_error(message))
        )
    raise ValueError(f"policy must be 'drop' or 'fail', not {policy!r}")


def read_saved_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Saved result files as rows (run_name, line_no, value). run_name is the name of the
    folder holding the file (one result folder is one run). line_no increases with the
    position of a line within the piece of the file one task reads; it only serves to pick
    the last of several total lines, and needs no ordering step, so reading stays parallel."""
    lines = read_lines(spark, paths)
    run = F.element_at(F.split(F.col("file_name"), "/"), -2)
    return lines.select(
        run.alias("run_name"), F.monotonically_increasing_id().alias("line_no"), "value"
    )


def read_totals(spark: SparkSession, paths: str | Iterable[str], policy: str = "drop") -> DataFrame:
    """Saved ``label<TAB>integer`` files as (run_name, label, measure), for a second stage
    such as ranking; malformed lines are dropped or fail per ``policy``."""
    return valid_saved_lines(read_saved_lines(spark, paths), policy).select("run_name", "label", "measure")
