"""Parsing of raw incident and accident feed lines into typed records.

Each parser keeps every input column and adds the typed fields plus ``reason``: NULL for a
valid line, else a short code for the first check that failed. Records and quarantine are the
two sides of one filter on ``reason``, so together they hold every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.fields import field, split_fields
from tallyspark.functions.hours import hour_of, is_night
from tallyspark.functions.numbers import strict_int

# Zero-based positions of the incident feed fields that are read.
INCIDENT_DATE, INCIDENT_STATE, INCIDENT_KILLED, INCIDENT_INJURED = 1, 2, 5, 6
INCIDENT_MIN_FIELDS = 7

# Zero-based positions of the accident feed fields that are read.
ACCIDENT_TIME, ACCIDENT_COLOR = 1, 7

INCIDENT_RECORD_COLUMNS = ["file_name", "line_no", "date", "state", "killed", "injured"]
ACCIDENT_RECORD_COLUMNS = ["file_name", "line_no", "time", "hour", "color", "night"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "reason"]


def parse_incident_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds date, state, killed, injured and reason ('too_few_fields' or 'bad_integer').

    Fields are split at every comma after dropping trailing empty fields; a line needs seven
    fields, and fields 5 and 6 must be strict 32-bit integers. The date is not checked here.
    """
    parsed = lines.withColumn("__fields", split_fields(F.col(value))).select(
        "*",
        field(F.col("__fields"), INCIDENT_DATE).alias("date"),
        field(F.col("__fields"), INCIDENT_STATE).alias("state"),
        strict_int(field(F.col("__fields"), INCIDENT_KILLED)).alias("killed"),
        strict_int(field(F.col("__fields"), INCIDENT_INJURED)).alias("injured"),
    )
    reason = (
        F.when(F.size("__fields") < INCIDENT_MIN_FIELDS, F.lit("too_few_fields"))
        .when(F.col("killed").isNull() | F.col("injured").isNull(), F.lit("bad_integer"))
    )
    return parsed.withColumn("reason", reason).drop("__fields")


def parse_accident_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds time, hour, color, night and reason ('no_time', 'bad_hour' or 'no_color').

    Field 1 is the time and its text before the first ':' the hour; field 7 is the color, NULL
    when the line is shorter. Only night lines need a color, so a short daytime line is valid.
    """
    parsed = lines.withColumn("__fields", split_fields(F.col(value))).select(
        "*",
        field(F.col("__fields"), ACCIDENT_TIME).alias("time"),
        field(F.col("__fields"), ACCIDENT_COLOR).alias("color"),
    )
    parsed = parsed.withColumn("hour", hour_of(F.col("time")))
    parsed = parsed.withColumn("night", is_night(F.col("hour")))
    reason = (
        F.when(F.size("__fields") < 2, F.lit("no_time"))
        .when(F.col("hour").isNull(), F.lit("bad_hour"))
        .when(F.col("night") & F.col("color").isNull(), F.lit("no_color"))
    )
    return parsed.withColumn("reason", reason).drop("__fields")


def valid_records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def checked(valid: Column, value: Column, policy: str, what: str = "feed line") -> Column:
    """Guards ``value`` with the malformed-line policy.

    'drop': the value as is (callers filter on ``valid``). 'fail': the value for valid rows,
    and for any other row a query error naming the offending line. The check is a single
    ``when`` chain in the projection, so the optimizer cannot prune or reorder it away.
    """
    if policy == "drop":
        return value
    if policy == "fail":
        message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(F.col("value"), F.lit("")))
        return F.when(valid, value).otherwise(F.raise_error(message))
    raise ValueError(f"policy must be 'drop' or 'fail', not {policy!r}")
