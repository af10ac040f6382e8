"""Jobs over raw feed lines: parsing with quarantine, and the line-based totals jobs.

The totals jobs keep the two-output layout of a classic batch report - read lines, validate
them, total casualties (or count night colors), write ``key<TAB>value`` lines in key order,
then write a ranked second output - computed as Spark plans over one read of the input. Malformed lines either fail the job (policy 'fail', the default)
or are left out (policy 'drop').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_piece, year_piece
from tallyspark.operators.aggregate import count_by, count_with_total
from tallyspark.operators.rank import ranked_collapsed
from tallyspark.plans.accidents import collapsed_shares
from tallyspark.sources.feeds import (
    ACCIDENT_RECORD_COLUMNS,
    INCIDENT_RECORD_COLUMNS,
    QUARANTINE_COLUMNS,
    checked,
    parse_accident_lines,
    parse_incident_lines,
    quarantined,
    valid_records,
)
from tallyspark.sources.sinks import write_pairs

KEY_FLAGS = ("year", "month", "state")
POLICIES = ("fail", "drop")


def check_key_flag(by: str) -> str:
    """Accepts only the key flags 'year', 'month' and 'state' (a leading '-' is allowed)."""
    flag = by[1:] if by.startswith("-") else by
    if flag not in KEY_FLAGS:
        raise ValueError(f"key flag must be one of {KEY_FLAGS}, not {by!r}")
    return flag


def _check_policy(policy: str) -> None:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")


# ---------------------------------------------------------------------------------------------
# Parsing with quarantine
# ---------------------------------------------------------------------------------------------


def incident_records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, date, state, killed, injured), one row per valid line."""
    return valid_records(parse_incident_lines(lines), INCIDENT_RECORD_COLUMNS)


def incident_quarantine(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, reason), one row per invalid incident line."""
    return quarantined(parse_incident_lines(lines))


def accident_records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, time, hour, color, night), one row per valid line."""
    return valid_records(parse_accident_lines(lines), ACCIDENT_RECORD_COLUMNS)


def accident_quarantine(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, reason), one row per invalid accident line."""
    return quarantined(parse_accident_lines(lines))


PARSED_STATUS = "status"


def write_parsed(parsed: DataFrame, columns: list[str], output: str) -> DataFrame:
    """Writes records and quarantine in one pass over the input, as one Parquet dataset
    partitioned by status: ``<output>/status=records`` holds the valid records (``columns``)
    and ``<output>/status=quarantine`` the invalid lines with their reason. Each folder reads
    as a table of its own, and is missing where no line belongs in it. Returns the written
    dataset, which is empty then."""
    valid = F.col("reason").isNull()

    def kept(c: str):
        if c in ("file_name", "line_no"):
            return F.col(c)
        if c in ("value", "reason"):
            return F.when(~valid, F.col(c)).alias(c)  # only quarantined lines keep the raw line
        return F.when(valid, F.col(c)).alias(c)  # only records keep the parsed fields

    status = F.when(valid, F.lit("records")).otherwise(F.lit("quarantine")).alias(PARSED_STATUS)
    rows = parsed.select(*[kept(c) for c in dict.fromkeys(columns + QUARANTINE_COLUMNS)], status)
    rows.write.mode("errorifexists").partitionBy(PARSED_STATUS).parquet(output)
    return parsed.sparkSession.read.schema(rows.schema).parquet(output)


# ---------------------------------------------------------------------------------------------
# Casualty totals from incident lines
# ---------------------------------------------------------------------------------------------


def casualty_totals_from_lines(lines: DataFrame, by: str, policy: str = "fail") -> DataFrame:
    """(key, casualties) where key is the year, month or state column named by ``by``.

    A line is malformed when it has fewer than seven fields, field 5 or 6 is not a strict
    integer, or (by month only) its date has no second '-' piece.
    """
    flag = check_key_flag(by)
    _check_policy(policy)
    parsed = parse_incident_lines(lines)
    if flag == "year":
        key = year_piece("date")
    elif flag == "month":
        key = month_piece("date")
    else:
        key = F.col("state")
    parsed = parsed.withColumn(flag, key)
    valid = F.col("reason").isNull() & F.col(flag).isNotNull()
    measure = F.col("killed").cast("long") + F.col("injured").cast("long")
    if policy == "drop":
        rows = parsed.where(valid).select(flag, measure.alias("c"))
    else:
        rows = parsed.select(flag, checked(valid, measure, policy).alias("c"))
    return rows.groupBy(flag).agg(F.sum("c").alias("casualties"))


def casualties_ranked_from_lines(lines: DataFrame, by: str, policy: str = "fail") -> DataFrame:
    """(key, casualties, rank): the totals by descending casualties, equal totals collapsed to
    the greatest key; ranks count 1, 2, ... over the distinct totals."""
    flag = check_key_flag(by)
    return ranked_collapsed(casualty_totals_from_lines(lines, flag, policy), flag, "casualties")


def write_casualty_totals(lines: DataFrame, output: str, by: str, policy: str = "fail",
                          single_file: bool = False) -> DataFrame:
    """Writes ``key<TAB>casualties`` lines in ascending byte order of the key to ``output``
    (which must not exist) and returns the totals. The totals - one row per key - are
    materialised once in the checkpoint folder, so later outputs reuse them and the input is
    read a single time."""
    flag = check_key_flag(by)
    _check_policy(policy)
    totals = casualty_totals_from_lines(lines, flag, policy).checkpoint()
    write_pairs(totals, output, flag, "casualties", [F.col(flag)], single_file)
    return totals


def casualty_totals_job(lines: DataFrame, output: str, by: str, policy: str = "fail",
                        single_file: bool = False) -> DataFrame:
    """Writes the key-ordered totals to ``output`` and, for month and state, the ranked lines,
    largest first with equal totals collapsed, to ``output/Rank``. Refuses an existing output
    folder. Returns the ranked result (the totals for year). ``single_file`` writes each
    output as one part file (the rows are already aggregated, one per key)."""
    flag = check_key_flag(by)
    totals = write_casualty_totals(lines, output, flag, policy, single_file)
    if flag == "year":
        return totals
    ranked = ranked_collapsed(totals, flag, "casualties")
    write_pairs(ranked, f"{output.rstrip('/')}/Rank", flag, "casualties", [F.col("rank")], single_file)
    return ranked


# ---------------------------------------------------------------------------------------------
# Night colors from accident lines
# ---------------------------------------------------------------------------------------------


def night_colors_from_lines(lines: DataFrame, policy: str = "fail") -> DataFrame:
    """(color) for every counted night line: a valid night line whose color is not exactly
    '0'. Under policy 'fail' any malformed line, day or night, raises."""
    _check_policy(policy)
    parsed = parse_accident_lines(lines)
    counted = F.col("night") & (F.col("color") != "0")
    if policy == "fail":
        message = F.concat(F.lit("malformed accident line: "), F.col("value"))
        flag = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(counted)
    else:
        flag = F.col("reason").isNull() & counted
    return parsed.where(flag).select("color")


def night_color_counts_from_lines(lines: DataFrame, policy: str = "fail") -> DataFrame:
    """(color, n, is_total): night counts per color plus the grand-total row."""
    return count_with_total(night_colors_from_lines(lines, policy), "color", "n")


def night_color_share_from_lines(lines: DataFrame, policy: str = "fail") -> DataFrame:
    """(color, n, pct, rank): shares of the night total, equal counts collapsed to the
    greatest color; collapsed colors stay in the denominator."""
    counts = count_by(night_colors_from_lines(lines, policy), ["color"], "n")
    return collapsed_shares(counts, "color", "n")


def write_night_color_counts(lines: DataFrame, output: str, policy: str = "fail",
                             single_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Writes ``color<TAB>n`` lines plus the ``total<TAB>n`` line in ascending byte order of
    the label to ``output``. Returns (per-color counts, counts with the total row); the
    per-color counts are materialised once in the checkpoint folder."""
    counts = count_by(night_colors_from_lines(lines, policy), ["color"], "n").checkpoint()
    total = counts.agg(F.sum("n").alias("n")).where(F.col("n").isNotNull())
    with_total = counts.withColumn("is_total", F.lit(False)).unionByName(
        total.select(F.lit("total").alias("color"), "n", F.lit(True).alias("is_total"))
    )
    write_pairs(with_total, output, "color", "n", [F.col("color"), F.col("is_total")], single_file)
    return counts, with_total


def night_color_job(lines: DataFrame, output: str, policy: str = "fail", single_file: bool = False) -> DataFrame:
    """Writes the counts with the total line to ``output``, then ``color<TAB>pct`` lines by
    descending count to the sibling folder ``<output>Sort``; doubles are written unpadded
    (``50.0``). The input is read once. Returns the share rows."""
    counts, _ = write_night_color_counts(lines, output, policy, single_file)
    shares = collapsed_shares(counts, "color", "n")
    write_pairs(shares, output.rstrip("/") + "Sort", "color", "pct", [F.col("rank")], single_file)
    return shares
