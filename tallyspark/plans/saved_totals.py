"""Second-stage jobs over saved ``label<TAB>integer`` result lines.

Input: rows (run_name, line_no, value), one per line of a saved result file. A run is one
file; its name's text before the first '_' tells the kind of result ('state', 'month',
'color').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import percent
from tallyspark.operators.filters import TOTAL_LABEL, drop_total_row
from tallyspark.operators.rank import ranked_collapsed
from tallyspark.sources.saved import valid_saved_lines


def rank_saved_totals(lines: DataFrame, policy: str = "drop") -> DataFrame:
    """(run_name, label, measure, rank): each run's labels by descending measure, equal
    measures collapsed to the greatest label; a 'total' line is ranked like any label."""
    valid = valid_saved_lines(lines, policy).select("run_name", "label", "measure")
    return ranked_collapsed(valid, "label", "measure", by=["run_name"])


def share_from_saved_counts(lines: DataFrame, policy: str = "drop") -> DataFrame:
    """(run_name, label, n, pct, rank): each label's share of its run's 'total' line, ranked
    by descending count with equal counts collapsed. The collapsed labels stay in the
    denominator. Runs without a total line or with a zero total give no rows."""
    valid = valid_saved_lines(lines, policy).select("run_name", "line_no", "label", "measure")
    totals = (
        valid.where(F.col("label") == TOTAL_LABEL)
        .groupBy("run_name")
        .agg(F.max_by("measure", "line_no").alias("total"))
        .where(F.col("total") != 0)
    )
    counts = drop_total_row(valid, "label").select(
        "run_name", "label", F.col("measure").alias("n")
    )
    ranked = ranked_collapsed(counts, "label", "n", by=["run_name"])
    # One total per run: the joined side is the number of runs, not the number of lines.
    shared = ranked.join(totals, "run_name")
    return shared.select(
        "run_name", "label", "n", percent(F.col("n"), F.col("total")).alias("pct"), "rank"
    )


def combine_saved_totals(lines: DataFrame, policy: str = "drop") -> DataFrame:
    """(kind, label, total, runs): measures summed over all runs of the same kind, with the
    number of runs contributing. 'total' lines are left out."""
    valid = drop_total_row(valid_saved_lines(lines, policy), "label")
    valid = valid.withColumn("kind", F.substring_index("run_name", "_", 1))
    per_run = valid.groupBy("kind", "label", "run_name").agg(F.sum("measure").alias("m"))
    return per_run.groupBy("kind", "label").agg(
        F.sum("m").alias("total"), F.count(F.lit(1)).alias("runs")
    )



def write_per_run(rows: DataFrame, output: str, label: str, value: str) -> None:
    """Writes each run's ``label<TAB>value`` lines in rank order to its own folder
    ``<output>/run_name=<run>``. The rows are sorted globally by run and rank, so a large run
    is spread over several tasks, and its part files, taken in name order, hold its lines in
    rank order."""
    lines = rows.select("run_name", "rank", F.concat(F.col(label), F.lit("\t"), F.col(value).cast("string")).alias("value"))
    ordered = lines.orderBy("run_name", "rank")
    ordered.select("run_name", "value").write.mode("errorifexists").partitionBy("run_name").text(output)


def rank_saved_totals_job(lines: DataFrame, output: str, policy: str = "fail") -> DataFrame:
    """Writes each run's ranked ``label<TAB>measure`` lines, largest first, per run."""
    ranked = rank_saved_totals(lines, policy).checkpoint()  # sorting and the caller read it again
    write_per_run(ranked, output, "label", "measure")
    return ranked


def share_from_saved_counts_job(lines: DataFrame, output: str, policy: str = "fail") -> DataFrame:
    """Writes each run's ``label<TAB>pct`` lines by descending count, per run; the total line
    is left out of the shares."""
    shares = share_from_saved_counts(lines, policy).checkpoint()
    write_per_run(shares, output, "label", "pct")
    return shares
