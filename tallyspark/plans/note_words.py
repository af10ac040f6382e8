"""Words in incident notes that set incidents with people killed apart from those without."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.incidents import latest_reports
from tallyspark.plans.text import word_column


def fatal_incident_words(incidents: DataFrame) -> DataFrame:
    """(word, incidents, fatal, odds_ratio, ci_low, ci_high) for every word of the notes.

    Each incident counts once, as in its latest report, if its notes hold a word and n_killed is
    known. odds_ratio compares the odds of a death with and without the word, each of the four
    counts raised by a half so that none is 0; ci_low and ci_high limit it with 95 % confidence."""
    latest = latest_reports(incidents, ["notes", "n_killed"]).where("n_killed is not null")
    noted = latest.select((F.col("n_killed") > 0).cast("long").alias("fatal"), F.array_distinct(word_column("notes")).alias("words")).where(F.size("words") > 0)
    totals = noted.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fatal"), F.lit(0)).alias("deadly")).first()
    words = noted.select("fatal", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("incidents"), F.sum("fatal").alias("fatal"))
    a, b = F.col("fatal") + 0.5, F.col("incidents") - F.col("fatal") + 0.5
    c, d = totals.deadly - F.col("fatal") + 0.5, (totals.n - totals.deadly) - (F.col("incidents") - F.col("fatal")) + 0.5
    odds, spread = a * d / (b * c), 1.96 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return words.select("word", "incidents", "fatal", odds.alias("odds_ratio"), (odds * F.exp(-spread)).alias("ci_low"), (odds * F.exp(spread)).alias("ci_high"))
