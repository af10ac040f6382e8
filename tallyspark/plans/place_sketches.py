"""How many distinct places sent reports in any span of days, from small daily summaries.

A summary is a HyperLogLog sketch of the day's places, some kilobytes at most. Sketches of several
days merge into that of the span, in which a place counts once. A day's reports are read only
when they arrive; the same reports again change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketches have 2 to this power registers, for a standard error below 1 %.
REGISTERS = 14


def daily_summaries(incidents: DataFrame) -> DataFrame:
    """(day, places): a sketch of the places that sent reports on each day (UTC). A place is a
    state with a city or county, byte for byte; reports without either are left out."""
    place = F.to_json(F.array("state", "city_or_county"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86400).cast("int"))
    rows = incidents.where("state is not null and city_or_county is not null")
    return rows.groupBy(day.alias("day")).agg(F.hll_sketch_agg(place, REGISTERS).alias("places"))


def add_reports(incidents: DataFrame, table_dir: str) -> None:
    """Adds the summaries of newly arrived reports to the stored ones, without reading these. A
    day whose reports arrive in parts has several, which count together."""
    daily_summaries(incidents).write.mode("append").parquet(table_dir)


def _places() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("places")).alias("est_places")


def places_between(spark: SparkSession, table_dir: str, first_day: str, last_day: str) -> int:
    """The estimated number of places that sent reports from the first to the last day."""
    return spark.read.parquet(table_dir).where(F.col("day").between(first_day, last_day)).agg(F.coalesce(_places(), F.lit(0))).first()[0]


def places_by_span(summaries: DataFrame) -> DataFrame:
    """(span, first_day, last_day, est_places) for every calendar month, every calendar year and
    the whole time, from the stored summaries alone."""
    def calendar(unit: str) -> Column:
        first = F.trunc("day", unit)
        return F.struct(F.lit(unit).alias("span"), first.alias("first_day"), F.date_sub(F.add_months(first, 12 if unit == "year" else 1), 1).alias("last_day"))

    everything = F.struct(F.lit("all").alias("span"), F.lit(None).cast("date").alias("first_day"), F.lit(None).cast("date").alias("last_day"))
    spans = summaries.select("day", "places", F.inline(F.array(calendar("month"), calendar("year"), everything)))
    found = spans.groupBy("span", "first_day", "last_day").agg(_places(), F.min("day").alias("first"), F.max("day").alias("last"))
    return found.select("span", F.coalesce("first_day", "first").alias("first_day"), F.coalesce("last_day", "last").alias("last_day"), "est_places")
