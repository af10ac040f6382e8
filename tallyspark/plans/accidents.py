"""Vehicle-color analytics over the typed accident table.

Input columns: accident_id, acc_time ('HH:mm:ss' text, sometimes 'H:mm:ss', 'HH:mm' or
'24:00:00'), acc_date, district, road_type, weather, vehicle_type, vehicle_color, injured,
reported_at.

The hour is the integer before the first ':' of acc_time with no range check; rows without a
valid hour are left out. Night is hour >= 20 or hour < 6. The color '0' means unknown.
Colors count byte for byte unless a function folds them into ``color_key`` (trimmed of
surrounding spaces and lower-cased).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date
from tallyspark.functions.hours import hour_of, in_hours, is_night
from tallyspark.operators.aggregate import count_by, count_with_total
from tallyspark.operators.filters import drop_unknown
from tallyspark.operators.rank import rank_desc, ranked_collapsed, top_k_with_ties
from tallyspark.operators.share import share_of_total, share_within

UNKNOWN_COLOR = "0"


def with_hour(accidents: DataFrame) -> DataFrame:
    """Rows with a valid hour, with the ``hour`` column added."""
    return accidents.withColumn("hour", hour_of("acc_time")).where(F.col("hour").isNotNull())


def color_key(color: Column | str) -> Column:
    """Color folded for matching: trimmed of surrounding spaces, lower-cased; NULL when it is
    NULL, blank or the unknown marker '0' ('00' stays a color)."""
    c = F.col(color) if isinstance(color, str) else color
    folded = F.lower(F.trim(c))
    return F.when((folded != "") & (folded != UNKNOWN_COLOR), folded)


def _known_color() -> Column:
    return F.col("vehicle_color").isNotNull() & (F.col("vehicle_color") != UNKNOWN_COLOR)


def night_rows(accidents: DataFrame) -> DataFrame:
    """Counted night rows: valid night hour and a known color, as ``color``."""
    rows = drop_unknown(with_hour(accidents).where(is_night("hour")), "vehicle_color", UNKNOWN_COLOR)
    return rows.withColumnRenamed("vehicle_color", "color")


def night_color_counts(accidents: DataFrame) -> DataFrame:
    """(color, n, is_total): night accidents per color plus one grand-total row."""
    return count_with_total(night_rows(accidents).select("color"), "color", "n")


def night_color_totals(accidents: DataFrame) -> DataFrame:
    """(color, n): night accidents per color, without the total row."""
    return count_by(night_rows(accidents).select("color"), ["color"], "n")


def night_color_share(accidents: DataFrame) -> DataFrame:
    """(color, n, pct, rank): each color's share of night accidents, every color kept;
    equal counts share a rank."""
    shares = share_of_total(night_color_totals(accidents), "n", "pct")
    return rank_desc(shares, "n")


def night_color_share_collapsed(accidents: DataFrame) -> DataFrame:
    """(color, n, pct, rank) where colors with equal counts collapse to the greatest color.
    The total is taken before collapsing, so lost colors stay in the denominator."""
    return collapsed_shares(night_color_totals(accidents), "color", "n")


def collapsed_shares(counts: DataFrame, label: str, n: str) -> DataFrame:
    """(label, n, pct, rank) from per-label counts: shares of the total of all counts, then
    one row per distinct count (the greatest label), ranked 1, 2, ... from the largest."""
    shares = share_of_total(counts, n, "pct")
    return ranked_collapsed(shares, label, n, by=(), extra=["pct"]).select(label, n, "pct", "rank")


def color_counts_in_hours(accidents: DataFrame, start: int, end: int) -> DataFrame:
    """(color, n): accidents per known color within hours [start, end), wrapping past
    midnight when start > end."""
    rows = with_hour(accidents).where(in_hours("hour", start, end) & _known_color())
    return count_by(rows.withColumnRenamed("vehicle_color", "color"), ["color"], "n")


def accidents_by_hour(accidents: DataFrame) -> DataFrame:
    """(hour, accidents, injured); out-of-range hours such as 24 are their own rows."""
    return with_hour(accidents).groupBy("hour").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum(F.coalesce(F.col("injured").cast("long"), F.lit(0))).alias("injured"),
    )


def color_share_by_hour(accidents: DataFrame) -> DataFrame:
    """(hour, color, n, pct): each known color's share of the hour's accidents."""
    rows = with_hour(accidents).where(_known_color()).withColumnRenamed("vehicle_color", "color")
    return share_within(count_by(rows, ["hour", "color"], "n"), "n", ["hour"], "pct")


def night_day_color_counts(accidents: DataFrame) -> DataFrame:
    """(color_key, night_n, day_n) with color spellings folded together."""
    rows = with_hour(accidents).withColumn("color_key", color_key("vehicle_color"))
    rows = rows.where(F.col("color_key").isNotNull())
    night = is_night("hour")
    return rows.groupBy("color_key").agg(
        F.count(F.when(night, 1)).alias("night_n"), F.count(F.when(~night, 1)).alias("day_n")
    )


def normalized_night_color_share(accidents: DataFrame) -> DataFrame:
    """(color_key, n, pct, rank): night shares with color spellings folded together."""
    rows = with_hour(accidents).where(is_night("hour"))
    rows = rows.withColumn("color_key", color_key("vehicle_color")).where(F.col("color_key").isNotNull())
    shares = share_of_total(count_by(rows, ["color_key"], "n"), "n", "pct")
    return rank_desc(shares, "n")


def _district_colors(accidents: DataFrame) -> DataFrame:
    rows = accidents.where(F.col("district").isNotNull())
    rows = rows.withColumn("color_key", color_key("vehicle_color")).where(F.col("color_key").isNotNull())
    return count_by(rows, ["district", "color_key"], "n")


def color_share_by_district(accidents: DataFrame) -> DataFrame:
    """(district, color_key, n, pct): each folded color's share of the district's accidents,
    at all hours."""
    return share_within(_district_colors(accidents), "n", ["district"], "pct")


def top_colors_per_district(accidents: DataFrame, k: int = 3) -> DataFrame:
    """(district, color_key, n, rank): the k most frequent colors of each district, ties at
    the cut kept."""
    return top_k_with_ties(_district_colors(accidents), k, "n", by=["district"])


def unknown_color_rate_by_hour(accidents: DataFrame) -> DataFrame:
    """(hour, accidents, unknown, rate): the share of accidents whose color is NULL, blank or
    '0' after trimming."""
    trimmed = F.trim("vehicle_color")
    unknown = F.col("vehicle_color").isNull() | (trimmed == "") | (trimmed == UNKNOWN_COLOR)
    per = with_hour(accidents).groupBy("hour").agg(
        F.count(F.lit(1)).alias("accidents"), F.count(F.when(unknown, 1)).alias("unknown")
    )
    return per.withColumn("rate", F.col("unknown") / F.col("accidents"))


def night_color_share_by_year(accidents: DataFrame) -> DataFrame:
    """(year, color, n, pct): night color shares per accident year (the date text before its
    first '-')."""
    rows = night_rows(accidents).where(F.col("acc_date").isNotNull())
    rows = rows.withColumn("year", F.substring_index("acc_date", "-", 1))
    return share_within(count_by(rows, ["year", "color"], "n"), "n", ["year"], "pct")


def night_injuries_by_road_type(accidents: DataFrame) -> DataFrame:
    """(road_type, weather, night, accidents, injured, injured_per_accident): where accidents
    hurt most, night against day. Each accident counts once (copies of a delivery share the
    accident_id); rows without a valid hour or with a NULL road type or weather are left out,
    and a NULL injured count adds 0."""
    once = accidents.select("accident_id", "acc_time", "road_type", "weather", "injured").dropDuplicates(
        ["accident_id"]
    )
    rows = with_hour(once).where(F.col("road_type").isNotNull() & F.col("weather").isNotNull())
    per = rows.groupBy("road_type", "weather", is_night("hour").alias("night")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum(F.coalesce(F.col("injured").cast("long"), F.lit(0))).alias("injured"),
    )
    return per.withColumn("injured_per_accident", F.col("injured") / F.col("accidents"))


def night_color_share_trend(accidents: DataFrame) -> DataFrame:
    """(month, color_key, n, pct, previous_pct, change): each folded color's share of the
    month's night accidents and its change from the preceding calendar month (NULL when the
    color had no night accidents then). Months are 'yyyy-MM' of real yyyy-MM-dd dates; every
    row counts, as in the other night shares. The lag window is partitioned by color over
    aggregated monthly rows."""
    rows = with_hour(accidents).where(is_night("hour"))
    rows = rows.withColumn("color_key", color_key("vehicle_color")).where(F.col("color_key").isNotNull())
    rows = rows.withColumn("month_start", F.trunc(strict_date("acc_date"), "month"))
    rows = rows.where(F.col("month_start").isNotNull())
    shares = share_within(count_by(rows, ["month_start", "color_key"], "n"), "n", ["month_start"], "pct")
    prev = F.lag(F.struct("month_start", "pct")).over(Window.partitionBy("color_key").orderBy("month_start"))
    shares = shares.withColumn("__prev", prev)
    previous = F.when(F.col("__prev.month_start") == F.add_months("month_start", -1), F.col("__prev.pct"))
    return shares.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "color_key",
        "n",
        "pct",
        previous.alias("previous_pct"),
        (F.col("pct") - previous).alias("change"),
    )


def weekly_night_accidents_by_district(accidents: DataFrame) -> DataFrame:
    """(district, week_start, accidents, previous, change): night accidents per district and
    week (weeks start on Monday) with the change from the preceding week (0 when that week
    had none). Each accident counts once; rows need a valid hour, a real yyyy-MM-dd date and
    a district. The lag window is partitioned by district over aggregated weekly rows."""
    once = accidents.select("accident_id", "acc_time", "acc_date", "district").dropDuplicates(["accident_id"])
    rows = with_hour(once).where(is_night("hour") & F.col("district").isNotNull())
    rows = rows.withColumn("week_start", F.trunc(strict_date("acc_date"), "week")).where(F.col("week_start").isNotNull())
    weekly = count_by(rows, ["district", "week_start"], "accidents")
    prev = F.lag(F.struct("week_start", "accidents")).over(Window.partitionBy("district").orderBy("week_start"))
    weekly = weekly.withColumn("__prev", prev)
    previous = F.when(
        F.col("__prev.week_start") == F.date_sub("week_start", 7), F.col("__prev.accidents")
    ).otherwise(F.lit(0).cast("long"))
    return weekly.select(
        "district", "week_start", "accidents", previous.alias("previous"),
        (F.col("accidents") - previous).alias("change"),
    )


ACCIDENT_COLUMNS = [
    "accident_id", "acc_time", "acc_date", "district", "road_type", "weather", "vehicle_type",
    "vehicle_color", "injured", "reported_at",
]


def dedupe_accidents(accidents: DataFrame) -> DataFrame:
    """One row per accident_id; rows sharing an id are copies of one delivery."""
    return accidents.dropDuplicates(["accident_id"]).select(*ACCIDENT_COLUMNS)
