"""Casualty analytics over the typed incident table.

Input columns: incident_id, incident_date (text, unvalidated), state, city_or_county,
address, n_killed, n_injured, latitude, longitude, characteristics, notes, reported_at.

Two counting conventions are used, as each analysis states:

* *every report*: each row counts, repeated deliveries and corrections included, as a feed
  total does;
* *each incident once*: only the report with the greatest ``reported_at`` of each
  incident_id counts (see ``latest_reports``).

Casualties are ``n_killed + n_injured`` in BIGINT, so totals never wrap. Keys taken from the
date text (year, month) and the state are compared byte for byte unless a function says it
folds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_piece, strict_date, year_piece
from tallyspark.functions.numbers import casualties, casualties_or_zero, percent
from tallyspark.operators.aggregate import sum_by
from tallyspark.operators.latest import distinct_reports, latest_per_key
from tallyspark.operators.rank import rank_desc, ranked_collapsed, top_k_with_ties
from tallyspark.operators.share import share_of_total

KILLED, INJURED = "n_killed", "n_injured"


def _casualties() -> Column:
    return casualties(KILLED, INJURED)


def _counts_present() -> Column:
    return F.col(KILLED).isNotNull() & F.col(INJURED).isNotNull()


def latest_reports(incidents: DataFrame, columns: list[str]) -> DataFrame:
    """One row per incident_id from its report with the greatest reported_at, restricted to
    ``columns`` (plus incident_id and reported_at) so that only those are shuffled."""
    keep = ["incident_id", "reported_at"] + [c for c in columns if c not in ("incident_id", "reported_at")]
    return latest_per_key(incidents.select(*keep), "incident_id", "reported_at")


def state_key(state: Column | str) -> Column:
    """State folded for matching: surrounding spaces removed, lower-cased; NULL when blank."""
    s = F.col(state) if isinstance(state, str) else state
    folded = F.lower(F.trim(s))
    return F.when(folded != "", folded)


# ---------------------------------------------------------------------------------------------
# Totals over every report
# ---------------------------------------------------------------------------------------------


def casualties_by_year(incidents: DataFrame) -> DataFrame:
    """(year, casualties): year is the date text before its first '-', byte for byte, so
    malformed dates form their own keys. Rows with a NULL date or count are left out."""
    rows = incidents.where(F.col("incident_date").isNotNull() & _counts_present())
    return sum_by(rows, [year_piece("incident_date").alias("year")], _casualties(), "casualties")


def casualties_by_month(incidents: DataFrame) -> DataFrame:
    """(month, casualties) pooled over all years; month is the date's second '-' piece."""
    rows = incidents.where(_counts_present()).withColumn("month", month_piece("incident_date"))
    rows = rows.where(F.col("month").isNotNull())
    return sum_by(rows, ["month"], _casualties(), "casualties")


def casualties_by_state(incidents: DataFrame) -> DataFrame:
    """(state, casualties) with the state exactly as written."""
    rows = incidents.where(F.col("state").isNotNull() & _counts_present())
    return sum_by(rows, ["state"], _casualties(), "casualties")


def casualties_by_year_month(incidents: DataFrame) -> DataFrame:
    """(year, month, casualties): the monthly series of date-text pieces."""
    rows = incidents.where(_counts_present()).select(
        year_piece("incident_date").alias("year"),
        month_piece("incident_date").alias("month"),
        KILLED,
        INJURED,
    )
    rows = rows.where(F.col("month").isNotNull())
    return sum_by(rows, ["year", "month"], _casualties(), "casualties")


def casualties_by_state_year(incidents: DataFrame) -> DataFrame:
    """(state, year, reports, casualties) over rows with state, date and counts present."""
    rows = incidents.where(
        F.col("state").isNotNull() & F.col("incident_date").isNotNull() & _counts_present()
    )
    return rows.groupBy("state", year_piece("incident_date").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum(_casualties()).alias("casualties")
    )


KEY_COLUMNS = ("year", "month", "state")


def casualties_by(incidents: DataFrame, by: str) -> DataFrame:
    """(key, casualties) for ``by`` in 'year', 'month' or 'state' (a leading '-' is
    accepted, as on the command line); any other key is refused."""
    key = by[1:] if by.startswith("-") else by
    if key == "year":
        return casualties_by_year(incidents)
    if key == "month":
        return casualties_by_month(incidents)
    if key == "state":
        return casualties_by_state(incidents)
    raise ValueError(f"key must be one of {KEY_COLUMNS}, not {by!r}")


def casualties_ranked(incidents: DataFrame, by: str, ties: str = "keep") -> DataFrame:
    """(key, casualties, rank) by descending casualties. ``ties='keep'`` keeps every key with
    shared ranks; ``ties='collapse'`` keeps one key per distinct total (the greatest), the
    layout of the ranked report files."""
    totals = casualties_by(incidents, by)
    key = totals.columns[0]
    if ties == "keep":
        return rank_desc(totals, "casualties")
    if ties == "collapse":
        return ranked_collapsed(totals, key, "casualties")
    raise ValueError(f"ties must be 'keep' or 'collapse', not {ties!r}")


def casualties_month_ranked(incidents: DataFrame) -> DataFrame:
    """Months by descending total, every month kept; equal totals share a rank."""
    return rank_desc(casualties_by_month(incidents), "casualties")


def casualties_state_ranked(incidents: DataFrame) -> DataFrame:
    """States by descending total, every state kept; equal totals share a rank."""
    return rank_desc(casualties_by_state(incidents), "casualties")


def casualties_state_ranked_collapsed(incidents: DataFrame) -> DataFrame:
    """States by descending total where equal totals collapse to the greatest state name;
    ranks count 1, 2, ... over the distinct totals."""
    return ranked_collapsed(casualties_by_state(incidents), "state", "casualties")


def state_casualty_share(incidents: DataFrame) -> DataFrame:
    """(state, casualties, pct): each state's share of all casualties in percent, rounded to
    two decimals in double arithmetic. A zero grand total gives no rows."""
    return share_of_total(casualties_by_state(incidents), "casualties", "pct")


def normalized_state_totals(incidents: DataFrame) -> DataFrame:
    """(state_key, reports, casualties) with states folded, so 'Ohio', 'ohio ' and ' OHIO'
    merge. Rows with a blank state are left out."""
    rows = incidents.where(_counts_present()).withColumn("state_key", state_key("state"))
    rows = rows.where(F.col("state_key").isNotNull())
    return rows.groupBy("state_key").agg(
        F.count(F.lit(1)).alias("reports"), F.sum(_casualties()).alias("casualties")
    )


def city_casualties_ranked(incidents: DataFrame) -> DataFrame:
    """(state, city_or_county, casualties, rank): cities ranked within their state."""
    rows = incidents.where(
        F.col("state").isNotNull() & F.col("city_or_county").isNotNull() & _counts_present()
    )
    totals = sum_by(rows, ["state", "city_or_county"], _casualties(), "casualties")
    return rank_desc(totals, "casualties", by=["state"])


def top_states_per_year(incidents: DataFrame, k: int = 3) -> DataFrame:
    """(year, state, casualties, rank) for the k states with most casualties in each year,
    ties at the cut kept."""
    per = casualties_by_state_year(incidents).select("year", "state", "casualties")
    return top_k_with_ties(per, k, "casualties", by=["year"])


# ---------------------------------------------------------------------------------------------
# Calendar analyses: only real yyyy-MM-dd dates count
# ---------------------------------------------------------------------------------------------


def _dated(incidents: DataFrame, need_state: bool = False) -> DataFrame:
    cond = _counts_present()
    if need_state:
        cond = cond & F.col("state").isNotNull()
    rows = incidents.where(cond).withColumn("day", strict_date("incident_date"))
    return rows.where(F.col("day").isNotNull())


def casualties_by_weekday(incidents: DataFrame) -> DataFrame:
    """(weekday, reports, casualties) with English day names, Monday to Sunday."""
    rows = _dated(incidents)
    return rows.groupBy(F.date_format("day", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum(_casualties()).alias("casualties")
    )


def cumulative_casualties_by_month(incidents: DataFrame) -> DataFrame:
    """(year, month, casualties, cumulative): the running total through each year. The
    window is partitioned by year and holds at most twelve aggregated rows."""
    monthly = sum_by(
        _dated(incidents),
        [F.year("day").alias("year"), F.month("day").alias("month")],
        _casualties(),
        "casualties",
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("casualties").over(w))


def rolling_30day_state_casualties(incidents: DataFrame, days: int = 30) -> DataFrame:
    """(state, day, casualties_day, casualties_30d): the day's casualties and those of the
    ``days`` days ending on it. Daily totals are aggregated first, so each state's window
    partition holds at most one row per calendar day."""
    daily = sum_by(_dated(incidents, need_state=True), ["state", "day"], _casualties(), "casualties_day")
    w = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("casualties_30d", F.sum("casualties_day").over(w))


def monthly_change_by_state(incidents: DataFrame) -> DataFrame:
    """(state, month 'yyyy-MM', casualties, previous, change); previous is the preceding
    calendar month's total of the same state, 0 when that month has no rows."""
    monthly = sum_by(
        _dated(incidents, need_state=True),
        ["state", F.trunc("day", "month").alias("month_start")],
        _casualties(),
        "casualties",
    )
    w = Window.partitionBy("state").orderBy("month_start")
    prev = F.lag(F.struct("month_start", "casualties")).over(w)
    monthly = monthly.withColumn("__prev", prev)
    previous = F.when(
        F.col("__prev.month_start") == F.add_months("month_start", -1), F.col("__prev.casualties")
    ).otherwise(F.lit(0).cast("long"))
    return monthly.select(
        "state",
        F.date_format("month_start", "yyyy-MM").alias("month"),
        "casualties",
        previous.alias("previous"),
        (F.col("casualties") - previous).alias("change"),
    )


def year_over_year_state_growth(incidents: DataFrame) -> DataFrame:
    """(state, year, casualties, previous, growth_pct); growth_pct is rounded like the shares
    and NULL when the previous year has no casualties."""
    yearly = sum_by(
        _dated(incidents, need_state=True), ["state", F.year("day").alias("year")], _casualties(), "casualties"
    )
    w = Window.partitionBy("state").orderBy("year")
    prev = F.lag(F.struct("year", "casualties")).over(w)
    yearly = yearly.withColumn("__prev", prev)
    previous = F.when(F.col("__prev.year") == F.col("year") - 1, F.col("__prev.casualties")).otherwise(
        F.lit(0).cast("long")
    )
    growth = F.when(previous != 0, percent(F.col("casualties") - previous, previous))
    return yearly.select(
        "state", "year", "casualties", previous.alias("previous"), growth.alias("growth_pct")
    )


def report_delay_by_year(incidents: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """(year, reports, late_reports, mean_delay_hours): how long after the incident's day
    (midnight UTC) its reports arrive. Every report counts, corrections included."""
    rows = incidents.withColumn("day", strict_date("incident_date")).where(F.col("day").isNotNull())
    delay_micros = F.unix_micros("reported_at") - F.unix_date("day").cast("long") * 86_400_000_000
    rows = rows.withColumn("delay", delay_micros / 3_600_000_000.0)
    return rows.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_reports"),
        F.avg("delay").alias("mean_delay_hours"),
    )


def state_report_lateness(incidents: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """(state_key, reports, late_reports, late_pct, mean_delay_hours): how late each folded
    state's reports arrive after the incident's day (midnight UTC). Reports need a real
    yyyy-MM-dd date and a non-blank state; every report counts, corrections included.
    late_pct is rounded like the shares."""
    rows = incidents.select(
        state_key("state").alias("state_key"), strict_date("incident_date").alias("day"), "reported_at"
    ).where(F.col("state_key").isNotNull() & F.col("day").isNotNull())
    delay_micros = F.unix_micros("reported_at") - F.unix_date("day").cast("long") * 86_400_000_000
    rows = rows.withColumn("delay", delay_micros / 3_600_000_000.0)
    per = rows.groupBy("state_key").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_reports"),
        F.avg("delay").alias("mean_delay_hours"),
    )
    return per.select(
        "state_key", "reports", "late_reports",
        percent(F.col("late_reports"), F.col("reports")).alias("late_pct"), "mean_delay_hours",
    )


# ---------------------------------------------------------------------------------------------
# Each incident once, through its latest report
# ---------------------------------------------------------------------------------------------


def casualties_by_state_latest(incidents: DataFrame) -> DataFrame:
    """(state, incidents, casualties) counting each incident once, from its latest report."""
    latest = latest_reports(incidents, ["state", KILLED, INJURED])
    latest = latest.where(F.col("state").isNotNull() & _counts_present())
    return latest.groupBy("state").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(_casualties()).alias("casualties")
    )


def zero_casualty_incidents_by_state(incidents: DataFrame) -> DataFrame:
    """(state, incidents, zero_casualty): incidents whose latest report has no one killed or
    injured. A NULL count is not zero."""
    latest = latest_reports(incidents, ["state", KILLED, INJURED]).where(F.col("state").isNotNull())
    zero = (F.col(KILLED) == 0) & (F.col(INJURED) == 0)
    return latest.groupBy("state").agg(
        F.count(F.lit(1)).alias("incidents"), F.count(F.when(zero, 1)).alias("zero_casualty")
    )


def deadliest_incidents_per_state(incidents: DataFrame, k: int = 5) -> DataFrame:
    """(state, incident_id, incident_date, casualties, rank): the k incidents with most
    casualties in each state, ties at the cut kept. The cut runs map-side before the shuffle,
    so a state holding a large share of all incidents is cut where it is read."""
    latest = latest_reports(incidents, ["state", "incident_date", KILLED, INJURED])
    latest = latest.where(F.col("state").isNotNull() & _counts_present())
    rows = latest.select("state", "incident_id", "incident_date", _casualties().alias("casualties"))
    return top_k_with_ties(rows, k, "casualties", by=["state"])


def casualty_size_histogram(incidents: DataFrame) -> DataFrame:
    """(bucket, incidents, casualties) over incidents' latest reports, in the buckets
    'negative', '0', '1', '2', '3', '4-9', '10-99' and '100+'."""
    latest = latest_reports(incidents, [KILLED, INJURED]).where(_counts_present())
    c = F.col("casualties")
    bucket = (
        F.when(c < 0, "negative")
        .when(c <= 3, c.cast("string"))
        .when(c <= 9, "4-9")
        .when(c <= 99, "10-99")
        .otherwise("100+")
    )
    rows = latest.select(_casualties().alias("casualties")).withColumn("bucket", bucket)
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("casualties").alias("casualties")
    )


def characteristic_tag_counts(incidents: DataFrame) -> DataFrame:
    """(tag, incidents, casualties): incidents carrying each tag in their latest report. A tag
    listed twice in one incident counts once; NULL lists and elements are ignored."""
    latest = latest_reports(incidents, ["characteristics", KILLED, INJURED])
    tags = F.array_distinct(F.filter("characteristics", lambda t: t.isNotNull()))
    rows = latest.select(F.explode(tags).alias("tag"), casualties_or_zero(KILLED, INJURED).alias("c"))
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("incidents"), F.sum("c").alias("casualties"))


def mass_incidents_by_year(incidents: DataFrame, threshold: int = 4) -> DataFrame:
    """(year, incidents, killed, injured) for incidents whose latest report has a real date
    and at least ``threshold`` casualties."""
    latest = latest_reports(incidents, ["incident_date", KILLED, INJURED])
    rows = latest.withColumn("day", strict_date("incident_date")).where(
        F.col("day").isNotNull() & _counts_present() & (_casualties() >= threshold)
    )
    return rows.groupBy(F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(F.col(KILLED).cast("long")).alias("killed"),
        F.sum(F.col(INJURED).cast("long")).alias("injured"),
    )


def incident_revisions(incidents: DataFrame) -> DataFrame:
    """(incident_id, reports, first_casualties, latest_casualties, change) for incidents with
    at least two distinct reports. Copies of one report count once."""
    rows = distinct_reports(incidents.select("incident_id", "reported_at", KILLED, INJURED),
                            ["incident_id", "reported_at"])
    rows = rows.withColumn("c", _casualties())
    per = rows.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(F.struct("reported_at", "c")).alias("__first"),
        F.max(F.struct("reported_at", "c")).alias("__last"),
    )
    per = per.where(F.col("reports") >= 2)
    first, last = F.col("__first.c"), F.col("__last.c")
    return per.select(
        "incident_id",
        "reports",
        first.alias("first_casualties"),
        last.alias("latest_casualties"),
        (last - first).alias("change"),
    )


def incident_report_corrections_by_state(incidents: DataFrame) -> DataFrame:
    """(state_key, incidents, corrected, corrected_pct, mean_abs_change): how often a folded
    state's incidents are corrected after their first report and by how much. An incident is
    corrected when it has at least two distinct reports (copies count once); its change is
    latest minus first casualties (reports with a NULL count give no change). The state is
    that of the latest report; incidents with a blank state are left out."""
    rows = distinct_reports(
        incidents.select("incident_id", "reported_at", "state", KILLED, INJURED), ["incident_id", "reported_at"]
    ).withColumn("c", _casualties())
    per = rows.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(F.struct("reported_at", "c")).alias("__first"),
        F.max(F.struct("reported_at", "c", "state")).alias("__last"),
    )
    per = per.select(
        state_key(F.col("__last.state")).alias("state_key"),
        (F.col("reports") >= 2).alias("is_corrected"),
        F.when(F.col("reports") >= 2, F.abs(F.col("__last.c") - F.col("__first.c"))).alias("abs_change"),
    ).where(F.col("state_key").isNotNull())
    agg = per.groupBy("state_key").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("is_corrected"), 1)).alias("corrected"),
        F.avg("abs_change").alias("mean_abs_change"),
    )
    return agg.select(
        "state_key", "incidents", "corrected",
        percent(F.col("corrected"), F.col("incidents")).alias("corrected_pct"), "mean_abs_change",
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), F.pmod(number, F.lit(12)) + 1)


def monthly_casualties_as_known(incidents: DataFrame) -> DataFrame:
    """(incident_month, known_at, incidents, casualties): what was known of each incident month
    at the end of each later calendar month (UTC), to judge how far recent months will still
    change.

    An incident stands as in its latest report so far; it counts nowhere while that report has
    no real date or lacks a count. A month's rows begin when an incident first counts in it and
    run to the month of the last report. Each incident is first reduced to one report a
    month, so what follows stays small even for an incident with very many reports.
    """
    arrived = _month_number(F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86400).cast("int")))
    report = F.struct(_month_number(strict_date("incident_date")).alias("month"), _casualties().alias("c"))
    standing = incidents.groupBy("incident_id", arrived.alias("known")).agg(F.max_by(report, "reported_at").alias("r"))
    until = F.lead("known").over(Window.partitionBy("incident_id").orderBy("known"))
    standing = standing.select("known", until.alias("until"), "r.month", "r.c").where("month is not null and c is not null")
    # An incident enters its month with one report and leaves it with the next.
    steps = F.array(
        F.struct("known", F.lit(1).alias("n"), F.col("c")),
        F.struct(F.col("until").alias("known"), F.lit(-1).alias("n"), (-F.col("c")).alias("c")),
    )
    changes = standing.select("month", F.inline(steps)).where("known is not null")
    changes = changes.groupBy("month", "known").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    so_far = Window.partitionBy("month").orderBy("known")
    end = incidents.select(F.max(arrived)).scalar() + 1
    totals = changes.select(
        "month",
        F.sequence("known", F.coalesce(F.lead("known").over(so_far), end) - 1).alias("known"),
        F.sum("n").over(so_far).alias("incidents"),
        F.sum("c").over(so_far).alias("casualties"),
    )
    return totals.withColumn("known", F.explode("known")).select(
        _month_text(F.col("month")).alias("incident_month"), _month_text(F.col("known")).alias("known_at"), "incidents", "casualties"
    )


# ---------------------------------------------------------------------------------------------
# Data quality and table maintenance
# ---------------------------------------------------------------------------------------------


def report_check_failure() -> Column:
    """The first failing check of a report, NULL when it passes them all."""
    return (
        F.when(F.col("incident_date").isNull(), "null_date")
        .when(strict_date("incident_date").isNull(), "bad_date")
        .when(F.col("state").isNull() | (F.trim("state") == ""), "null_state")
        .when(F.col(KILLED).isNull() | F.col(INJURED).isNull(), "null_counts")
        .when((F.col(KILLED) < 0) | (F.col(INJURED) < 0), "negative_counts")
    )


def quarantine_incident_reports(incidents: DataFrame) -> DataFrame:
    """(incident_id, reported_at, copies, reason) for reports unfit for date or state
    analysis, one row per distinct report with the number of identical copies delivered."""
    rows = incidents.withColumn("reason", report_check_failure()).where(F.col("reason").isNotNull())
    return rows.groupBy("incident_id", "reported_at", "reason").agg(F.count(F.lit(1)).alias("copies")).select(
        "incident_id", "reported_at", "copies", "reason"
    )


def clean_incidents_table(incidents: DataFrame) -> DataFrame:
    """The cleaned incident table: one row per incident from its latest report, with a typed
    DATE (NULL unless a real yyyy-MM-dd date) and the folded state_key."""
    latest = latest_reports(incidents, ["incident_date", "state", "city_or_county", KILLED, INJURED])
    return latest.select(
        "incident_id",
        strict_date("incident_date").alias("incident_date"),
        state_key("state").alias("state_key"),
        "city_or_county",
        KILLED,
        INJURED,
        _casualties().alias("casualties"),
        "reported_at",
    )


def feed_line_reconciliation(receipts: DataFrame, incidents: DataFrame) -> DataFrame:
    """(missing_in, file_name, line_no, incident_id, incident_date, reported_at): feed lines
    received without a report in the incident table (missing_in 'incidents'), and reports
    without a feed line ('feed', once however often loaded), to audit the loading path.

    A line and a report match when id, date text and arrival time are equal; a line whose id was
    unreadable matches nothing.
    """
    keys = ["incident_id", "incident_date", "reported_at"]
    line, report = receipts.alias("line"), incidents.select(*keys).alias("report")
    same = (
        (F.col("line.incident_id") == F.col("report.incident_id"))
        & F.col("line.incident_date").eqNullSafe(F.col("report.incident_date"))
        & (F.col("line.reported_at") == F.col("report.reported_at"))
    )
    unloaded = line.join(report, same, "left_anti").select(F.lit("incidents").alias("missing_in"), "file_name", "line_no", *keys)
    unfed = report.join(line, same, "left_anti").groupBy("incident_id", "reported_at").agg(F.min("incident_date").alias("incident_date"))
    return unloaded.unionByName(unfed.withColumn("missing_in", F.lit("feed")), allowMissingColumns=True)


INCIDENT_COLUMNS = [
    "incident_id", "incident_date", "state", "city_or_county", "address", "n_killed",
    "n_injured", "latitude", "longitude", "characteristics", "notes", "reported_at",
]


def dedupe_incident_reports(incidents: DataFrame) -> DataFrame:
    """One row per distinct (incident_id, reported_at); corrections stay separate rows."""
    return distinct_reports(incidents, ["incident_id", "reported_at"]).select(*INCIDENT_COLUMNS)


def latest_incident_reports(incidents: DataFrame) -> DataFrame:
    """Every column of each incident's latest report, one row per incident_id."""
    return latest_per_key(incidents.select(*INCIDENT_COLUMNS), "incident_id", "reported_at").select(
        *INCIDENT_COLUMNS
    )
