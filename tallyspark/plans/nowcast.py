"""What recent months' casualties will grow to once late reports and corrections are in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.plans.incidents import monthly_casualties_as_known


def recent_casualties_nowcast(incidents: DataFrame, at: str = "2018-03") -> DataFrame:
    """(incident_month, known, estimate, settled) per incident month up to ``at`` ('yyyy-MM').

    known is the month's casualties as reported by the end of ``at``. How much a month's total
    grows from its k-th to its next month of reporting is learnt from all months old enough; the
    estimate applies the growth that a month still has before it. settled is what the month has
    come to after all reports of the table, to judge the estimate by. Everything after the first
    aggregation has a row for each pair of months at most.
    """

    def number(month: str) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    known = monthly_casualties_as_known(incidents).withColumn("age", number("known_at") - number("incident_month")).checkpoint()
    by_then = known.where((F.col("known_at") <= at) & (F.col("age") >= 0))
    older = F.when(F.col("known_at") < at, F.col("casualties")).otherwise(0)  # the month after is known too
    nothing = F.lit(0).cast("long")
    steps = F.array(
        F.struct("age", older.alias("before"), nothing.alias("after")),
        F.struct((F.col("age") - 1).alias("age"), nothing.alias("before"), F.col("casualties").alias("after")),
    )
    sums = by_then.select(F.inline(steps)).where("age >= 0")
    sums = sums.groupBy("age").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
    growth = sums.select("age", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("ahead"))
    now = by_then.where((F.col("known_at") == at) & (F.col("incidents") > 0))
    settled = known.groupBy("incident_month").agg(F.max_by("casualties", "known_at").alias("settled"))
    return now.join(ahead, "age", "left").join(settled, "incident_month").select(
        "incident_month", F.col("casualties").alias("known"), (F.col("casualties") * F.coalesce("ahead", F.lit(1.0))).alias("estimate"), "settled"
    )
