"""Which incident characteristics go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.incidents import latest_reports


def characteristic_rules(incidents: DataFrame, least: int = 10, one_in: int = 1000) -> DataFrame:
    """(if_tags, then_tag, incidents, confidence, lift): rules from one or more tags to a further
    one, for every set of two or more tags that ``least`` incidents and one in ``one_in`` of all
    tagged incidents carry.

    Each incident counts once, as in its latest report. Frequent sets come from FP-growth, which
    groups the incidents by their frequent tags and never forms the rare sets. The sets are found
    when the function is called."""
    from pyspark.ml.fpm import FPGrowth

    tags = F.array_distinct(F.filter("characteristics", lambda t: t.isNotNull()))
    carried = latest_reports(incidents, ["characteristics"]).select(tags.alias("items")).where(F.size("items") > 0).checkpoint()
    n = carried.count()
    enough = max(least, -(-n // one_in))
    support = min(1.0, (enough - 0.5) / max(n, 1))  # between two counts, so that rounding can't matter
    found = FPGrowth(minSupport=support, minConfidence=1.0).fit(carried).freqItemsets if n >= enough else carried.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    sets = found.select(F.sort_array("items").alias("items"), "freq").checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("then_tag"))
    rules = rules.select(F.array_remove("items", F.col("then_tag")).alias("if_tags"), "then_tag", F.col("freq").alias("incidents"))
    conditions = sets.select(F.col("items").alias("if_tags"), F.col("freq").alias("if_n"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_tag"), F.col("freq").alias("then_n"))
    confidence = F.col("incidents") / F.col("if_n")
    joined = rules.join(conditions, "if_tags").join(single, "then_tag")
    return joined.select("if_tags", "then_tag", "incidents", confidence.alias("confidence"), (confidence / (F.col("then_n") / n)).alias("lift"))
