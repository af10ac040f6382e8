"""Incidents entered twice, with changed fields, are found among thousands of others."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.plans.double_entries import double_entries
from tallyspark.sources.tables import read_table


def test_second_entries_are_found(spark, sf001):
    incidents = read_table(spark, sf001, "incidents").where("state is not null and city_or_county is not null and address is not null")
    new_id = F.col("incident_id") + 10_000_000
    # Second entries are made up for the test: a letter missing, a place moved by 500 m, a day later.
    again = incidents.where("incident_id % 40 = 3").withColumn("incident_id", new_id)
    misspelt = again.where("incident_id % 80 = 3").withColumn("city_or_county", F.regexp_replace("city_or_county", "^(...).", "$1")).withColumn("n_injured", F.col("n_injured") + 2)
    later = again.where("incident_id % 80 = 43").withColumn("latitude", F.col("latitude") + 0.0045).withColumn(
        "incident_date", F.coalesce(F.date_add(F.try_to_date("incident_date", "yyyy-MM-dd"), 1).cast("string"), "incident_date")
    )
    found = double_entries(incidents.union(misspelt).union(later).union(incidents)).collect()
    planted = misspelt.union(later).where(F.col("incident_date").rlike("^....-..-..$")).select("incident_id").distinct().count()
    right = [r for r in found if r.incident_id - 10_000_000 == r.same_as]
    assert len(right) > 0.9 * planted > 50
    assert len(right) > 0.98 * len(found)


def test_nothing_is_found_where_nothing_is_double(spark, sf001):
    incidents = read_table(spark, sf001, "incidents")
    assert double_entries(incidents).count() == 0
    assert double_entries(incidents.limit(1)).count() == double_entries(incidents.limit(0)).count() == 0
