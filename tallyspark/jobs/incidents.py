"""Incident jobs over ``<tables_dir>/incidents.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs._base import table_job
from tallyspark.plans import incidents as plan
from tallyspark.plans import level_breaks, near_repeats, note_words, nowcast, place_sketches, tag_rules
from tallyspark.session import new_run_dir
from tallyspark.sources.sinks import read_current_version, write_table, write_version
from tallyspark.sources.tables import read_table

casualties_by_year = table_job("incidents", plan.casualties_by_year)
casualties_by_month = table_job("incidents", plan.casualties_by_month)
casualties_by_state = table_job("incidents", plan.casualties_by_state)
casualties_by_year_month = table_job("incidents", plan.casualties_by_year_month)
casualties_by_state_year = table_job("incidents", plan.casualties_by_state_year)
casualties_month_ranked = table_job("incidents", plan.casualties_month_ranked)
casualties_state_ranked = table_job("incidents", plan.casualties_state_ranked)
casualties_state_ranked_collapsed = table_job("incidents", plan.casualties_state_ranked_collapsed)
state_casualty_share = table_job("incidents", plan.state_casualty_share)
normalized_state_totals = table_job("incidents", plan.normalized_state_totals)
city_casualties_ranked = table_job("incidents", plan.city_casualties_ranked)
top_states_per_year = table_job("incidents", plan.top_states_per_year, k=3)
casualties_by_weekday = table_job("incidents", plan.casualties_by_weekday)
cumulative_casualties_by_month = table_job("incidents", plan.cumulative_casualties_by_month)
rolling_30day_state_casualties = table_job("incidents", plan.rolling_30day_state_casualties, days=30)
monthly_change_by_state = table_job("incidents", plan.monthly_change_by_state)
year_over_year_state_growth = table_job("incidents", plan.year_over_year_state_growth)
report_delay_by_year = table_job("incidents", plan.report_delay_by_year)
state_report_lateness = table_job("incidents", plan.state_report_lateness)
casualties_by_state_latest = table_job("incidents", plan.casualties_by_state_latest)
zero_casualty_incidents_by_state = table_job("incidents", plan.zero_casualty_incidents_by_state)
deadliest_incidents_per_state = table_job("incidents", plan.deadliest_incidents_per_state, k=5)
casualty_size_histogram = table_job("incidents", plan.casualty_size_histogram)
characteristic_tag_counts = table_job("incidents", plan.characteristic_tag_counts)
mass_incidents_by_year = table_job("incidents", plan.mass_incidents_by_year, threshold=4)
incident_revisions = table_job("incidents", plan.incident_revisions)
incident_report_corrections_by_state = table_job("incidents", plan.incident_report_corrections_by_state)
monthly_casualties_as_known = table_job("incidents", plan.monthly_casualties_as_known)
near_repeat_incidents = table_job("incidents", near_repeats.near_repeat_incidents, km=5.0, days=14)
recent_casualties_nowcast = table_job("incidents", nowcast.recent_casualties_nowcast, at="2018-03")
state_casualty_level_breaks = table_job("incidents", level_breaks.state_casualty_level_breaks, least=6)
fatal_incident_words = table_job("incidents", note_words.fatal_incident_words)
characteristic_rules = table_job("incidents", tag_rules.characteristic_rules)
dedupe_incident_reports = table_job("incidents", plan.dedupe_incident_reports)


def feed_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that never reached the incident table, and reports without a feed line."""
    return plan.feed_line_reconciliation(read_table(spark, tables_dir, "feed_receipts"), read_table(spark, tables_dir, "incidents"))


def quarantine_incident_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the reports that fail validation, with their reason, to a quarantine table
    (by default a fresh folder under the shared folder) and returns that table."""
    output = output or new_run_dir(spark, "quarantine_incident_reports")
    write_table(plan.quarantine_incident_reports(read_table(spark, tables_dir, "incidents")), output)
    return spark.read.parquet(output)


def clean_incidents_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Builds the cleaned incident table as a new version of the table at ``output``, which
    replaces the previous contents for every reader, and returns the current version. Rows
    are sorted by incident_id within each file (the rows are already partitioned by it), so
    Parquet statistics let lookups by id skip most row groups."""
    output = output or new_run_dir(spark, "clean_incidents_table")
    cleaned = plan.clean_incidents_table(read_table(spark, tables_dir, "incidents"))
    write_version(cleaned.sortWithinPartitions("incident_id"), output)
    return read_current_version(spark, output)


def reporting_places_by_span(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stores a summary of each day's reporting places (by default in a fresh folder under the
    shared folder) and estimates from these how many places reported in each span."""
    output = output or new_run_dir(spark, "reporting_places_by_span")
    place_sketches.add_reports(read_table(spark, tables_dir, "incidents"), output)
    return place_sketches.places_by_span(spark.read.parquet(output))
