"""Accident jobs over ``<tables_dir>/accidents.parquet``."""

from __future__ import annotations

from tallyspark.jobs._base import table_job
from tallyspark.plans import accidents as plan
from tallyspark.plans import accident_clusters, injury_risk

night_color_counts = table_job("accidents", plan.night_color_counts)
night_color_share = table_job("accidents", plan.night_color_share)
night_color_share_collapsed = table_job("accidents", plan.night_color_share_collapsed)
color_counts_in_hours = table_job("accidents", plan.color_counts_in_hours, start=7, end=10)
accidents_by_hour = table_job("accidents", plan.accidents_by_hour)
color_share_by_hour = table_job("accidents", plan.color_share_by_hour)
night_day_color_counts = table_job("accidents", plan.night_day_color_counts)
normalized_night_color_share = table_job("accidents", plan.normalized_night_color_share)
color_share_by_district = table_job("accidents", plan.color_share_by_district)
top_colors_per_district = table_job("accidents", plan.top_colors_per_district, k=3)
unknown_color_rate_by_hour = table_job("accidents", plan.unknown_color_rate_by_hour)
night_color_share_by_year = table_job("accidents", plan.night_color_share_by_year)
dedupe_accidents = table_job("accidents", plan.dedupe_accidents)
night_injuries_by_road_type = table_job("accidents", plan.night_injuries_by_road_type)
night_color_share_trend = table_job("accidents", plan.night_color_share_trend)
weekly_night_accidents_by_district = table_job("accidents", plan.weekly_night_accidents_by_district)
injury_risk_factors = table_job("accidents", injury_risk.injury_risk_factors)
unusual_accident_clusters = table_job("accidents", accident_clusters.unusual_accident_clusters)
