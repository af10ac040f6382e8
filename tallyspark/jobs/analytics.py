"""Approximate statistics and models over ``<tables_dir>/incidents.parquet``."""

from __future__ import annotations

from tallyspark.jobs._base import table_job
from tallyspark.plans import analytics as plan

casualty_quantiles_by_state = table_job("incidents", plan.casualty_quantiles_by_state)
distinct_cities_per_state_approx = table_job("incidents", plan.distinct_cities_per_state_approx)
incident_hotspot_clusters = table_job("incidents", plan.incident_hotspot_clusters, k=8)
state_casualty_forecast = table_job("incidents", plan.state_casualty_forecast, horizon=3)
