"""Jobs over saved result lines in ``<tables_dir>/total_lines.parquet``."""

from __future__ import annotations

from tallyspark.jobs._base import table_job, writing_job
from tallyspark.plans import saved_totals as plan

rank_saved_totals = writing_job("rank_saved_totals", "total_lines", plan.rank_saved_totals_job, policy="drop")
share_from_saved_counts = writing_job("share_from_saved_counts", "total_lines", plan.share_from_saved_counts_job, policy="drop")
combine_saved_totals = table_job("total_lines", plan.combine_saved_totals, policy="drop")
