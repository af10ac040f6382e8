"""DataFrame -> DataFrame building blocks."""

from tallyspark.operators.aggregate import count_by, count_with_total, global_sum, sum_by
from tallyspark.operators.filters import at_least, drop_total_row, drop_unknown
from tallyspark.operators.latest import distinct_reports, latest_per_key
from tallyspark.operators.rank import collapse_ties, rank_desc, ranked_collapsed, top_k_with_ties
from tallyspark.operators.share import share_of_total, share_within

__all__ = [
    "at_least",
    "drop_total_row",
    "drop_unknown",
    "collapse_ties",
    "count_by",
    "count_with_total",
    "distinct_reports",
    "global_sum",
    "latest_per_key",
    "rank_desc",
    "ranked_collapsed",
    "share_of_total",
    "share_within",
    "sum_by",
    "top_k_with_ties",
]
