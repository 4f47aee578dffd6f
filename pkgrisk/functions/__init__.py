"""Column expressions and distributed ranking helpers."""

from .columns import (
    clean_name,
    clean_state,
    date_lit,
    round_half_up,
    utc_date,
    version_greater,
    version_key,
)
from .ranking import cumulative_counts, positions
from .scores import mean_score, metric_score, metric_scores, usable_value, weighted_score

__all__ = [
    "clean_name",
    "clean_state",
    "cumulative_counts",
    "date_lit",
    "mean_score",
    "metric_score",
    "metric_scores",
    "positions",
    "round_half_up",
    "usable_value",
    "utc_date",
    "version_greater",
    "version_key",
    "weighted_score",
]
