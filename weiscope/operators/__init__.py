"""Reusable DataFrame operators built from Spark built-ins."""

from weiscope.operators.joins import fits_broadcast, sized_broadcast
from weiscope.operators.topk import top_k, top_k_per_group
from weiscope.operators.windows import Fork, DEFAULT_FORKS, fork_label, in_any_window
from weiscope.operators.quantiles import nearest_rank_quantiles

__all__ = [
    "DEFAULT_FORKS",
    "fits_broadcast",
    "Fork",
    "fork_label",
    "in_any_window",
    "nearest_rank_quantiles",
    "sized_broadcast",
    "top_k",
    "top_k_per_group",
]
