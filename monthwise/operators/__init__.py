"""Reusable DataFrame operators."""

from monthwise.operators.latest import latest_per_key
from monthwise.operators.position import contiguous_fold, global_positions
from monthwise.operators.ranking import rank_within, top_k

__all__ = [
    "contiguous_fold", "global_positions", "latest_per_key",
    "rank_within", "top_k",
]
