"""Joins against a small side, broadcast only behind a checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven
    to hold at most ``max_rows`` rows.

    The check counts the small side (a cheap job on a small table).  Past the
    bound the join falls back to a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
