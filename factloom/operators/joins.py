"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; beyond it the
# join falls back to a shuffle join that AQE may still convert at runtime.
DEFAULT_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no further than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count reads only the (small) side itself; the check is what bounds the
    memory every executor spends on the broadcast copy.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
