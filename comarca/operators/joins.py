"""Join helpers with checked broadcast sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check is a bounded count (``limit(max_rows + 1)``), so it reads at most
    ``max_rows + 1`` rows. Beyond the bound no hint is given and Spark plans a
    shuffle join, with AQE free to re-plan from runtime statistics.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
