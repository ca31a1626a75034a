"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without further thought. Dimension rows here are
# short (codes, names, a few flags), so this stays far below executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Meant for input dimension tables and for tables already materialised
    (checkpointed or written), where counting is cheap. Larger inputs are left
    to the planner, which then shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
