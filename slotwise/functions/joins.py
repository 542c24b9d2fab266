"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side we broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it really holds at most ``max_rows`` rows.

    Meant for small reference tables (subscriptions, chat recipients,
    blocked days).  The check reads at most ``max_rows + 1`` rows.  A larger
    side is returned unchanged, so the join falls back to a shuffle join
    that adaptive execution can still convert at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
