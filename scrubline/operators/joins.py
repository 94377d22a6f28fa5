"""Join helpers with checked sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup table may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcasting when it has at most ``max_rows``
    rows.

    The check counts at most ``max_rows + 1`` rows (a small job over a
    lookup table such as a resolved lexicon).  Beyond the bound the table is
    returned unmarked and Spark plans a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
