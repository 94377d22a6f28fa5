"""Top-k with ties, distributed.

``rank = 1 + number of rows with a strictly larger value``.  Only the k
largest *distinct* values can have rank <= k, so the ranking runs on at most
k distinct values per group; the rows are then matched back by value.  No
step gathers all rows of a group, or of the table, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value_col: str, k: int, group_cols: tuple[str, ...] = (),
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with strictly larger value) is at most k."""
    values = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
        top = values.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= k)
    else:
        # TakeOrderedAndProject: a per-task top-k, then a merge of k rows each.
        top = values.orderBy(F.col(value_col).desc()).limit(k)
        w = Window.orderBy(F.col(value_col).desc())
    above = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = top.select(*group_cols, value_col, (above + 1).cast("int").alias(rank_col))
    ranks = ranks.where(F.col(rank_col) <= k)
    if not group_cols:
        # At most k rows: a proven bound for broadcasting.
        ranks = F.broadcast(ranks)
    return df.join(ranks, [*group_cols, value_col], "inner")
