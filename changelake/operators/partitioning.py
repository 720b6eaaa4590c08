"""Parallelism helpers for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table joined by broadcast after a row-count check.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is left to
    an ordinary shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer tasks.

    JSON parsing costs far more CPU than moving the text, so a few large input
    splits (a file with a single row group, say) would leave most cores idle.
    On a large input with many splits this returns ``df`` unchanged: no shuffle
    is added where the scan is already parallel.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
