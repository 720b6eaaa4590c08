"""Generated keys and primary-key checks for loads into the users table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.ordered import range_pieces

DEFAULT_BUCKET_ROWS = 1_000_000


def highest_id(existing: DataFrame, key: str = "id") -> int:
    """Highest key in use (0 for an empty table)."""
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_by: Sequence[str], start_after: int = 0, key: str = "id",
               bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Give every row ``start_after + rank``, ranking by the unique ``order_by`` columns.

    Ids are consecutive with no gaps and do not depend on partitioning or row
    order. No single-partition sort: rows are cut into value ranges of the
    first (numeric) order column at its approximate quantiles, a table with one
    row per range (bounded by ``rows / bucket_rows``) turns range sizes into
    starting offsets, and a ``row_number`` inside each range finishes the job.
    Rows with equal first-column values always share a range, so the ranking
    is exact.
    """
    bucketed = range_pieces(df, order_by[0], bucket_rows, "_bucket")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(key, (F.lit(int(start_after)) + F.col("_offset") + rank).cast("long"))
            .drop("_bucket", "_offset"))


def key_violations(staged: DataFrame, existing: DataFrame | None = None, key: str = "id") -> DataFrame:
    """Rows that would break the primary key: ``key``, ``reason``, ``n_rows``.

    ``null``: staged rows without a key (one row, key NULL); ``repeated``: keys
    held by more than one staged row; ``exists``: staged keys already in
    ``existing``. Counting per key is a combined aggregation, so a key staged
    millions of times costs one row per task before the shuffle.
    """
    nulls = (staged.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_rows") > 0)
             .select(F.lit(None).cast("long").alias(key), F.lit("null").alias("reason"), "n_rows"))
    counts = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    out = nulls.unionByName(
        counts.where(F.col("n_rows") > 1).select(key, F.lit("repeated").alias("reason"), "n_rows"))
    if existing is not None:
        present = counts.join(existing.select(key), key, "left_semi")
        out = out.unionByName(present.select(key, F.lit("exists").alias("reason"), "n_rows"))
    return out


def has_violations(violations: DataFrame) -> bool:
    """True when a key check found anything (reads at most one row)."""
    return not violations.isEmpty()


def key_condition(key: str = "id") -> Column:
    """Rows whose key is present (the NOT NULL part of the key rule)."""
    return F.col(key).isNotNull()
