"""Relational tables over JDBC, read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC; with ``column``, in ``num_partitions`` parallel id ranges.

    The range bounds come from a ``min``/``max`` query that the database answers
    itself, so every row is read exactly once however the ranges fall: Spark's
    first and last ranges are open-ended and NULL keys go to the first one.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_sql = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_sql, properties=props).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=props)
