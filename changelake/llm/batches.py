"""Bounded memory for operators that hand whole texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts or pages that a Python worker and its executor hold at a time; Spark's default is 10,000.
ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send at most ROWS rows at a time to Python, unless the session sets a number itself."""
    if spark.conf.get(_SETTING, None) in (None, "10000"):
        spark.conf.set(_SETTING, str(ROWS))
