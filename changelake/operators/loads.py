"""Loading new users into the users table: refuse bad input, key, check, append, count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.keys import assign_ids, has_violations, highest_id, key_violations
from changelake.schemas import LAKE_COLUMNS
from changelake.sinks.tables import append_table, rows_written


@dataclass
class LoadResult:
    """What a load did: the rows it appended, the input it refused, and the count."""

    loaded: DataFrame
    refused: DataFrame
    rows_written: int


class KeyViolationError(ValueError):
    """A load was refused because its rows would break the primary key."""

    def __init__(self, violations: DataFrame):
        self.violations = violations
        super().__init__("rows would break the users primary key; nothing was appended")


def load_users(spark: SparkSession, rows: DataFrame, refused: DataFrame, table: str,
               order_by: list[str], work_dir: str, key: str = "id") -> LoadResult:
    """Give ``rows`` new ids above the table's highest, check keys, append, and count.

    The rows are written to ``work_dir`` before ids are given, which reads them
    several times, and again with their ids (so the check, the append and the
    returned rows all see the same ones), checked against the table (no NULL,
    repeated or existing key), then appended by name while an observation counts
    them. Any violation refuses the whole load.

    What the load did stays beside the table: ``<table>_refused`` lists the refused
    input with the reason, ``<table>_loads`` the number of rows of each load.
    """
    refused.write.mode("append").saveAsTable(f"{table}_refused")
    rows.write.mode("errorifexists").parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    keyed = assign_ids(rows, order_by, highest_id(spark.table(table), key), key)
    keyed.write.mode("errorifexists").parquet(f"{work_dir}/keyed")
    keyed = spark.read.parquet(f"{work_dir}/keyed")
    violations = key_violations(keyed, spark.table(table), key)
    if has_violations(violations):
        raise KeyViolationError(violations)
    columns = [c for c in LAKE_COLUMNS if c in keyed.columns]
    n = rows_written(keyed.select(*columns), lambda df: append_table(df, table))
    (spark.createDataFrame([(work_dir, n)], "work_dir STRING, rows_written BIGINT").coalesce(1)
     .write.mode("append").saveAsTable(f"{table}_loads"))
    return LoadResult(loaded=keyed, refused=refused, rows_written=n)
