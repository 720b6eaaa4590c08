"""File and catalog readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``, under ``schema`` if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_staging(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staged Parquet files under a declared schema.

    Columns are matched by name: extra file columns are dropped, missing ones
    read as NULL, and the declared order is kept. A stored type that differs
    from the declared one (say INT64 for an INT column) fails the read.
    """
    return spark.read.schema(schema).parquet(path)


def query_json_dir(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """``SELECT *`` over a folder of JSON documents, with no table declared.

    Each call lists the folder again, so files added since the previous call
    are included. Without a schema the reader infers one (columns come back
    sorted by name, hence the optional ``columns`` order); columns that no document has are NULL,
    and a folder without documents gives no rows.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.createDataFrame([], T.StructType([]))
    if not columns:
        return df
    found = set(df.columns)
    return df.select(*(F.col(c) if c in found else F.lit(None).cast("string").alias(c) for c in columns))


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, pruned to ``columns`` so only those reach the scan."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
