"""Catalog tables: definition, appends by name, views and one-step replacement.

Tables are Parquet with an explicit location, so nothing depends on Hive
support or the warehouse directory. Appends match columns by name, keep
duplicates and never rewrite earlier files.

An append can have a name (``append_once``). Its rows lie in a folder of their own that is
called after it and appears in one step, so the table's folders are the ledger of what was
loaded: a load that is sent again, or repeated after a failure, adds nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake import files
from changelake.schemas import lake_ddl
from changelake.sinks.files import conform


# Table property with the table's earlier locations, one on each line.
_EARLIER = "changelake.earlier_locations"
_LOAD_PREFIX = "load-"
_LOAD = "_load"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` if it is absent; returns the name for qualified use."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")
    return name


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                 provider: str = "parquet", partitioned_by: Sequence[str] = ()) -> str:
    """Create the typed table ``name`` if it is absent (does nothing if it exists).

    Parquet tables without partitions include the folders of named loads.
    """
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    nested = " OPTIONS (recursiveFileLookup 'true')" if provider == "parquet" and not partitioned_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({lake_ddl(schema)}) "
              f"USING {provider}{nested}{parts}{where}")
    return name


def external_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> str:
    """Declare a table over Parquet files that already exist; dropping it keeps them."""
    spark.sql(f"CREATE TABLE {_quote(name)} ({lake_ddl(schema)}) USING parquet LOCATION '{location}'")
    return name


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Each column's qualified name, type and comment."""
    cols = spark.catalog.listColumns(name)
    rows = [(f"{name}.{c.name}", c.dataType, c.description) for c in cols]
    return spark.createDataFrame(rows, "column STRING, data_type STRING, comment STRING")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    """Column names of a catalog table in storage order (partition columns last)."""
    return spark.table(name).columns


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name and keeping duplicates.

    Columns the table lacks are dropped; columns the frame lacks become NULL.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    have = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.select(*cols).write.insertInto(name)


def _description(spark: SparkSession, name: str, entry: str) -> str:
    """One entry of what the catalog knows of a table."""
    return (spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == entry)
            .select("data_type").first()[0])


def _earlier_locations(spark: SparkSession, name: str) -> list[str]:
    """Where the table lay before its contents were replaced."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").where(F.col("key") == _EARLIER).select("value").first()
    return found[0].split("\n") if found else []


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds a table's files."""
    return _description(spark, name, "Location")


def _load_folder(load: str) -> str:
    return f"{_LOAD_PREFIX}{hashlib.sha256(load.encode()).hexdigest()}"


def append_once(df: DataFrame, name: str, load: str) -> bool:
    """Append rows as the load called ``load``; returns False if the table has it already.

    Columns are matched as in ``append_table``. The load's files are written aside, where no
    reader looks, and appear together. Loads are remembered when ``replace_table`` gives the
    table new contents. The table must come from ``ensure_table``, without partitions.
    """
    spark, location = df.sparkSession, table_location(df.sparkSession, name)
    folder = _load_folder(load)
    if any(files.exists(spark, f"{place}/{folder}") for place in (location, *_earlier_locations(spark, name))):
        return False
    aside = f"{location}/_{uuid.uuid4().hex}"
    conform(df, spark.table(name).schema).write.parquet(aside)
    added = files.move(spark, aside, f"{location}/{folder}")
    spark.catalog.refreshTable(name)
    return added


def append_loads(df: DataFrame, name: str, load: Column, loads: Sequence[str]) -> None:
    """Append the rows of several loads, as ``append_once`` does with each, but in one write.

    ``load`` says which of ``loads`` a row belongs to. Each load appears in one step. Those that the
    table has already are left out; one without rows is remembered as well.
    """
    spark, location = df.sparkSession, table_location(df.sparkSession, name)
    held = {folder for place in (location, *_earlier_locations(spark, name)) for folder in files.names(spark, place)}
    new = [folder for folder in map(_load_folder, loads) if folder not in held]
    if not new:
        return
    aside = f"{location}/_{uuid.uuid4().hex}"
    schema = T.StructType([*spark.table(name).schema.fields, T.StructField(_LOAD, T.StringType())])
    rows = df.withColumn(_LOAD, F.concat(F.lit(_LOAD_PREFIX), F.sha2(load, 256))).where(F.col(_LOAD).isin(new))
    conform(rows, schema).hint("rebalance", _LOAD).write.partitionBy(_LOAD).parquet(aside)
    for folder in new:
        written = f"{aside}/{_LOAD}={folder}"
        files.make_folder(spark, written)
        files.move(spark, written, f"{location}/{folder}")
    spark.catalog.refreshTable(name)


def read_load(spark: SparkSession, name: str, load: str) -> DataFrame:
    """The rows of one load, as long as the table's contents have not been replaced."""
    return spark.read.schema(spark.table(name).schema).parquet(f"{table_location(spark, name)}/{_load_folder(load)}")


def insert_columns(df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """``INSERT INTO name (columns) SELECT ...``: the table's other columns become NULL."""
    spark = df.sparkSession
    view = f"_insert_{uuid.uuid4().hex[:8]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {_quote(name)} ({', '.join(f'`{c}`' for c in columns)}) "
                  f"SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def create_view(spark: SparkSession, view: str, table: str) -> str:
    """A permanent view selecting every column of ``table``; later appends show through."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS SELECT * FROM {_quote(table)}")
    return view


def replace_table(df: DataFrame, name: str, location: str) -> None:
    """Replace a table's contents in one catalog step.

    The new rows are written to a fresh ``location`` first (never over the files
    being read), then the table is pointed there; readers see the old version
    or the new one, never a mix.
    """
    spark = df.sparkSession
    cols = spark.table(name).columns
    df.select(*cols).write.mode("errorifexists").parquet(location)
    places = "\n".join([*_earlier_locations(spark, name), _description(spark, name, "Location")])
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{_EARLIER}' = '{places}')")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_quote(name)}")


def rows_written(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, counted during the write."""
    obs = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])
