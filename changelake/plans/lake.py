"""Lake-table jobs: staging appends, compaction, views, partitioning and folder queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.partitioning import spread_if_narrow
from changelake.plans.data import nat_codes_path, staged_users_path, user_snapshot
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from changelake.sinks.files import write_json_documents, write_staging
from changelake.sinks.tables import (
    append_table,
    create_view,
    describe_table,
    ensure_database,
    ensure_table,
    external_table,
    replace_table,
)
from changelake.sources.files import query_json_dir, read_staging, scan_table
from changelake.workspace import new_run_dir, unique_name

NAT_TABLE_SCHEMA = T.StructType([T.StructField("nat", T.StringType()),
                                 T.StructField("country", T.StringType())])


def ingest_staging(spark: SparkSession, staging: str, table: str, location: str,
                   schema: T.StructType = LAKE_SCHEMA) -> None:
    """Create the lake table if absent, read the staging folder under ``schema`` and append it.

    Rows are appended as they are (NULL and repeated ids, identical copies);
    staging files are neither tracked nor removed, so a second run appends
    them again.
    """
    ensure_table(spark, table, schema, location)
    append_table(read_staging(spark, staging, schema), table)


def _lake(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    db = ensure_database(spark, unique_name("lake"), f"{root}/db")
    return root, f"{db}.users"


def ingest_staging_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staging append into a new lake users table."""
    root, table = _lake(spark, "ingest")
    ingest_staging(spark, staged_users_path(data_dir), table, f"{root}/users")
    return spark.table(table)


def append_staging_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two staging appends of the same folder: every staged row lands twice."""
    root, table = _lake(spark, "rerun")
    for _ in range(2):
        ingest_staging(spark, staged_users_path(data_dir), table, f"{root}/users")
    return spark.table(table)


def compact_table(spark: SparkSession, table: str, location: str) -> None:
    """Rewrite ``table`` with one row per distinct row (all columns, NULL equal to NULL).

    The distinct rows go to a fresh ``location`` and the table switches to it
    in one step. Identical copies collapse in the map-side aggregation.
    """
    replace_table(spark.table(table).distinct(), table, location)


def compact_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staging folder twice, then compact the lake table."""
    root, table = _lake(spark, "compact")
    for _ in range(2):
        ingest_staging(spark, staged_users_path(data_dir), table, f"{root}/users")
    compact_table(spark, table, f"{root}/users_compacted")
    return spark.table(table)


def users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A permanent view over the lake users table, read after one staging append."""
    root, table = _lake(spark, "view")
    ingest_staging(spark, staged_users_path(data_dir), table, f"{root}/users")
    view = create_view(spark, f"{table.split('.')[0]}.users_v", table)
    return spark.table(view)


def write_staging_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot as staging Parquet under the lake schema and read it back."""
    path = f"{new_run_dir(spark, 'staging')}/users"
    write_staging(user_snapshot(spark, data_dir), path, LAKE_SCHEMA)
    return read_staging(spark, path, LAKE_SCHEMA)


def external_nat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table declared over the existing nationality-code Parquet files (drop keeps them)."""
    name = unique_name("nat_codes")
    external_table(spark, name, NAT_TABLE_SCHEMA, nat_codes_path(data_dir))
    return spark.table(name)


def partitioned_table(spark: SparkSession, name: str, schema: T.StructType, by: list[str],
                      location: str) -> str:
    """A table partitioned by ``by`` (partition columns are stored last)."""
    return ensure_table(spark, name, schema, location, partitioned_by=by)


def read_in_order(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Read a table with its columns in ``columns`` order (undoing partition-column moves)."""
    return spark.table(name).select(*columns)


def partition_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot partitioned by country and read it back in source column order.

    Rows are brought together by country first, so that a country has a file or,
    if it is large, as many as its size asks for, whatever the number of tasks.
    An empty country reads back as NULL.
    """
    root, table = _lake(spark, "partitioned")
    partitioned_table(spark, table, LAKE_SCHEMA, ["country"], f"{root}/users")
    append_table(user_snapshot(spark, data_dir).hint("rebalance", "country"), table)
    return read_in_order(spark, table, LAKE_COLUMNS)


def publish_table(spark: SparkSession, df: DataFrame, label: str) -> str:
    """Store ``df`` as a new catalog users table and return its name."""
    root, table = _lake(spark, label)
    ensure_table(spark, table, LAKE_SCHEMA, f"{root}/users")
    append_table(df, table)
    return table


def scan_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard columns of a catalog users table (only they are read from storage)."""
    table = publish_table(spark, user_snapshot(spark, data_dir), "scan")
    return scan_table(spark, table, ["id", "country", "gender", "nat"])


def query_json_dir_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot as JSON documents, a file for each task, then query the folder with no table."""
    path = f"{new_run_dir(spark, 'json_dir')}/users"
    write_json_documents(spread_if_narrow(user_snapshot(spark, data_dir)), path)
    return query_json_dir(spark, path, columns=LAKE_COLUMNS)


def describe_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the lake users table after one staging append: name (as in users.id), type, comment."""
    root, table = _lake(spark, "describe")
    ingest_staging(spark, staged_users_path(data_dir), table, f"{root}/users")
    return describe_table(spark, table).select(
        F.concat(F.lit("users."), F.substring_index("column", ".", -1)).alias("name"),
        F.col("data_type").alias("type"), "comment")


_LAKE = ", ".join(f'"{c}"' for c in LAKE_COLUMNS)
INGEST_STAGING_SQL = f"SELECT {_LAKE} FROM staged_users"
APPEND_STAGING_RERUN_SQL = f"{INGEST_STAGING_SQL} UNION ALL {INGEST_STAGING_SQL}"
COMPACT_LAKE_TABLE_SQL = f"SELECT DISTINCT {_LAKE} FROM staged_users"
SNAPSHOT_SQL = f"SELECT {_LAKE} FROM user_snapshot"
PARTITIONED_SNAPSHOT_SQL = "SELECT " + ", ".join(
    "nullif(country, '') AS country" if c == "country" else f'"{c}"' for c in LAKE_COLUMNS
) + " FROM user_snapshot"
SCAN_USERS_TABLE_SQL = "SELECT id, country, gender, nat FROM user_snapshot"
EXTERNAL_NAT_TABLE_SQL = "SELECT nat, country FROM nat_codes"
