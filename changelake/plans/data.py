"""Loading the project tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.partitioning import spread_if_narrow
from changelake.schemas import EVENT_SCHEMA, LAKE_SCHEMA
from changelake.sources.files import read_table, table_path

CHANGE_LOG = "change_events"
SNAPSHOT = "user_snapshot"
API_RESPONSES = "api_responses"
USER_DOCS = "user_docs"
STAGED_USERS = "staged_users"
NAT_CODES = "nat_codes"
EVENT_ARRIVALS = "event_arrivals"


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log under the declared event schema."""
    return read_table(spark, data_dir, CHANGE_LOG, EVENT_SCHEMA)


def change_log_source(data_dir: str) -> tuple[str, str]:
    """Folder and file pattern a stream reads the change log from."""
    return data_dir.rstrip("/"), f"{CHANGE_LOG}.parquet"


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source users table at the start of the log."""
    return read_table(spark, data_dir, SNAPSHOT, LAKE_SCHEMA)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API responses, spread over the cores when the scan is narrow (bodies are parsed)."""
    return spread_if_narrow(read_table(spark, data_dir, API_RESPONSES))


def user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_DOCS)


def staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with their batch and staging time."""
    return read_table(spark, data_dir, STAGED_USERS)


def event_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, and in which commit, each logged event arrived."""
    return read_table(spark, data_dir, EVENT_ARRIVALS)


def staged_users_path(data_dir: str) -> str:
    return table_path(data_dir, STAGED_USERS)


def nat_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAT_CODES)


def nat_codes_path(data_dir: str) -> str:
    return table_path(data_dir, NAT_CODES)
