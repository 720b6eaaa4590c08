"""Readers: the change log, staged Parquet, JSON folders, catalog tables, JDBC and API bodies."""

from changelake.sources.changes import read_changes
from changelake.sources.documents import (
    array_documents,
    body_kind,
    envelope_documents,
    read_envelopes,
    read_json_array,
)
from changelake.sources.files import query_json_dir, read_staging, read_table, scan_table, table_path
from changelake.sources.jdbc import read_jdbc

__all__ = [
    "array_documents",
    "body_kind",
    "envelope_documents",
    "query_json_dir",
    "read_changes",
    "read_envelopes",
    "read_jdbc",
    "read_json_array",
    "read_staging",
    "read_table",
    "scan_table",
    "table_path",
]
