"""Writers: catalog tables and their definitions, JSON documents, staging Parquet, JDBC."""
from changelake.sinks.jdbc import write_jdbc
from changelake.sinks.tables import (
    append_loads,
    append_once,
    append_table,
    create_view,
    describe_table,
    ensure_database,
    ensure_table,
    external_table,
    insert_columns,
    replace_table,
    rows_written,
    table_columns,
)

__all__ = [
    "append_loads",
    "append_once",
    "append_table",
    "create_view",
    "describe_table",
    "ensure_database",
    "ensure_table",
    "external_table",
    "insert_columns",
    "replace_table",
    "rows_written",
    "table_columns",
    "write_jdbc",
]
