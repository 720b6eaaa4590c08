"""changelake: change-data-capture and lake ingestion on Spark DataFrames.

The package turns a row-level change log and nested user documents into
typed ``users`` tables: it flattens documents, assigns and checks keys,
replicates inserts into JSON files or catalog tables (logging the changes it
does not replicate), appends staged Parquet files to lake tables, applies
updates and deletes to build the current state, and reports on all of it.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming,
so Catalyst plans the work and it scales with the cluster.
"""

from changelake import schemas

__all__ = ["schemas"]
