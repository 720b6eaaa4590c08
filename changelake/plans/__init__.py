"""End-to-end jobs over a data folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs on
Spark, and returns its result. Jobs that write (tables, files, streams) do so
under the session's shared checkpoint folder, in a fresh folder per call.
Some modules also hold, as SQL constants, the expected result of a job; the tests
run that SQL on DuckDB and compare.
"""
