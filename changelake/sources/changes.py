"""The row-level change log as a batch or streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import EVENT_SCHEMA


def read_changes(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                 file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read change-event files under the declared event schema (never inferred).

    ``path`` is a file or folder for batch reads and a folder for streams; a
    stream picks up each new file once, tracked by its checkpoint.
    ``file_glob`` keeps only matching file names (for folders that hold other
    files too) and ``max_files_per_trigger`` bounds each micro-batch.
    Values are passed through as stored: nothing is trimmed, cased or parsed.
    """
    reader = (spark.readStream if streaming else spark.read).schema(EVENT_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)
