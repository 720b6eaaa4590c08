"""Bulk inserts into a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, columns: Sequence[str] | None = None,
               batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table`` in batches, one connection per partition.

    Name ``columns`` to leave the rest (such as a generated id) to the
    database. Each partition commits on its own, so validate the rows first.
    """
    out = df.select(*columns) if columns else df
    (out.write.mode("append").option("batchsize", int(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))
