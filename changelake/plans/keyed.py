"""A users table with a primary key: stored by key, and loaded batch by batch past a key check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.ordered import join_unique
from changelake.plans.data import staged_users, user_snapshot
from changelake.schemas import LAKE_SCHEMA, USER_COLUMNS
from changelake.sinks.tables import append_loads, ensure_database, ensure_table
from changelake.workspace import new_run_dir, unique_name

# Buckets of the stored table. Joins on the id read them as they are, without moving a stored row.
BUCKETS = 16
# Each load reads all stored ids. More batches than this are loaded several at a time.
MAX_LOADS = 6
_BATCH = T.StructField("batch_id", T.StringType())
REFUSED_SCHEMA = T.StructType([*LAKE_SCHEMA.fields, _BATCH, T.StructField("reason", T.StringType())])


def add_keyed(rows: DataFrame, table: str, location: str, buckets: int = BUCKETS) -> None:
    """Append rows to a table that is bucketed and sorted by id (created if absent), a file for each bucket."""
    (rows.repartition(buckets, "id").write.format("parquet").mode("append").option("path", location)
     .bucketBy(buckets, "id").sortBy("id").saveAsTable(table))


def check_keys(batches: DataFrame, stored: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The different rows of each batch, with the ``reason`` why each would break the key, or NULL.

    Batches are told apart by ``batch_id`` and judged as if loaded one after another in its order.
    ``null``: no id; ``exists``: the stored table or an earlier batch has the id; ``repeated``: the
    batch has other rows with the id. All rows of such an id are refused, and a later batch can
    still bring it. The ids go to the ``buckets`` of the stored table, which is read in place.
    """
    rows = batches.select("id", "batch_id", *USER_COLUMNS).distinct()
    keyed = rows.where("id is not null")
    single = F.when(F.col("_n") == 1, F.col("batch_id"))
    found = (keyed.groupBy("id", "batch_id").agg(F.count("*").alias("_n"))
             .groupBy("id").agg(F.min(single).alias("_from")).repartition(buckets, "id")
             .join(stored.select("id", F.lit(True).alias("_stored")), "id", "left"))
    reason = (F.when(F.col("_stored") | (F.col("batch_id") > F.col("_from")), "exists")
              .when(F.col("_from").isNull() | (F.col("batch_id") < F.col("_from")), "repeated"))
    return (join_unique(keyed, found, "id").select("id", "batch_id", *USER_COLUMNS, reason.alias("reason"))
            .unionByName(rows.where("id is null").withColumn("reason", F.lit("null"))))


def load_batches(batches: DataFrame, names: Sequence[str], table: str, location: str, quarantine: str) -> None:
    """Add the batches called ``names`` to the keyed table, with the result of one load after another.

    Refused rows go to ``quarantine`` with the reason. A batch that is loaded again adds nothing to
    either: its rows are there, and quarantine knows it by name.
    """
    spark = batches.sparkSession
    checked = check_keys(batches, spark.table(table)).persist()
    try:
        append_loads(checked.where("reason is not null"), quarantine, F.col("batch_id"), names)
        add_keyed(checked.where("reason is null").select(*spark.table(table).columns), table, location)
    finally:
        checked.unpersist()


def load_batch(batch: DataFrame, name: str, table: str, location: str, quarantine: str) -> None:
    """``load_batches`` for the rows of a single batch."""
    load_batches(batch.withColumn("batch_id", F.lit(name)), [name], table, location, quarantine)


def load_staging_with_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot and every staged batch, in order of their names, in one table without repeated ids."""
    root = new_run_dir(spark, "keyed")
    db = ensure_database(spark, unique_name("keyed"), f"{root}/db")
    table, location, quarantine = f"{db}.users", f"{root}/users", f"{db}.refused"
    ensure_table(spark, quarantine, REFUSED_SCHEMA, f"{root}/refused")
    add_keyed(user_snapshot(spark, data_dir).select("id", F.lit(None).cast("string").alias("batch_id"), *USER_COLUMNS), table, location)
    staged = staged_users(spark, data_dir)
    names = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    together = max(1, -(-len(names) // MAX_LOADS))
    for first in range(0, len(names), together):
        own = names[first:first + together]
        load_batches(staged.where(F.col("batch_id").between(own[0], own[-1])), own, table, location, quarantine)
    return spark.table(table)


_COLS = ", ".join(f'"{c}"' for c in USER_COLUMNS)
KEY_CHECKED_LOADS_SQL = f"""
WITH s AS (SELECT DISTINCT batch_id, id, {_COLS} FROM staged_users WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM user_snapshot)),
     n AS (SELECT id, batch_id, count(*) AS n FROM s GROUP BY ALL),
     first AS (SELECT id, min(batch_id) AS batch_id FROM n WHERE n = 1 GROUP BY id)
SELECT id, NULL AS batch_id, {_COLS} FROM user_snapshot
UNION ALL SELECT id, batch_id, {_COLS} FROM s JOIN first USING (id, batch_id)
"""
