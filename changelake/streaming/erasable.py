"""A replica whose users can be erased by deleting keys, wherever their data has been copied to.

Three tables are filled from the change stream:

* ``replica``: inserts, with log position and id in clear and the user's columns encrypted;
* ``archive``: all other events in scope, with their payload encrypted;
* ``keys``: the keys, filed by user and log position. Keep it apart from the others, and out of
  their backups.

Every stored event has a random key of its own. Erasing a user takes away all of their keys up
to the deletion, however late it arrives. A user who is inserted again has new keys. No file of
the replica or the archive is ever rewritten, and copies of them become unreadable as well.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelake.functions.columns import op_name
from changelake.operators.changes import ROW, decodable, distinct_events, scope_changes, with_decoded
from changelake.schemas import LAKE_SCHEMA, USER_COLUMNS
from changelake.sinks.tables import append_once, ensure_table, read_load, replace_table, table_location
from changelake.streaming.jobs import each_batch, stream_id

_LONG, _TEXT, _BYTES = T.LongType(), T.StringType(), T.BinaryType()
KEYS_SCHEMA = T.StructType([T.StructField("owner", _LONG), T.StructField("seq", _LONG), T.StructField("key", _BYTES)])
REPLICA_SCHEMA = T.StructType([T.StructField("seq", _LONG), T.StructField("id", _LONG), T.StructField("fields", _BYTES)])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("seq", _LONG), T.StructField("ts", T.TimestampType()), T.StructField("op", _TEXT),
    T.StructField("id", _LONG), T.StructField("owner", _LONG), T.StructField("payload", _BYTES)])
_FIELDS = T.StructType([f for f in LAKE_SCHEMA.fields if f.name != "id"])


@F.arrow_udf(_BYTES)
def _random_key(seq: pa.Array) -> pa.Array:
    """256-bit keys from the system's secure source, which SQL's random functions are not."""
    return pa.array([os.urandom(32) for _ in range(len(seq))], pa.binary())


@dataclass(frozen=True)
class ErasableTables:
    """Names of the three catalog tables."""

    replica: str
    archive: str
    keys: str


def ensure_tables(spark: SparkSession, tables: ErasableTables, data: str, keys: str) -> None:
    """Create the tables that are absent, replica and archive under ``data`` and the keys under ``keys``."""
    ensure_table(spark, tables.replica, REPLICA_SCHEMA, f"{data}/replica")
    ensure_table(spark, tables.archive, ARCHIVE_SCHEMA, f"{data}/archive")
    ensure_table(spark, tables.keys, KEYS_SCHEMA, f"{keys}/0")


def store_batch(batch: DataFrame, tables: ErasableTables, load: str) -> None:
    """Store in-scope events, each log position once, as one load of all three tables.

    An event belongs to the id in its payload, or else to its row_id. Of an event that belongs
    to nobody the payload is left out. A repeated load uses the keys that it has stored before.
    """
    batch = with_decoded(batch.select("seq", "ts", "op", "row_id", "payload"))
    events = batch.select("seq", "ts", op_name("op").alias("op"), F.col(f"{ROW}.id").alias("id"),
                          F.coalesce(f"{ROW}.id", "row_id").alias("owner"), "payload",
                          F.to_json(F.struct(*(F.col(f"{ROW}.{c}") for c in USER_COLUMNS))).alias("fields")).persist()
    try:
        owned = events.where("owner is not null and payload is not null")
        append_once(owned.select("owner", "seq", _random_key("seq").alias("key")), tables.keys, load)
        keyed = events.join(read_load(batch.sparkSession, tables.keys, load).select("seq", "key"), "seq", "left")
        inserted = (F.col("op") == "insert") & F.col("id").isNotNull()
        append_once(keyed.where(inserted).select("seq", "id", F.aes_encrypt("fields", "key").alias("fields")),
                    tables.replica, load)
        append_once(keyed.where(~F.coalesce(inserted, F.lit(False)))
                    .withColumn("payload", F.aes_encrypt("payload", "key")), tables.archive, load)
    finally:
        events.unpersist()


def start(events: DataFrame, tables: ErasableTables, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Keep the tables filled from a change stream."""
    spark = events.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, tables, f"{stream_id(spark, checkpoint)}/{batch_id}")
        for table in (tables.keys, tables.replica, tables.archive):
            spark.catalog.refreshTable(table)

    return each_batch(distinct_events(scope_changes(events)), store, checkpoint, trigger)


def erase_deleted(spark: SparkSession, tables: ErasableTables, location: str) -> str:
    """Take away the keys of all users that the archive says were deleted, up to their last deletion.

    The keys that stay are written to ``location``. Returns where the keys lay before: the
    erasure is complete once the caller has deleted the files there.
    """
    last = spark.table(tables.archive).where("op = 'delete' and id is not null").groupBy("id").agg(F.max("seq").alias("_last"))
    keys = spark.table(tables.keys)
    before = table_location(spark, tables.keys)
    kept = keys.join(last, F.col("owner") == F.col("id"), "left").where("_last is null or seq > _last")
    replace_table(kept.select(*keys.columns), tables.keys, location)
    return before


def read_replica(spark: SparkSession, tables: ErasableTables) -> DataFrame:
    """Every replica row: ``seq``, ``id``, ``erased`` and the user's columns, NULL once the key is gone."""
    keys = spark.table(tables.keys).select("seq", "key")
    rows = spark.table(tables.replica).join(keys, "seq", "left")
    fields = F.from_json(F.aes_decrypt("fields", "key").cast("string"), _FIELDS)
    return (rows.select("seq", "id", F.col("key").isNull().alias("erased"), fields.alias("row"))
            .select("seq", "id", "erased", *(F.col(f"row.{c}") for c in USER_COLUMNS)))


def read_archive(spark: SparkSession, tables: ErasableTables) -> DataFrame:
    """Archived events with their payload, NULL once the key is gone."""
    keys = spark.table(tables.keys).select("seq", "key")
    return (spark.table(tables.archive).join(keys, "seq", "left")
            .withColumn("payload", F.aes_decrypt("payload", "key").cast("string")).drop("key"))
