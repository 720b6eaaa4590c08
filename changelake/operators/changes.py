"""Routing and decoding of row-level change events.

All functions here are narrow (no shuffle) except ``distinct_events``, and all
work on batch and streaming DataFrames alike. Scope filters compare plain
columns, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.columns import op_name
from changelake.schemas import (
    FAILURE_COLUMNS,
    PAYLOAD_SCHEMA,
    USER_COLUMNS,
    USERS_DB,
    USERS_TABLE,
)

ROW = "_row"
APPLIED_OPS = ("insert", "update", "delete")


def scope_changes(changes: DataFrame, db: str = USERS_DB, table: str | None = USERS_TABLE) -> DataFrame:
    """Keep the events of one database and, if given, one table (exact match)."""
    cond = F.col("db") == F.lit(db)
    if table is not None:
        cond = cond & (F.col("tbl") == F.lit(table))
    return changes.where(cond)


def inserts_only(changes: DataFrame) -> DataFrame:
    """Keep insert events; ``op`` is compared trimmed and case-insensitively, NULL never passes."""
    return changes.where(op_name("op") == F.lit("insert"))


def distinct_events(changes: DataFrame, columns: list[str] | None = None,
                    redelivery_horizon: str | None = None) -> DataFrame:
    """One row per log position: redelivered copies share a ``seq`` and are dropped.

    A redelivered copy is identical to the first delivery, so a batch drops
    identical rows with a hash aggregation (copies collapse map-side, no key is
    hot, and no sort is needed). Pass ``columns`` (including ``seq``) to keep
    only those: they are projected before the shuffle, so wide columns such as
    the payload are neither hashed nor moved. A stream de-duplicates on ``seq``
    alone, which keeps its state to one small key per event; that state is
    kept forever unless ``redelivery_horizon`` (such as ``"2 days"``) bounds
    how much later, in event time, a copy can arrive than the first delivery.
    """
    if columns is not None:
        changes = changes.select(*columns)
    if changes.isStreaming:
        if redelivery_horizon:
            return (changes.withWatermark("ts", redelivery_horizon)
                    .dropDuplicatesWithinWatermark(["seq"]))
        return changes.dropDuplicates(["seq"])
    return changes.distinct()


def only_object(payload: str, element: T.DataType) -> Column:
    """The payload parsed as ``element`` if it is one JSON object and nothing else, else NULL.

    Spark's parser stops after the first JSON value. Put in brackets, a payload with text after
    its object is no array, and one with two objects gives two elements.
    """
    array = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit("]")), T.ArrayType(element))
    single = F.transform(F.array(array), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return F.get(single, F.lit(0))


def with_decoded(changes: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Add the payload parsed under ``schema`` as struct column ``_row``.

    ``id`` is BIGINT, so only a JSON integer fills it; the text columns keep
    JSON strings unchanged and turn numbers into their decimal text.
    """
    return changes.withColumn(ROW, only_object("payload", schema))


def decodable() -> Column:
    """The payload is a JSON object with an integer ``id`` (needs ``with_decoded``)."""
    return F.col(f"{ROW}.id").isNotNull()


def failure_reason() -> Column:
    """Why an in-scope event is not replicated, or NULL when it is.

    ``op`` when the statement is not an insert (NULL included); ``payload`` when
    the payload is NULL or not a JSON object; ``key`` when its id is missing,
    null or not an integer. The object test only runs for inserts with no id.
    """
    is_object = only_object("payload", T.MapType(T.StringType(), T.StringType())).isNotNull()
    return (F.when(op_name("op").isNull() | (op_name("op") != F.lit("insert")), F.lit("op"))
            .when(decodable(), F.lit(None).cast("string"))
            .when(F.col("payload").isNull() | ~is_object, F.lit("payload"))
            .otherwise(F.lit("key")))


def decode_rows(changes: DataFrame, columns: list[str] = USER_COLUMNS,
                keep: tuple[str, ...] = (), schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Decodable events as typed rows: ``seq``, ``id``, ``columns``, then ``keep``.

    ``schema`` describes the payload (an integer ``id`` plus the columns);
    undecodable events give no row (never an all-NULL row).
    """
    decoded = with_decoded(changes, schema)
    return decoded.where(decodable()).select(
        "seq", F.col(f"{ROW}.id").alias("id"), *(F.col(f"{ROW}.{c}").alias(c) for c in columns),
        *keep)


def replica_rows(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Insert events decoded into replica rows (``seq``, ``id``, user columns, then ``keep``).

    Pass events already scoped and de-duplicated.
    """
    return decode_rows(inserts_only(changes), keep=keep)


def failure_log(changes: DataFrame) -> DataFrame:
    """Every event that is not replicated, as stored, with code ``failure`` and a reason."""
    decoded = with_decoded(changes).withColumn("reason", failure_reason())
    return decoded.where(F.col("reason").isNotNull()).select(
        "seq", "ts", "db", "tbl", "op", "payload", F.lit("failure").alias("code"), "reason"
    ).select(*FAILURE_COLUMNS)


def keyed_changes(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decodable insert, update and delete events: ``id``, ``seq``, ``op``, the raw ``payload``, then ``keep``.

    Only the payload's ``id`` is parsed here; the rest of the payload stays text
    until it is needed (for the surviving image of each id, say). Copies of an
    event may remain: consumers that keep the latest event per id do not care.
    """
    ops = changes.withColumn("op", op_name("op")).where(F.col("op").isin(*APPLIED_OPS))
    key = only_object("payload", T.StructType([T.StructField("id", T.LongType())])).getField("id")
    return ops.select(key.alias("id"), "seq", "op", "payload", *keep).where(F.col("id").isNotNull())
