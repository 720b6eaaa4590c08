"""Streaming jobs over change-event files.

Every job reads the event files under the declared event schema, keeps a
checkpoint of its own, and can be stopped and started again: a restart reads
only files it has not processed and finishes any batch it had begun.

Redelivered events (rows sharing a ``seq``) are dropped with streaming
de-duplication on ``seq``; its state lives in the checkpoint, so a copy that
arrives days later, or after a restart, is still recognised. That state grows
with the number of distinct events in scope, so streams that keep it start with
the RocksDB state store, which holds it on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changelake.functions.columns import utc_day
from changelake.operators.changes import (
    distinct_events,
    inserts_only,
    keyed_changes,
    failure_log,
    replica_rows,
    scope_changes,
)
from changelake.operators.state import apply_changes, snapshot_state
from changelake.operators.transforms import chart_counts, transform_fields
from changelake.schemas import LAKE_SCHEMA, REPLICA_SCHEMA, USERS_DB, USERS_TABLE
from changelake.sinks.tables import append_once, ensure_table
from changelake.sources.changes import read_changes
from changelake.streaming.versioned import VersionedTable


# Layouts of the results the aggregating streams publish.
STATE_SCHEMA = T.StructType([*LAKE_SCHEMA.fields, T.StructField("last_seq", T.LongType()),
                             T.StructField("deleted", T.BooleanType())])
WINDOW_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("db", T.StringType()), T.StructField("tbl", T.StringType()),
    T.StructField("n_events", T.LongType())])
COUNTRY_COUNTS_SCHEMA = T.StructType([T.StructField("country", T.StringType()),
                                      T.StructField("n_users", T.LongType())])
CHART_COLUMNS = ["country", "gender", "nat"]
CHART_COUNTS_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in CHART_COLUMNS),
                                    T.StructField("n_users", T.LongType())])
DAILY_COUNTS_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                    T.StructField("country", T.StringType()),
                                    T.StructField("n_inserts", T.LongType())])


_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_PARTS_SETTING = "spark.sql.shuffle.partitions"
_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _triggered(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _started(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream with its state on disk, in two parts a core at most; the session's settings are put back.

    Every batch opens and saves each part of the state, which takes far longer than the rows of a
    small batch; a part on disk can be large instead. A stream takes the settings when it starts.
    One that is started again keeps the store and the parts that its checkpoint names.
    """
    spark = active_session()
    parts = min(int(spark.conf.get(_PARTS_SETTING)), 2 * spark.sparkContext.defaultParallelism)
    settings = {_STORE_SETTING: _DISK_STORE, _PARTS_SETTING: str(parts)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def active_session() -> SparkSession:
    """The session that the calling code works with."""
    session = SparkSession.getActiveSession()
    if session is None:
        raise RuntimeError("no Spark session is active")
    return session


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps for as long as its checkpoint lasts."""
    return spark.read.schema("id STRING").json(f"{checkpoint}/metadata").first()[0]


def change_stream(spark: SparkSession, source: str, fmt: str = "parquet", file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The change-event files under ``source`` as a stream."""
    return read_changes(spark, source, streaming=True, fmt=fmt, file_glob=file_glob,
                        max_files_per_trigger=max_files_per_trigger)


def scoped_events(events: DataFrame, db: str = USERS_DB, table: str = USERS_TABLE,
                  redelivery_horizon: str | None = None) -> DataFrame:
    """In-scope events with redelivered copies removed."""
    return distinct_events(scope_changes(events, db, table), redelivery_horizon=redelivery_horizon)


def start_replica(events: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow",
                  fmt: str = "json", redelivery_horizon: str | None = None,
                  field_rules: Mapping[str, str | Column] | None = None) -> StreamingQuery:
    """Write decodable inserts as users rows (JSON documents keep NULL fields), exactly once.

    ``field_rules`` (see ``transform_fields``) change or hide fields in flight,
    before anything leaves the capture path.
    """
    inserts = inserts_only(scope_changes(events)).select("seq", "ts", "op", "payload")
    unique = distinct_events(inserts, redelivery_horizon=redelivery_horizon)
    rows = replica_rows(unique)
    if field_rules:
        rows = transform_fields(rows, field_rules)
    writer = (rows.writeStream.format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("ignoreNullFields", "false").outputMode("append"))
    return _started(_triggered(writer, trigger).start)


def start_failure_log(events: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow",
                      fmt: str = "json", redelivery_horizon: str | None = None,
                      payloads: bool = True) -> StreamingQuery:
    """Write every in-scope event that is not replicated, with code and reason, exactly once.

    Without ``payloads`` that column is NULL.
    """
    scoped = scope_changes(events).select("seq", "ts", "db", "tbl", "op", "payload")
    unique = distinct_events(scoped, redelivery_horizon=redelivery_horizon)
    failures = failure_log(unique)
    if not payloads:
        failures = failures.withColumn("payload", F.lit(None).cast("string"))
    writer = (failures.writeStream.format(fmt)
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("ignoreNullFields", "false").outputMode("append"))
    return _started(_triggered(writer, trigger).start)


def replicate(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
              trigger: str = "availableNow", fmt: str = "parquet", file_glob: str | None = None,
              max_files_per_trigger: int | None = None, failure_format: str = "parquet",
              redelivery_horizon: str | None = None,
              field_rules: Mapping[str, str | Column] | None = None,
              failure_payloads: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Run insert replication: the replica under ``out_dir/replica`` and the failure log
    beside it under ``out_dir/failures``, each a query with its own checkpoint.

    With the default ``availableNow`` trigger both queries process what is
    there and stop; with a processing-time trigger such as ``"10 seconds"``
    they keep running until stopped. ``redelivery_horizon`` bounds the
    de-duplication state (see ``distinct_events``); by default it is exact.
    ``field_rules`` mask or change replica fields in flight. The failure log
    keeps events as stored, for diagnosis, unless ``failure_payloads`` is False.
    """
    def events() -> DataFrame:
        return change_stream(spark, source, fmt, file_glob, max_files_per_trigger)
    replica = start_replica(events(), f"{out_dir}/replica", f"{checkpoint_dir}/replica", trigger,
                            redelivery_horizon=redelivery_horizon, field_rules=field_rules)
    failures = start_failure_log(events(), f"{out_dir}/failures", f"{checkpoint_dir}/failures",
                                 trigger, failure_format, redelivery_horizon, failure_payloads)
    return replica, failures


def archive_non_inserts(spark: SparkSession, source: str, path: str, checkpoint: str,
                        trigger: str = "availableNow", fmt: str = "parquet",
                        file_glob: str | None = None) -> StreamingQuery:
    """Save every in-scope event that is not replicated as Parquet files, continuously."""
    events = change_stream(spark, source, fmt, file_glob)
    return start_failure_log(events, path, checkpoint, trigger, fmt="parquet")


def _checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    try:
        spark.read.text(f"{checkpoint}/metadata").limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def each_batch(rows: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: str = "availableNow") -> StreamingQuery:
    """Hand every batch of a stream to ``work``, again if it did not finish."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(work)
    return _started(_triggered(writer, trigger).start)


def append_stream(rows: DataFrame, table: str, checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Keep appending a stream's rows to catalog table ``table``, each exactly once.

    Every batch is a load named by stream and number (see ``append_once``), so one that is
    repeated after a stop adds nothing. The table stays open to other writers: what they append,
    before or later, is read as well. A session that has read the table before sees new rows
    after ``REFRESH TABLE``; the one that starts the stream is refreshed here.
    """
    spark = rows.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, table, f"{stream_id(spark, checkpoint)}/{batch_id}")
        spark.catalog.refreshTable(table)  # a batch has a session of its own

    return each_batch(rows, append, checkpoint, trigger)


def inserted_rows(events: DataFrame) -> DataFrame:
    """Replica rows of a change stream: in-scope inserts, each log position once."""
    return replica_rows(distinct_events(inserts_only(scope_changes(events)).select("seq", "op", "payload")))


def replicate_to_table(spark: SparkSession, source: str, table: str, location: str, checkpoint: str,
                       trigger: str = "availableNow", fmt: str = "parquet",
                       file_glob: str | None = None) -> StreamingQuery:
    """Keep appending replicated inserts to catalog table ``table`` (created if absent).

    On its first start the table must be empty, because a new stream reads the log from its
    beginning and would repeat the rows of an earlier one. Earlier rows are never rewritten.
    """
    ensure_table(spark, table, REPLICA_SCHEMA, location)
    if not _checkpoint_started(spark, checkpoint) and not spark.table(table).isEmpty():
        raise ValueError(f"table {table} is not empty; a new replication stream needs an empty table")
    return append_stream(inserted_rows(change_stream(spark, source, fmt, file_glob)), table, checkpoint, trigger)


def append_new_staging(spark: SparkSession, staging: str, table: str, location: str, checkpoint: str,
                       trigger: str = "availableNow", schema: T.StructType = LAKE_SCHEMA,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append staging files that were not loaded before to catalog table ``table`` (created if absent).

    The checkpoint remembers the files, which stay where they are; rows are appended as they are,
    with columns matched by name, beside those that the table has.
    """
    ensure_table(spark, table, schema, location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return append_stream(reader.parquet(staging), table, checkpoint, trigger)


def dedupe_events(spark: SparkSession, source: str, path: str, checkpoint: str,
                  trigger: str = "availableNow", fmt: str = "parquet",
                  file_glob: str | None = None) -> StreamingQuery:
    """Pass each log position once, writing Parquet files; state survives restarts."""
    events = change_stream(spark, source, fmt, file_glob)
    writer = (distinct_events(events).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _started(_triggered(writer, trigger).start)


def running_aggregate(result: DataFrame, table: VersionedTable, checkpoint: str,
                      trigger: str = "availableNow") -> StreamingQuery:
    """Run a streaming aggregation and publish it as a new version per batch.

    Each batch hands on only the groups that it changed, which replace the older
    ones in ``table``. No watermark: every event counts however late it arrives,
    and the state holds one row per group (windows times keys).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, stream_id(batch.sparkSession, checkpoint), batch_id)

    writer = (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _started(_triggered(writer, trigger).start)


def windowed_event_counts(events: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Distinct events per event-time window (aligned to UTC) and table."""
    w = F.window("ts", duration)
    return (distinct_events(events, ["seq", "ts", "db", "tbl"]).groupBy(w.alias("w"), "db", "tbl").count()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "db", "tbl", F.col("count").alias("n_events")))


def country_counts(events: DataFrame) -> DataFrame:
    """Running count of replicated users per decoded country."""
    inserts = inserts_only(scope_changes(events)).select("seq", "op", "payload")
    return (replica_rows(distinct_events(inserts)).groupBy("country").count()
            .withColumnRenamed("count", "n_users"))


def daily_new_users_by_country(events: DataFrame) -> DataFrame:
    """Replicated inserts per one-day event-time window (UTC) and decoded country."""
    inserts = inserts_only(scope_changes(events)).select("seq", "ts", "op", "payload")
    rows = replica_rows(distinct_events(inserts), keep=("ts",))
    return (rows.groupBy(F.window("ts", "1 day").alias("w"), "country").count()
            .select(utc_day(F.col("w.start")).alias("day"), "country",
                    F.col("count").alias("n_inserts")))


def maintain_current_state(spark: SparkSession, events: DataFrame, snapshot: DataFrame,
                           state: VersionedTable, checkpoint: str,
                           trigger: str = "availableNow") -> StreamingQuery:
    """Keep a current-state users table up to date, one new version per micro-batch.

    A new state starts as the snapshot. Each batch upserts and deletes by id in
    the parts of the newest version that its ids lie in; delete markers and
    ``last_seq`` stay in the state so late, older events lose. A batch with no
    applicable change writes nothing, and one that this stream has committed
    before is skipped. A stream with a new checkpoint goes on from the state
    that is there.
    """
    if state.latest() is None:
        state.change(snapshot_state(snapshot), lambda old, new: new, "snapshot", 0)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state.change(keyed_changes(batch), apply_changes, stream_id(spark, checkpoint), batch_id)

    writer = (scope_changes(events).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(apply_batch))
    return _triggered(writer, trigger).start()


def start_counts(snapshot: DataFrame, state: VersionedTable, counts: VersionedTable) -> None:
    """Begin a users state and its counts (by the count table's keys) with a snapshot, if they are new."""
    if counts.latest() is None:
        counts.change(chart_counts(snapshot, counts.keys), lambda _, new: new, "snapshot", 0)
    if state.latest() is None:
        state.change(snapshot_state(snapshot), lambda _, new: new, "snapshot", 0)


def count_changes(batch: DataFrame, state: VersionedTable, counts: VersionedTable, stream: str, number: int) -> None:
    """Change the counts of users by what one batch of events adds and takes away, then the state itself.

    Only users in the batch are compared, as they were and as they become. The counts go first:
    a batch that is repeated after a stop between the two finds them done, and its users as they
    were.
    """
    changes = keyed_changes(batch).persist()
    try:
        if not counts.holds(stream, number):
            old = state.rows_of(changes.select("id").distinct())
            was, now = (rows.where("not deleted").select(*counts.keys, F.lit(sign).cast("long").alias("n_users"))
                        for rows, sign in ((old, -1), (apply_changes(old, changes), 1)))
            moved = was.unionByName(now).groupBy(*counts.keys).agg(F.sum("n_users").alias("n_users")).where("n_users != 0")

            def add(before: DataFrame, difference: DataFrame) -> DataFrame:
                both = before.unionByName(difference)
                return both.groupBy(*counts.keys).agg(F.sum("n_users").alias("n_users")).where("n_users != 0")

            counts.change(moved, add, stream, number)
        state.change(changes, apply_changes, stream, number)
    finally:
        changes.unpersist()


def maintain_counts(events: DataFrame, snapshot: DataFrame, state: VersionedTable, counts: VersionedTable,
                    checkpoint: str, trigger: str = "availableNow") -> StreamingQuery:
    """Keep counts of current users up to date from the change stream, without counting all users again.

    ``counts`` has a row for each combination of its keys that some user has; see ``count_changes``.
    """
    start_counts(snapshot, state, counts)

    def count(batch: DataFrame, batch_id: int) -> None:
        count_changes(batch, state, counts, stream_id(events.sparkSession, checkpoint), batch_id)

    return each_batch(scope_changes(events), count, checkpoint, trigger)
