"""Batch reports over the change log: routing, redeliveries, volumes and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.columns import op_name, utc_day, utc_hour
from changelake.operators.changes import (
    APPLIED_OPS,
    decode_rows,
    distinct_events,
    failure_log,
    inserts_only,
    scope_changes,
    keyed_changes,
)
from changelake.operators.ordered import with_running_max_before
from changelake.operators.partitioning import broadcast_if_small
from changelake.plans.data import change_events
from changelake.schemas import EVENT_COLUMNS
from changelake.workspace import work_root

# In-scope events (db people, table users), one row per seq, with op normalised
# and the payload's integer id when the payload is a JSON object that has one.
SCOPED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, lower(trim(op)) AS op_n,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(payload, '$.id') AS BIGINT) END AS pid,
         row_number() OVER (PARTITION BY seq) AS rn
  FROM change_events WHERE db = 'people' AND tbl = 'users') WHERE rn = 1
"""


def read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event, copies included, all nine columns as stored."""
    return change_events(spark, data_dir)


READ_CHANGE_EVENTS_SQL = "SELECT * FROM change_events"


def scope_users_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of database ``people``, table ``users`` (exact), copies included."""
    return scope_changes(change_events(spark, data_dir), "people", "users")


SCOPE_CHANGES_SQL = "SELECT * FROM change_events WHERE db = 'people' AND tbl = 'users'"


def users_inserts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope insert events as stored, copies included; the payload is not checked."""
    return inserts_only(scope_changes(change_events(spark, data_dir)))


INSERTS_ONLY_SQL = ("SELECT * FROM change_events WHERE db = 'people' AND tbl = 'users' "
                    "AND lower(trim(op)) = 'insert'")


def decode_insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope insert events decoded into typed users rows; undecodable ones dropped."""
    inserts = inserts_only(scope_changes(change_events(spark, data_dir)))
    return decode_rows(distinct_events(inserts, ["seq", "op", "payload"]))


def _payload_columns_sql() -> str:
    from changelake.schemas import USER_COLUMNS
    return ", ".join(f"payload->>'$.{c}' AS \"{c}\"" for c in USER_COLUMNS)


DECODE_INSERT_ROWS_SQL = f"""
SELECT seq, pid AS id, {_payload_columns_sql()}
FROM ({SCOPED_EVENTS_SQL}) WHERE op_n = 'insert' AND pid IS NOT NULL
"""


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position with all nine columns as stored."""
    return distinct_events(change_events(spark, data_dir)).select(*EVENT_COLUMNS)


DEDUPE_CHANGE_EVENTS_SQL = "SELECT DISTINCT ON (seq) * FROM change_events"


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions stored more than once, with the number of copies."""
    return (change_events(spark, data_dir).groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


REDELIVERED_EVENTS_SQL = "SELECT seq, count(*) AS copies FROM change_events GROUP BY seq HAVING count(*) > 1"


def change_counts_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per database, table and normalised operation."""
    ev = distinct_events(change_events(spark, data_dir), ["seq", "db", "tbl", "op"])
    return (ev.groupBy("db", "tbl", op_name("op").alias("op"))
            .agg(F.count(F.lit(1)).alias("n_events")))


CHANGE_COUNTS_BY_TABLE_SQL = """
SELECT db, tbl, lower(trim(op)) AS op, count(DISTINCT seq) AS n_events
FROM change_events GROUP BY ALL
"""


def ddl_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema statements seen in the log, from every database, one per event."""
    ev = change_events(spark, data_dir).where(op_name("op") == F.lit("ddl"))
    return distinct_events(ev, ["seq", "ts", "db", "tbl", "stmt"])


DDL_CHANGE_LOG_SQL = """
SELECT DISTINCT ON (seq) seq, ts, db, tbl, stmt FROM change_events WHERE lower(trim(op)) = 'ddl'
"""


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and distinct events per UTC hour and database.

    Two combined aggregations (per event, then per hour) instead of a distinct
    count, so copies collapse map-side and no row is duplicated for the count.
    """
    per_event = (change_events(spark, data_dir)
                 .groupBy(utc_hour("ts").alias("hour"), "db", "seq").agg(F.count(F.lit(1)).alias("_copies")))
    return per_event.groupBy("hour", "db").agg(F.sum("_copies").alias("n_rows"),
                                               F.count(F.lit(1)).alias("n_events"))


HOURLY_THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, db, count(*) AS n_rows,
       count(DISTINCT seq) AS n_events
FROM change_events GROUP BY ALL
"""


def _row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = distinct_events(change_events(spark, data_dir).where(F.col("row_id").isNotNull()),
                         ["seq", "db", "tbl", "row_id"])
    return ev.groupBy("db", "tbl", "row_id").agg(F.count(F.lit(1)).alias("n_events"))


def hot_rows_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows changed most often (ties by db, tbl, row_id), ranked 1 to 10.

    The per-row counts are combined map-side, and the top ten is taken per
    partition before a single ten-row merge.
    """
    top = _row_counts(spark, data_dir).orderBy(
        F.col("n_events").desc(), "db", "tbl", "row_id").limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("n_events").desc(), "db", "tbl", "row_id"))
    return top.select(rank.cast("int").alias("rank"), "db", "tbl", "row_id", "n_events")


HOT_ROWS_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, db, tbl, row_id) AS INT) AS rank,
       db, tbl, row_id, n_events
FROM (SELECT db, tbl, row_id, count(DISTINCT seq) AS n_events FROM change_events
      WHERE row_id IS NOT NULL GROUP BY ALL)
ORDER BY n_events DESC, db, tbl, row_id LIMIT 10
"""


def approx_heavy_rows(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Rows holding at least ``share`` of all distinct events, with their counts.

    Counts per row are exact (a combined aggregation); the total is a scalar
    subquery, so the whole report is one plan.
    """
    counts = _row_counts(spark, data_dir)
    total = counts.select(F.sum("n_events")).scalar()
    return (counts.where(F.col("n_events") >= total * F.lit(share))
            .select("db", "tbl", "row_id", F.col("n_events").cast("double").alias("n_events_est")))


def _stored(events: DataFrame) -> DataFrame:
    """Narrow events that several jobs read, written once to the shared folder."""
    work_root(events.sparkSession)
    return events.checkpoint()


def late_events(spark: SparkSession, data_dir: str, lag_seconds: int = 300) -> DataFrame:
    """Events whose ts lags more than ``lag_seconds`` behind the latest ts logged before them."""
    ev = _stored(distinct_events(change_events(spark, data_dir), ["seq", "ts"]))
    scanned = with_running_max_before(ev, "seq", "ts", "max_prior_ts")
    lag = F.unix_micros("max_prior_ts") - F.unix_micros("ts")
    return (scanned.where(lag > F.lit(lag_seconds * 1_000_000))
            .select("seq", "ts", "max_prior_ts", lag.alias("lag_us")))


LATE_EVENTS_SQL = """
SELECT seq, ts, max_prior_ts, epoch_us(max_prior_ts) - epoch_us(ts) AS lag_us FROM (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM (SELECT DISTINCT ON (seq) seq, ts FROM change_events))
WHERE epoch_us(max_prior_ts) - epoch_us(ts) > 300000000
"""


def _scoped_applied(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    ev = scope_changes(change_events(spark, data_dir)).withColumn("op", op_name("op"))
    return distinct_events(ev.where(F.col("op").isin(*APPLIED_OPS)), columns)


def user_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row id: inserts, updates and deletes (distinct events), first and last seq."""
    ev = _scoped_applied(spark, data_dir, ["seq", "row_id", "op"]).where(F.col("row_id").isNotNull())

    def n(op: str):
        return F.count(F.when(F.col("op") == op, F.lit(1))).alias(f"n_{op}s")
    return ev.groupBy(F.col("row_id").alias("id")).agg(
        n("insert"), n("update"), n("delete"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


USER_CHANGE_ACTIVITY_SQL = f"""
SELECT row_id AS id, count(*) FILTER (WHERE op_n = 'insert') AS n_inserts,
       count(*) FILTER (WHERE op_n = 'update') AS n_updates,
       count(*) FILTER (WHERE op_n = 'delete') AS n_deletes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ({SCOPED_EVENTS_SQL}) WHERE op_n IN ('insert', 'update', 'delete') AND row_id IS NOT NULL
GROUP BY row_id
"""


def deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids deleted at least once: deletes, last delete, and whether a later insert revived them."""
    ev = distinct_events(keyed_changes(scope_changes(change_events(spark, data_dir))),
                         ["id", "seq", "op"])
    agg = ev.groupBy("id").agg(
        F.count(F.when(F.col("op") == "delete", F.lit(1))).alias("n_deletes"),
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("last_delete_seq"),
        F.max(F.when(F.col("op") == "insert", F.col("seq"))).alias("_last_insert"))
    return agg.where(F.col("n_deletes") > 0).select(
        "id", "n_deletes", "last_delete_seq",
        F.coalesce(F.col("_last_insert") > F.col("last_delete_seq"), F.lit(False)).alias("reinserted"))


DELETED_USERS_SQL = f"""
SELECT pid AS id, count(*) FILTER (WHERE op_n = 'delete') AS n_deletes,
       max(seq) FILTER (WHERE op_n = 'delete') AS last_delete_seq,
       coalesce(max(seq) FILTER (WHERE op_n = 'insert') > max(seq) FILTER (WHERE op_n = 'delete'), false) AS reinserted
FROM ({SCOPED_EVENTS_SQL}) WHERE pid IS NOT NULL AND op_n IN ('insert', 'delete')
GROUP BY pid HAVING count(*) FILTER (WHERE op_n = 'delete') > 0
"""


def approx_changed_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct changed row ids per UTC day (HyperLogLog++, 1% error).

    Redelivered copies cannot change a distinct count, so no de-duplication
    shuffle is needed.
    """
    ev = scope_changes(change_events(spark, data_dir)).where(
        op_name("op").isin(*APPLIED_OPS) & F.col("row_id").isNotNull())
    return ev.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("row_id", 0.01).cast("double").alias("n_users_est"))


def approx_events_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of distinct in-scope events per row id."""
    ev = _scoped_applied(spark, data_dir, ["seq", "row_id"]).where(F.col("row_id").isNotNull())
    per_row = ev.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.5, 0.9, 0.99]
    est = per_row.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*(F.lit(q) for q in qs)).alias("q"), F.col("v").alias("value"))).alias("r")).select(
        F.col("r.q").cast("double").alias("q"), F.col("r.value").cast("double").alias("value"))


def capture_failure_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure log computed as a batch (the streaming job writes the same rows)."""
    ev = scope_changes(change_events(spark, data_dir))
    return failure_log(distinct_events(ev, ["seq", "ts", "db", "tbl", "op", "payload"]))


FAILURE_LOG_SQL = f"""
SELECT seq, ts, db, tbl, op, payload, 'failure' AS code,
       CASE WHEN op_n IS NULL OR op_n <> 'insert' THEN 'op'
            WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'payload'
            ELSE 'key' END AS reason
FROM ({SCOPED_EVENTS_SQL}) WHERE op_n IS NULL OR op_n <> 'insert' OR pid IS NULL
"""

FAILURE_REASON_COUNTS_SQL = f"""
SELECT reason, lower(trim(op)) AS op, count(*) AS n_events FROM ({FAILURE_LOG_SQL}) GROUP BY ALL
"""


def failure_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-log rows per reason and normalised operation."""
    log = capture_failure_log_batch(spark, data_dir)
    return log.groupBy("reason", op_name("op").alias("op")).agg(F.count(F.lit(1)).alias("n_events"))


def server_failover_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source server wrote which stretch of the log, to locate failovers.

    One row per (db, server_id): distinct events, first and last seq and ts,
    and ``overlapping_events``: events this server wrote at a seq beyond the
    first seq of a server that took over later (a sign of split-brain writes
    or late flushes after a failover).
    """
    ev = _stored(distinct_events(change_events(spark, data_dir), ["seq", "ts", "db", "server_id"]))
    spans = ev.groupBy("db", "server_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # the first seq of the next server to start writing in the same database
    nxt = Window.partitionBy("db").orderBy("first_seq")
    spans = spans.withColumn("_takeover_seq", F.lead("first_seq").over(nxt))
    # few servers write a log, so the span table is tiny; every event joins it map-side
    takeover = broadcast_if_small(spans.select("db", "server_id", "_takeover_seq"))
    late = (ev.join(takeover, ["db", "server_id"])
            .where(F.col("seq") > F.col("_takeover_seq"))
            .groupBy("db", "server_id").agg(F.count(F.lit(1)).alias("overlapping_events")))
    return (spans.join(late, ["db", "server_id"], "left")
            .select("db", "server_id", "n_events", "first_seq", "last_seq", "first_ts", "last_ts",
                    F.coalesce("overlapping_events", F.lit(0)).alias("overlapping_events")))


SERVER_FAILOVER_TIMELINE_SQL = """
WITH ev AS (SELECT DISTINCT seq, ts, db, server_id FROM change_events),
spans AS (SELECT db, server_id, count(*) AS n_events, min(seq) AS first_seq, max(seq) AS last_seq,
                 min(ts) AS first_ts, max(ts) AS last_ts FROM ev GROUP BY ALL),
nxt AS (SELECT *, lead(first_seq) OVER (PARTITION BY db ORDER BY first_seq) AS takeover FROM spans)
SELECT n.db, n.server_id, n_events, first_seq, last_seq, first_ts, last_ts,
       (SELECT count(*) FROM ev WHERE ev.db = n.db AND ev.server_id = n.server_id AND ev.seq > n.takeover)
         AS overlapping_events
FROM nxt n
"""


def row_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope decodable events whose stored ``row_id`` disagrees with the payload's id.

    Replication keys rows by the payload id; a different ``row_id`` points at a
    producer bug, and these events are listed with both values.
    """
    ev = scope_changes(change_events(spark, data_dir)).withColumn("op", op_name("op"))
    payload_id = F.from_json(F.col("payload"), "id BIGINT").getField("id")
    keyed = ev.where(F.col("op").isin(*APPLIED_OPS)).select("seq", "op", "row_id", payload_id.alias("payload_id"))
    mism = keyed.where(F.col("payload_id").isNotNull() & ~F.col("row_id").eqNullSafe(F.col("payload_id")))
    return distinct_events(mism)


ROW_ID_MISMATCHES_SQL = f"""
SELECT DISTINCT seq, op_n AS op, row_id, pid AS payload_id FROM ({SCOPED_EVENTS_SQL})
WHERE op_n IN ('insert', 'update', 'delete') AND pid IS NOT NULL AND row_id IS DISTINCT FROM pid
"""
