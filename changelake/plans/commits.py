"""Jobs that take commits as the unit of change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import commits, state as st
from changelake.operators.changes import keyed_changes, scope_changes
from changelake.plans.changelog import SCOPED_EVENTS_SQL
from changelake.plans.data import change_events, event_arrivals, user_snapshot
from changelake.streaming.jobs import STATE_SCHEMA
from changelake.streaming.versioned import VersionedTable
from changelake.workspace import new_run_dir


def replay_commits(spark: SparkSession, data_dir: str, users: VersionedTable, rounds: int = 4) -> tuple[DataFrame, DataFrame]:
    """Move ``users`` from the snapshot on, some whole commits at a time.

    Returns all events, and the changes of users, with their commits.

    Commits go in order of their last log position. Whatever version of the table is read, it has
    all of a commit or nothing.
    """
    path = new_run_dir(spark, "commits")
    commits.committed(change_events(spark, data_dir), event_arrivals(spark, data_dir)).write.parquet(f"{path}/events")
    events = spark.read.parquet(f"{path}/events")
    log = scope_changes(change_events(spark, data_dir))
    commits.changes_by_commit(log, events).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    users.change(st.snapshot_state(user_snapshot(spark, data_dir)), lambda _, new: new, "snapshot", 0)
    shares = [i / rounds for i in range(1, rounds)]
    cuts = events.agg(F.percentile_approx("commit_seq", shares)).first()[0] or []
    for number, (after, upto) in enumerate(zip([None, *cuts], [*cuts, None])):
        own = commits.changes_of_commits(log, events, after, upto)
        users.change(keyed_changes(own), st.apply_changes, "commits", number)
    return events, changes


def replay_commit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits whose events came in several files, each with the number of users after it."""
    users = VersionedTable(spark, f"{new_run_dir(spark, 'replay')}/users", STATE_SCHEMA, ["id"])
    events, changes = replay_commits(spark, data_dir, users)
    spread = commits.spread_commits(events).withColumn("commit_seq", F.col("last_seq"))
    counts = commits.rows_after(spread, user_snapshot(spark, data_dir).select("id"), changes)
    return spread.join(counts, "commit_seq").select(
        "xid", "first_seq", "last_seq", "n_events", "n_files", "complete_at", F.col("n_rows").alias("n_users"))


REPLAYED_COMMITS_SQL = f"""
WITH e AS (SELECT DISTINCT seq, xid, event_file, arrived_at FROM change_events LEFT JOIN event_arrivals USING (seq)),
     c AS (SELECT xid, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_events,
                  count(DISTINCT event_file) AS n_files, max(arrived_at) AS complete_at FROM e WHERE xid IS NOT NULL GROUP BY xid),
     a AS (SELECT pid AS id, seq, op_n, coalesce(last_seq, seq) AS pos FROM ({SCOPED_EVENTS_SQL}) JOIN e USING (seq)
           LEFT JOIN c USING (xid) WHERE pid IS NOT NULL AND op_n IN ('insert', 'update', 'delete')
           UNION ALL SELECT id, -1, 'snapshot', -1 FROM user_snapshot),
     n AS (SELECT xid, id, arg_max(op_n, seq) AS op FROM a JOIN (SELECT xid, last_seq FROM c WHERE n_files > 1) ON pos <= last_seq
           GROUP BY ALL)
SELECT c.*, (SELECT count(*) FROM n WHERE n.xid = c.xid AND op <> 'delete') AS n_users FROM c WHERE n_files > 1
"""
