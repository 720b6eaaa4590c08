"""Changes applied commit by commit, although events of a commit may arrive in several files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.operators.changes import keyed_changes
from changelake.operators.ordered import DEFAULT_PIECE_ROWS, join_unique, with_running_sum
from changelake.operators.partitioning import broadcast_if_small


def committed(changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every log position once: ``seq``, its commit's ``xid``, ``commit_seq``, event_file and arrived_at.

    ``commit_seq`` is the highest position of the commit, which sets the order of commits. A
    position without an xid, or without an arrival, is a commit of its own.
    """
    events = changes.select("seq").distinct().join(arrivals.select("seq", "xid", "event_file", "arrived_at"), "seq", "left")
    ends = events.where("xid is not null").groupBy("xid").agg(F.max("seq").alias("_end"))
    return (join_unique(events, ends, "xid", "left")
            .select("seq", "xid", F.coalesce("_end", "seq").alias("commit_seq"), "event_file", "arrived_at"))


def spread_commits(events: DataFrame) -> DataFrame:
    """Commits whose events (``committed``) came in two or more files."""
    return (events.where("xid is not null").groupBy("xid")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("n_events"),
                 F.count_distinct("event_file").alias("n_files"), F.max("arrived_at").alias("complete_at"))
            .where("n_files > 1"))


def rows_after(ends: DataFrame, existing: DataFrame, changes: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """The rows that a table has after each commit in ``ends``: ``commit_seq`` and ``n_rows``.

    ``existing`` has the ids before the first commit, ``changes`` the columns of ``keyed_changes``
    and commit_seq. A commit shows an id as its last event leaves it; later commits with older
    events for the id change nothing. Ids that are never deleted, however often they change,
    are only looked at for their first commit.
    """
    last = (changes.groupBy("id", "commit_seq").agg(F.max(F.struct("seq", (F.col("op") != "delete").alias("there"))).alias("event")))
    before = existing.select("id", F.lit(1).alias("known"))
    deleted = last.where(~F.col("event.there")).select("id").distinct()
    always = (last.join(deleted, "id", "left_anti").groupBy("id").agg(F.min("commit_seq").alias("commit_seq"))
              .join(before, "id", "left_anti").select("commit_seq", F.lit(1).alias("change")))
    earlier = Window.partitionBy("id").orderBy("commit_seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = (last.join(deleted, "id", "left_semi").join(before, "id", "left")
             .withColumn("was", F.max("event").over(earlier)))
    was_there = F.coalesce(F.col("was.there").cast("int"), "known", F.lit(0))
    sometimes = (steps.where("was is null or event.seq > was.seq")
                 .select("commit_seq", (F.col("event.there").cast("int") - was_there).alias("change")))
    asked = ends.select("commit_seq", F.lit(0).alias("change"), F.lit(True).alias("asked"))
    changed = (always.unionByName(sometimes).withColumn("asked", F.lit(False)).unionByName(asked)
               .groupBy("commit_seq").agg(F.sum("change").alias("change"), F.bool_or("asked").alias("asked")))
    return (with_running_sum(changed, "commit_seq", "change", "sum", piece_rows).where("asked")
            .select("commit_seq", (F.col("sum") + existing.count()).alias("n_rows")))


def changes_by_commit(changes: DataFrame, events: DataFrame) -> DataFrame:
    """In-scope changes as ``id``, ``seq`` and ``op``, with the ``commit_seq`` of ``committed`` events."""
    return keyed_changes(changes).select("id", "seq", "op").join(events.select("seq", "commit_seq"), "seq")


def changes_of_commits(changes: DataFrame, events: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """The ``changes`` whose commits end behind position ``after`` and not behind ``upto``.

    Nearly all of them lie between these positions themselves and are read from there. Only events
    of commits that reach across an end are looked up, so the payloads are not shuffled for it.
    """
    def between(position: str) -> Column:
        behind = F.lit(True) if after is None else F.col(position) > after
        return behind if upto is None else behind & (F.col(position) <= upto)

    inside = between("commit_seq")
    across = events.where(inside != between("seq")).select("seq", inside.alias("_inside"))
    first = across.agg(F.min("seq")).first()[0]
    if first is None:
        return changes.where(between("seq"))
    if after is not None:
        changes = changes.where(F.col("seq") >= min(first, after))
    return (changes.join(broadcast_if_small(across), "seq", "left")
            .where(F.coalesce("_inside", between("seq"))).drop("_inside"))
