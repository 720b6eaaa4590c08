"""Behaviour of accounts and tables in the change log: rate anomalies, automation, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.columns import op_name, utc_day
from changelake.operators.changes import APPLIED_OPS, distinct_events, scope_changes
from changelake.operators.ddl import ddl_columns
from changelake.operators.ordered import with_neighbour
from changelake.plans.data import change_events, user_snapshot
from changelake.schemas import USER_COLUMNS, USERS_DB, USERS_TABLE


def _utc_hour_of_day(ts: str) -> F.Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)) / F.lit(3_600_000_000))


def _applied_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = scope_changes(change_events(spark, data_dir)).withColumn("op", op_name("op"))
    ev = ev.where(F.col("op").isin(*APPLIED_OPS) & F.col("row_id").isNotNull())
    return distinct_events(ev, ["seq", "ts", "row_id", "op"])


def change_rate_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 4.0,
                          population_factor: float = 3.0, min_changes: int = 5) -> DataFrame:
    """Account-days whose change count departs from the account's own normal rate or the population's.

    Own rate: the day's count against the account's mean and standard
    deviation over every day of the log (days without changes count as 0;
    the deviation is floored at 1), flagged at ``z_threshold``. Population
    rate: the day's count against the 99th percentile of all account-day
    counts, flagged at ``population_factor`` times it, which catches accounts
    that are scripted every day and so look normal against themselves.
    Only days with at least ``min_changes`` changes are reported.
    """
    ev = _applied_events(spark, data_dir)
    daily = ev.groupBy(F.col("row_id").alias("id"), utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"))
    n_days = ev.select(F.greatest(F.datediff(F.max(utc_day("ts")), F.min(utc_day("ts"))) + 1,
                                  F.lit(1))).scalar()
    base = daily.groupBy("id").agg(F.sum("n_changes").alias("_s"),
                                   F.sum(F.col("n_changes") * F.col("n_changes")).alias("_ss"))
    base = base.select("id", (F.col("_s") / n_days).alias("own_mean"),
                       F.sqrt(F.greatest(F.col("_ss") / n_days - F.pow(F.col("_s") / n_days, 2),
                                         F.lit(0.0))).alias("own_std"))
    p99 = daily.select(F.percentile_approx("n_changes", 0.99, 10000).cast("double")).scalar()
    z_own = (F.col("n_changes") - F.col("own_mean")) / F.greatest(F.col("own_std"), F.lit(1.0))
    ratio = F.col("n_changes") / F.greatest(p99, F.lit(1.0))
    out = daily.join(base, "id").select(
        "id", "day", "n_changes", "own_mean", "own_std", z_own.alias("z_own"),
        p99.alias("population_p99"), ratio.alias("population_ratio"))
    reason = F.concat_ws(",", F.when(F.col("z_own") >= z_threshold, F.lit("own_rate")),
                         F.when(F.col("population_ratio") >= population_factor, F.lit("population_rate")))
    return (out.withColumn("reason", reason)
            .where((F.col("reason") != "") & (F.col("n_changes") >= min_changes)))


def automated_account_detection(spark: SparkSession, data_dir: str,
                                threshold: float = 0.6) -> DataFrame:
    """Score each user row in [0, 1] for being driven by a script, from its change history.

    Signals: change rate (changes per active day, saturating at 100), the
    regularity of the gaps between changes (a low coefficient of variation),
    the share of changes made at night (00:00-05:59 UTC), and the share of
    updates among them. Gaps come from a skew-safe ``lag`` per row, so one
    constantly updated account does not land in a single task. Rows of the
    snapshot with no changes score 0.
    """
    ev = _applied_events(spark, data_dir).select(F.col("row_id").alias("id"), "seq", "ts", "op")
    gaps = with_neighbour(ev, "id", "seq", F.col("ts"), "_prev_ts", "prev")
    gap = F.greatest(F.unix_micros("ts") - F.unix_micros("_prev_ts"), F.lit(0)) / F.lit(1e6)
    feats = gaps.withColumn("_gap", gap).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("op") == "update", 1)).alias("_n_upd"),
        F.count(F.when(_utc_hour_of_day("ts") < 6, 1)).alias("_n_night"),
        F.count_distinct(utc_day("ts")).alias("active_days"),
        F.avg("_gap").alias("_gap_mean"), F.stddev_pop("_gap").alias("_gap_std"))
    rate = F.col("n_changes") / F.col("active_days")
    cv = F.col("_gap_std") / F.greatest(F.col("_gap_mean"), F.lit(1e-9))
    scored = feats.select(
        "id", "n_changes", "active_days", rate.alias("changes_per_day"),
        F.when(F.col("n_changes") >= 3, cv).alias("gap_cv"),
        (F.col("_n_night") / F.col("n_changes")).alias("night_share"),
        (F.col("_n_upd") / F.col("n_changes")).alias("update_share"))
    rate_score = F.least(F.log10(F.lit(1.0) + F.col("changes_per_day")) / F.lit(2.0), F.lit(1.0))
    regular = F.coalesce(F.greatest(F.lit(0.0), F.lit(1.0) - F.col("gap_cv")), F.lit(0.0))
    score = (0.45 * rate_score + 0.25 * regular + 0.15 * F.col("night_share")
             + 0.15 * F.col("update_share"))
    scored = scored.withColumn("score", F.round(score, 4))
    users = user_snapshot(spark, data_dir).select("id")
    allrows = users.join(scored, "id", "full_outer").select(
        "id", F.coalesce("n_changes", F.lit(0)).alias("n_changes"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
        F.coalesce("changes_per_day", F.lit(0.0)).alias("changes_per_day"), "gap_cv",
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.coalesce("update_share", F.lit(0.0)).alias("update_share"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
    return allrows.withColumn("is_automated", F.col("score") >= F.lit(threshold))


def schema_drift_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each table as the log reveals them, and how the replica should adapt.

    Sources of evidence: ``ALTER TABLE`` statements in ddl events (see
    ``ddl_columns``), and the keys of JSON-object payloads of insert and update
    events; only the key names are shuffled, not the payloads.
    One row per (db, tbl, column): when it was first and last seen, in how many
    payloads, the ddl that added or dropped it, and ``status``. For the
    replicated table (people.users): ``known`` (in its schema and seen),
    ``unused`` (in the schema, never seen), ``added`` (new, seen in payloads or
    added by ddl) or ``dropped``; other tables' columns are ``observed`` (or
    ``dropped``). ``in_replica`` says whether the replica should carry the
    column; ``adapt_replica_columns`` applies that to a replica table.
    """
    ev = change_events(spark, data_dir).withColumn("op", op_name("op"))
    ddl = ddl_columns(distinct_events(ev.where(F.col("op") == "ddl"), ["seq", "db", "stmt"]))
    ddl_cols = ddl.groupBy("db", "tbl", "column").agg(
        F.min(F.when(F.col("action") == "add", F.col("seq"))).alias("added_seq"),
        F.max(F.when(F.col("action") == "drop", F.col("seq"))).alias("dropped_seq"),
        F.max(F.when(F.col("action") == "add", F.col("seq"))).alias("last_added_seq"),
        F.max_by("ddl_type", F.when(F.col("ddl_type").isNotNull(), F.col("seq"))).alias("ddl_type"))
    names = ev.where(F.col("op").isin("insert", "update")).withColumn("names", F.json_object_keys("payload"))
    keyed = distinct_events(names, ["seq", "db", "tbl", "names"]).select(
        "db", "tbl", "seq", F.explode("names").alias("column"))
    seen = keyed.groupBy("db", "tbl", "column").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))
    users_cols = spark.createDataFrame([(c,) for c in ["id", *USER_COLUMNS]], "column STRING").select(
        F.lit("people").alias("db"), F.lit("users").alias("tbl"), "column", F.lit(True).alias("in_schema"))
    j = (seen.join(ddl_cols, ["db", "tbl", "column"], "full_outer")
         .join(users_cols, ["db", "tbl", "column"], "full_outer"))
    in_schema = F.coalesce(F.col("in_schema"), F.lit(False))
    dropped = F.col("dropped_seq").isNotNull() & (
        F.col("last_added_seq").isNull() | (F.col("dropped_seq") > F.col("last_added_seq")))
    tracked = (F.col("db") == USERS_DB) & (F.col("tbl") == USERS_TABLE)
    status = (F.when(dropped, F.lit("dropped"))
              .when(~tracked, F.lit("observed"))
              .when(in_schema & F.col("n_payloads").isNotNull(), F.lit("known"))
              .when(in_schema, F.lit("unused"))
              .otherwise(F.lit("added")))
    return j.select(
        "db", "tbl", "column", status.alias("status"),
        F.coalesce("n_payloads", F.lit(0)).cast("long").alias("n_payloads"), "first_seq", "last_seq",
        "added_seq", "dropped_seq", "ddl_type",
        (tracked & status.isin("known", "added")).alias("in_replica"))


def adapt_replica_columns(spark: SparkSession, table: str, drift: DataFrame) -> list[str]:
    """Add to ``table`` every column the drift report says the replica should carry.

    New columns are nullable text (payload values decode as text); existing
    columns are left alone. Returns the names added. Only the report's rows
    for columns to carry reach the driver: one per column of the table.
    """
    have = {c.lower() for c in spark.table(table).columns}
    wanted = [r["column"] for r in drift.where(F.col("in_replica")).select("column").collect()]
    new = sorted({c for c in wanted if c.lower() not in have})
    if new:
        cols = ", ".join(f"`{c}` STRING" for c in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return new
