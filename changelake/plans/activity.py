"""Active users over any set of days, estimated from one small stored summary for each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.columns import op_name, utc_day
from changelake.operators.changes import APPLIED_OPS, scope_changes
from changelake.plans.data import change_events
from changelake.workspace import new_run_dir

# Log2 of the entries of a sketch: at most 128 KB a day, and errors of about 0.8% for a union.
SKETCH_SIZE = 14


def daily_summaries(changes: DataFrame) -> DataFrame:
    """``day`` (UTC) and a theta ``sketch`` of the row ids that in-scope events change on it.

    A sketch holds no more for events that come twice, so copies need not be removed.
    """
    events = scope_changes(changes).where(op_name("op").isin(*APPLIED_OPS) & F.col("row_id").isNotNull())
    return events.groupBy(utc_day("ts").alias("day")).agg(F.theta_sketch_agg("row_id", SKETCH_SIZE).alias("sketch"))


def users_in(summaries: DataFrame, days: Column) -> float:
    """Estimate of the different users who were active on any of the days for which ``days`` is true."""
    both = summaries.where(days).agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
    return float(both.select(F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0))).first()[0])


def weekly_activity(summaries: DataFrame) -> DataFrame:
    """For each day: users active in the seven days up to it, and those of them active in the seven before.

    Every summary is handed on to the fourteen days that it counts for.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(13)))
    weeks = (summaries.select("day", "sketch", ahead.alias("ahead"))
             .select(F.date_add("day", F.col("ahead")).alias("day"), "sketch", (F.col("ahead") < 7).alias("this_week"))
             .groupBy("day").agg(*(F.theta_union_agg(F.when(F.col("this_week") == this, F.col("sketch")), SKETCH_SIZE).alias(name)
                                   for name, this in (("active", True), ("before", False)))))
    returning = F.theta_sketch_estimate(F.theta_intersection("active", "before"))
    return (weeks.join(summaries.select("day"), "day", "left_semi")
            .select("day", F.theta_sketch_estimate("active").cast("double").alias("active_est"),
                    F.coalesce(returning, F.lit(0)).cast("double").alias("returning_est")))


def weekly_active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active and returning users for each day with events, from stored daily summaries alone."""
    path = f"{new_run_dir(spark, 'activity')}/days"
    daily_summaries(change_events(spark, data_dir)).write.parquet(path)
    return weekly_activity(spark.read.parquet(path))
