"""Laws of keyed loads, live counts, stored summaries and lookups."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.columns import utc_day
from changelake.operators.changes import APPLIED_OPS, scope_changes
from changelake.plans import activity, keyed, lookups
from changelake.plans.data import change_events, staged_users, user_snapshot
from changelake.schemas import LAKE_SCHEMA, USER_COLUMNS
from changelake.sinks.tables import ensure_table
from changelake.workspace import unique_name
from tests.helpers import spark_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyed-test-")


def test_stored_users_are_not_moved_for_the_check(spark, sf0001, scratch):
    table = unique_name("keyed")
    keyed.add_keyed(user_snapshot(spark, sf0001), table, f"{scratch}/t")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        staged = staged_users(spark, sf0001)
        plan = keyed.check_keys(staged, spark.table(table))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :+-"))
    above = []
    for line in reversed(lines[:scan]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            above.append(line)
            depth = own
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not [line for line in above[:join] if "Exchange" in line]


def test_refused_rows_and_repeated_loads(spark, scratch):
    # Made-up rows: id and title.
    def rows(*pairs):
        return spark.createDataFrame([(i, t, *[None] * (len(USER_COLUMNS) - 1)) for i, t in pairs], LAKE_SCHEMA)

    table, refused = unique_name("keyed"), unique_name("refused")
    ensure_table(spark, refused, keyed.REFUSED_SCHEMA, f"{scratch}/refused")
    keyed.add_keyed(rows((1, "a")).withColumn("batch_id", F.lit(None).cast("string")), table, f"{scratch}/t")
    batches = {"b1": rows((1, "x"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "n")), "b2": rows((3, "e"), (2, "f"))}
    for _ in range(2):
        for name, batch in batches.items():
            keyed.load_batch(batch, name, table, f"{scratch}/t", refused)
        assert {tuple(r) for r in spark.table(table).select("id", "title", "batch_id").collect()} == {
            (1, "a", None), (2, "b", "b1"), (3, "e", "b2")}
        assert sorted((r.batch_id, r.reason, r.title) for r in spark.table(refused).collect()) == [
            ("b1", "exists", "x"), ("b1", "null", "n"), ("b1", "repeated", "c"), ("b1", "repeated", "d"), ("b2", "exists", "f")]


def test_many_batches_take_few_loads(spark, scratch, monkeypatch):
    # Made-up rows: batch, id and title. Every id comes in several batches, in some with two titles.
    staged = [(f"b{b:02}", i, f"{b % 7}{copy}") for b in range(20) for i in range(b % 3, 30, 3) for copy in range(1 + (b + i) % 2)]
    rest = [None] * (len(USER_COLUMNS) - 1)
    stored = spark.createDataFrame([(i, "old", *rest) for i in (3, 7)], LAKE_SCHEMA)
    stored.write.parquet(f"{scratch}/user_snapshot.parquet")
    batches = spark.createDataFrame([(i, t, *rest, b) for b, i, t in [*staged, ("b05", None, "n")]],
                                    T.StructType([*LAKE_SCHEMA.fields, T.StructField("batch_id", T.StringType())]))
    batches.write.parquet(f"{scratch}/staged_users.parquet")
    want = {3: ("old", None), 7: ("old", None)}
    for name in sorted({b for b, *_ in staged}):
        own = [(i, t) for b, i, t in staged if b == name]
        want |= {i: (t, name) for i, t in own if i not in want and sum(i == other for other, _ in own) == 1}
    writes, add = [], keyed.add_keyed
    monkeypatch.setattr(keyed, "add_keyed", lambda *args: (writes.append(1), add(*args)))
    got = keyed.load_staging_with_key_check(spark, scratch).select("id", "title", "batch_id").collect()
    assert len(got) == len(want) and {r.id: (r.title, r.batch_id) for r in got} == want
    assert 3 <= len(writes) <= 1 + keyed.MAX_LOADS


def test_weekly_estimates_are_close(spark, sf001):
    got = {r.day: r for r in activity.weekly_active_users_estimate(spark, sf001).collect()}
    events = scope_changes(change_events(spark, sf001)).where(F.lower(F.trim("op")).isin(*APPLIED_OPS)).where("row_id is not null")
    days = events.select(utc_day("ts").alias("day"), "row_id").distinct().toPandas()
    days["day"] = pd.to_datetime(days.day)
    assert set(got) == {d.date() for d in days.day}
    for day, r in got.items():
        age = (pd.Timestamp(day) - days.day).dt.days
        active, before = set(days.row_id[(age >= 0) & (age < 7)]), set(days.row_id[(age >= 7) & (age < 14)])
        assert abs(r.active_est - len(active)) <= 0.05 * len(active)
        assert abs(r.returning_est - len(active & before)) <= 0.05 * len(active | before)
    summaries = activity.daily_summaries(change_events(spark, sf001))
    exact = days.row_id[days.day.dt.dayofweek < 2].nunique()
    assert abs(activity.users_in(summaries, F.weekday("day") < 2) - exact) <= 0.05 * exact
    assert activity.users_in(summaries, F.lit(False)) == 0


def test_lookups_read_a_part_of_the_table(spark, sf001, scratch):
    users = user_snapshot(spark, sf001)
    rows = lookups.store_users_for_lookups(spark, sf001).toPandas()
    for kind, own in rows.groupby("lookup"):
        assert own.n_users.sum() == users.count() and own.files_total.iloc[0] >= 16
        assert own.files_read.mean() <= own.files_total.iloc[0] / 3
    lookups.store_for_lookups(users, scratch)
    assert spark_rows(spark.read.schema(LAKE_SCHEMA).parquet(f"{scratch}/users")) == spark_rows(users)
    for by, value in lookups.lookup_values().items():
        for wanted in [r[0] for r in users.select(value).distinct().limit(3).collect()] + [None]:
            assert spark_rows(lookups.look_up(spark, scratch, by, wanted)) == spark_rows(users.where(value.eqNullSafe(F.lit(wanted))))
