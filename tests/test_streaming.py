"""Streaming laws: results do not depend on how events are split into files or batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.operators.changes import distinct_events, failure_log, replica_rows, scope_changes
from changelake.plans.data import change_events
from changelake.schemas import FAILURE_SCHEMA, REPLICA_SCHEMA, USER_COLUMNS
from changelake.streaming import jobs
from tests.helpers import spark_rows


def _land(spark, events, folder, parts, seed):
    """Write the events as ``parts`` files in random order (copies may land in different files)."""
    (events.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts)
     .write.mode("append").parquet(folder))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_replica_and_failures_match_batch_however_split(spark, sf0001, scratch):
    events = change_events(spark, sf0001)
    batch = distinct_events(scope_changes(events))
    landing = f"{scratch}/landing"
    _land(spark, events, landing, 6, 1)
    for q in jobs.replicate(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=2):
        q.awaitTermination()
    replica = spark.read.schema(REPLICA_SCHEMA).json(f"{scratch}/out/replica")
    failures = spark.read.schema(FAILURE_SCHEMA).parquet(f"{scratch}/out/failures")
    assert spark_rows(replica) == spark_rows(replica_rows(batch))
    assert spark_rows(failures) == spark_rows(failure_log(batch))


def test_restart_reads_only_new_files_exactly_once(spark, sf0001, scratch):
    events = change_events(spark, sf0001)
    halves = events.randomSplit([0.5, 0.5], seed=5)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for part in halves + [events.limit(50)]:  # the last round only redelivers old events
        _land(spark, part, landing, 3, 2)
        for q in jobs.replicate(spark, landing, out, ck):
            q.awaitTermination()
    replica = spark.read.schema(REPLICA_SCHEMA).json(f"{out}/replica")
    assert spark_rows(replica) == spark_rows(replica_rows(distinct_events(scope_changes(events))))


def test_table_stream_refuses_non_empty_table_on_first_start(spark, sf0001, scratch):
    from changelake.schemas import REPLICA_SCHEMA as schema
    from changelake.sinks.tables import append_table, ensure_table
    name = f"busy_{os.getpid()}"
    ensure_table(spark, name, schema, f"{scratch}/t")
    append_table(spark.createDataFrame([(1, 1, *[None] * len(USER_COLUMNS))], schema), name)
    with pytest.raises(ValueError):
        jobs.replicate_to_table(spark, sf0001, name, f"{scratch}/t", f"{scratch}/ck",
                                file_glob="change_events.parquet")


def test_streams_keep_their_state_on_disk(spark, sf0001, scratch):
    jobs.dedupe_events(spark, sf0001, f"{scratch}/out", f"{scratch}/ck",
                       file_glob="change_events.parquet").awaitTermination()
    offsets = spark.read.text(f"{scratch}/ck/offsets/*").where(F.col("value").contains("RocksDBStateStoreProvider"))
    assert offsets.count() > 0
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")


def test_state_has_no_more_parts_than_the_cores_can_use(spark, sf0001, scratch):
    setting, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    _land(spark, change_events(spark, sf0001), f"{scratch}/landing", 2, 3)
    before, wanted = spark.conf.get(setting), {4 * cores: 2 * cores, 1: 1}
    try:
        for number, parts in wanted.items():
            spark.conf.set(setting, number)
            jobs.dedupe_events(spark, f"{scratch}/landing", f"{scratch}/out-{number}", f"{scratch}/ck-{number}").awaitTermination()
            assert spark.conf.get(setting) == str(number)
            assert len([name for name in os.listdir(f"{scratch}/ck-{number}/state/0") if name.isdigit()]) == parts
    finally:
        spark.conf.set(setting, before)


def test_bounded_redelivery_state(spark, sf0001, scratch):
    from changelake.operators.changes import distinct_events as dedupe
    events = change_events(spark, sf0001)
    _land(spark, events, f"{scratch}/landing", 3, 9)
    stream = jobs.change_stream(spark, f"{scratch}/landing")
    q = (dedupe(stream, redelivery_horizon="30 days").writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("seq").distinct().count() == events.select("seq").distinct().count()


def test_change_log_read_as_stream_equals_batch(spark, sf0001, scratch):
    from changelake.sources.changes import read_changes
    stream = read_changes(spark, sf0001, streaming=True, file_glob="change_events.parquet")
    (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
     .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
     .awaitTermination())
    got = spark.read.schema(stream.schema).parquet(f"{scratch}/out")
    assert spark_rows(got) == spark_rows(read_changes(spark, os.path.join(sf0001, "change_events.parquet")))


def test_replica_masks_fields_in_flight(spark, sf0001, scratch):
    rules = {"password": "drop", "email": "email_sha256"}
    for q in jobs.replicate(spark, sf0001, f"{scratch}/out", f"{scratch}/ck",
                            file_glob="change_events.parquet", field_rules=rules):
        q.awaitTermination()
    got = spark.read.schema(REPLICA_SCHEMA).json(f"{scratch}/out/replica")
    assert got.where(F.col("password").isNotNull()).count() == 0
    assert got.where(F.col("email").isNotNull() & ~F.col("email").rlike("^[0-9a-f]{64}$")).count() == 0
    assert got.count() == replica_rows(distinct_events(scope_changes(change_events(spark, sf0001)))).count()
