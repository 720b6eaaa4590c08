"""Tables with several writers: named loads, and versions that are committed once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from changelake.plans.data import change_log_source, staged_users
from changelake.plans.lake import compact_table
from changelake.schemas import LAKE_SCHEMA, REPLICA_SCHEMA
from changelake.sinks.tables import append_loads, append_once, append_table, ensure_table
from changelake.streaming import jobs
from changelake.workspace import unique_name

COUNTS = jobs.COUNTRY_COUNTS_SCHEMA


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feeds-test-")


def test_batch_and_stream_appends_are_all_read(spark, sf0001, scratch):
    table = ensure_table(spark, unique_name("fed"), LAKE_SCHEMA, f"{scratch}/t")
    staged = staged_users(spark, sf0001)
    staged.repartition(4).write.parquet(f"{scratch}/staging")
    n = staged.count()

    def stream():
        jobs.append_new_staging(spark, f"{scratch}/staging", table, f"{scratch}/t", f"{scratch}/ck").awaitTermination()
        return spark.table(table).count()

    append_table(staged, table)
    assert stream() == 2 * n
    append_table(staged.limit(5), table)
    assert spark.table(table).count() == 2 * n + 5
    assert stream() == 2 * n + 5
    staged.limit(3).write.mode("append").parquet(f"{scratch}/staging")
    assert stream() == 2 * n + 8
    assert append_once(staged, table, "again") and not append_once(staged.limit(1), table, "again")
    assert spark.table(table).count() == 3 * n + 8


def test_rows_appended_after_replication_are_read(spark, sf0001, scratch):
    source, glob = change_log_source(sf0001)
    table = unique_name("replica")
    jobs.replicate_to_table(spark, source, table, f"{scratch}/t", f"{scratch}/ck", file_glob=glob).awaitTermination()
    replica = spark.table(table)
    n = replica.count()
    extra = spark.createDataFrame(replica.limit(4).collect(), REPLICA_SCHEMA)
    append_table(extra, table)
    assert n > 0 and spark.table(table).count() == n + 4


def test_loads_are_remembered_after_compaction(spark, scratch):
    table = ensure_table(spark, unique_name("compacted"), COUNTS, f"{scratch}/t")
    rows = spark.createDataFrame([("a", 1), ("a", 1)], COUNTS)
    assert append_once(rows, table, "one/0")
    for i in range(2):
        compact_table(spark, table, f"{scratch}/t{i}")
        assert not append_once(rows, table, "one/0") and spark.table(table).count() == i + 1
        assert append_once(rows.limit(1), table, f"two/{i}") and spark.table(table).count() == i + 2
        append_once(spark.createDataFrame([(f"b{i}", 1)], COUNTS), table, f"three/{i}")


def test_several_loads_in_one_write(spark, scratch):
    table = ensure_table(spark, unique_name("several"), COUNTS, f"{scratch}/t")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], COUNTS)
    assert append_once(rows.where("country = 'b'"), table, "b")
    for _ in range(2):
        append_loads(rows, table, F.col("country"), ["a", "b", "none"])
        assert sorted(map(tuple, spark.table(table).collect())) == [("a", 1), ("a", 1), ("b", 2)]
    for name in ("a", "none"):
        assert not append_once(rows, table, name)
    append_loads(rows, table, F.col("country"), ["c"])
    assert spark.table(table).count() == 4


def test_an_interrupted_load_shows_nothing(spark, scratch):
    table = ensure_table(spark, unique_name("half"), COUNTS, f"{scratch}/t")
    bad = spark.createDataFrame([("a", 1), ("b", 2)], COUNTS).withColumn(
        "n_users", F.when(F.col("country") == "b", F.raise_error(F.lit("stopped"))).otherwise(F.col("n_users")))
    with pytest.raises(Exception, match="stopped"):
        append_once(bad.repartition(2), table, "one")
    assert spark.table(table).count() == 0
    assert append_once(spark.createDataFrame([("a", 1)], COUNTS), table, "one") and spark.table(table).count() == 1
