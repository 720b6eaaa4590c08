"""Laws of the jobs that tidy the log, the replica and the archive."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from changelake.streaming import erasable


def _stored_text(root):
    """All that the files below a folder hold, as text."""
    found = []
    for path in glob.glob(f"{root}/**/*", recursive=True):
        if path.endswith(".parquet"):
            found.append(str(pq.read_table(path, partitioning=None).to_pylist()))
        elif os.path.isfile(path):
            with open(path, "rb") as f:
                found.append(f.read().decode(errors="replace"))
    return "\n".join(found)


def test_user_inserted_again_stays_readable(spark):
    # Made-up events: user 1 is deleted and comes back; the deletion arrives last.
    root = tempfile.mkdtemp(prefix="upkeep-test-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS erasable_small LOCATION '{root}/db'")
    tables = erasable.ErasableTables(*(f"erasable_small.{t}" for t in ("replica", "archive", "user_keys")))
    erasable.ensure_tables(spark, tables, f"{root}/data", f"{root}/keys")
    schema = "seq long, ts timestamp, op string, row_id long, payload string"
    batches = [[(1, None, "insert", 1, '{"id":1,"city":"Rome"}'), (9, None, "insert", 1, '{"id":1,"city":"Oslo"}'),
                (2, None, "Insert", 2, '{"id":2,"city":null}'), (3, None, "update", 2, '{"id":2,"ci')],
               [(5, None, "delete", 1, '{"id":1}'), (6, None, "ddl", None, None)]]
    for number in (0, 1, 1):
        erasable.store_batch(spark.createDataFrame(batches[number], schema), tables, f"made up/{number}")
    assert "Rome" not in _stored_text(root) and "Oslo" not in _stored_text(root)
    erasable.erase_deleted(spark, tables, f"{root}/keys/1")
    got = {r.seq: (r.id, r.erased, r.city) for r in erasable.read_replica(spark, tables).collect()}
    assert got == {1: (1, True, None), 9: (1, False, "Oslo"), 2: (2, False, None)}
    assert {r.seq: r.payload for r in erasable.read_archive(spark, tables).collect()} == {3: '{"id":2,"ci', 5: None, 6: None}
