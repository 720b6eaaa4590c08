"""Approximate and behavioural reports, checked against exact answers on the tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from changelake.operators.graph import connected_components
from changelake.plans import behaviour, changelog, users


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("change_events", "user_snapshot", "user_docs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t + '.parquet')}'")
    return con.execute(sql).fetchall()


def test_approx_changed_users_per_day(spark, sf001):
    exact = dict(_duck(sf001, """
        SELECT CAST(ts AS DATE), count(DISTINCT row_id) FROM change_events
        WHERE db = 'people' AND tbl = 'users' AND lower(trim(op)) IN ('insert', 'update', 'delete')
          AND row_id IS NOT NULL GROUP BY 1"""))
    got = {r.day: r.n_users_est for r in changelog.approx_changed_users_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_emails(spark, sf001):
    exact = dict(_duck(sf001, """SELECT location.country, count(DISTINCT lower(trim(email)))
                                 FROM user_docs GROUP BY 1"""))
    got = {r.country: r.n_emails_est for r in users.approx_distinct_emails_per_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quantiles_within_rank_error(spark, sf001):
    counts = sorted(n for (n,) in _duck(sf001, """
        SELECT count(DISTINCT seq) FROM change_events WHERE db = 'people' AND tbl = 'users'
          AND lower(trim(op)) IN ('insert', 'update', 'delete') AND row_id IS NOT NULL GROUP BY row_id"""))
    m = len(counts)
    for r in changelog.approx_events_per_user_quantiles(spark, sf001).collect():
        assert r.value in counts
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        target = r.q * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_heavy_rows_bounds(spark, sf001):
    rows = _duck(sf001, """SELECT db, tbl, row_id, count(DISTINCT seq) FROM change_events
                           WHERE row_id IS NOT NULL GROUP BY ALL""")
    total = sum(r[3] for r in rows)
    got = {(r.db, r.tbl, r.row_id): r.n_events_est for r in changelog.approx_heavy_rows(spark, sf001).collect()}
    exact = {(a, b, c): n for a, b, c, n in rows}
    assert all(k in got for k, n in exact.items() if n >= 0.01 * total)
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_sample_sizes_per_country(spark, sf001):
    sizes = dict(_duck(sf001, "SELECT country, count(*) FROM user_snapshot GROUP BY 1"))
    got = defaultdict(int)
    sample = users.sample_users_by_country(spark, sf001).collect()
    assert len({r.id for r in sample}) == len(sample)
    for r in sample:
        got[r.country] += 1
    for c, n in sizes.items():
        assert abs(got[c] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = defaultdict(list)
    for node, key in pairs:
        by_key[key].append(node)
        find(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(n, f"k{rng.randrange(300)}") for n in range(400)]
    pairs += [(n, "hot") for n in range(0, 400, 9)]          # one key shared by many nodes
    pairs += [(n, f"chain{n // 2}") for n in range(400, 460)]  # a long chain
    pairs += [(n + 1, f"chain{n // 2}") for n in range(400, 460, 2)]
    df = spark.createDataFrame(pairs, "doc_id BIGINT, key STRING")
    want = _union_find(pairs)
    for hot_rows in (10**6, 20):
        got = {r.doc_id: r.component for r in connected_components(df, hot_rows=hot_rows).collect()}
        assert got == want


def test_identity_clusters_are_components(spark, odd):
    got = {r.doc_id: r.cluster_id for r in users.identity_clusters(spark, odd).collect()}
    edges = users.identity_edges(spark.read.parquet(os.path.join(odd, "user_docs.parquet")))
    pairs = [(r.doc_id, r.key) for r in edges.collect()]
    comp = _union_find(pairs)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert got == {n: c for n, c in comp.items() if sizes[c] >= 2}


def test_behaviour_reports_run(spark, sf001):
    scores = behaviour.automated_account_detection(spark, sf001)
    hot = scores.orderBy(F.col("n_changes").desc()).first()
    assert hot.id == 7 and 0 <= hot.score <= 1
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    anomalies = behaviour.change_rate_anomalies(spark, sf001)
    assert anomalies.where(F.col("id") == 7).count() > 0
    drift = behaviour.schema_drift_watch(spark, sf001)
    statuses = {r.status for r in drift.collect()}
    assert {"known", "added", "observed"} <= statuses


@pytest.mark.parametrize("stmt, want", [
    ("ALTER TABLE users ADD COLUMN age INT", [("people", "users", "age", "add", "int")]),
    ("alter table `people`.`users` add `index` varchar(9) default 'a,b', add height decimal(5,2);",
     [("people", "users", "height", "add", "decimal"), ("people", "users", "index", "add", "varchar")]),
    ("ALTER TABLE users ADD PRIMARY KEY (id), ADD INDEX ix_email (email, id), ADD CONSTRAINT c CHECK (id > 0)", []),
    ("ALTER TABLE other.t DROP COLUMN a, DROP b, DROP INDEX ix, DROP PRIMARY KEY",
     [("other", "t", "a", "drop", None), ("other", "t", "b", "drop", None)]),
    ("ALTER TABLE users CHANGE phone tel TEXT, CHANGE city city VARCHAR(80), MODIFY COLUMN nat CHAR(2)",
     [("people", "users", "city", "type", "varchar"), ("people", "users", "nat", "type", "char"),
      ("people", "users", "phone", "drop", None), ("people", "users", "tel", "add", "text")]),
    ("ALTER TABLE users RENAME COLUMN cell TO mobile",
     [("people", "users", "cell", "drop", None), ("people", "users", "mobile", "add", None)]),
    ("ALTER TABLE users RENAME TO people", []),
    ("ALTER TABLE users ADD COLUMN (a INT, b DECIMAL(5,2)), DROP c",
     [("people", "users", "a", "add", "int"), ("people", "users", "b", "add", "decimal"), ("people", "users", "c", "drop", None)]),
    ("CREATE TABLE t (a INT)", []),
])
def test_columns_of_statements(spark, stmt, want):
    from changelake.plans.behaviour import ddl_columns
    df = spark.createDataFrame([("people", 1, stmt)], "db STRING, seq BIGINT, stmt STRING")
    got = ddl_columns(df).select("db", "tbl", "column", "action", "ddl_type").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_replica_adapts_to_drift(spark, sf001):
    import tempfile
    from changelake.schemas import REPLICA_SCHEMA
    from changelake.sinks.tables import ensure_table
    drift = behaviour.schema_drift_watch(spark, sf001)
    table = "drift_replica"
    ensure_table(spark, table, REPLICA_SCHEMA, tempfile.mkdtemp(prefix="drift-"))
    added = behaviour.adapt_replica_columns(spark, table, drift)
    carried = {r.column for r in drift.where("in_replica").collect()}
    assert added and set(added) <= carried
    assert carried <= set(spark.table(table).columns)
    assert behaviour.adapt_replica_columns(spark, table, drift) == []
