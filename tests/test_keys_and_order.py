"""Generated ids, key checks and the skew-safe ordered operators, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from changelake.operators.keys import assign_ids, key_violations
from changelake.operators.ordered import with_neighbour, with_running_max_before


def test_assign_ids_start_above_existing(spark):
    existing = spark.createDataFrame([(6,)], "id BIGINT")
    rows = spark.createDataFrame([(10,)], "doc_id BIGINT")
    from changelake.operators.keys import highest_id
    assert assign_ids(rows, ["doc_id"], highest_id(existing)).first()["id"] == 7


def test_assign_ids_do_not_depend_on_layout(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10_000_000), 3000)
    base = spark.createDataFrame([(k,) for k in keys], "doc_id BIGINT")
    expected = {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}
    for df in (base, base.repartition(7), base.orderBy(F.rand(3)).repartition(3)):
        got = {r.doc_id: r.id for r in assign_ids(df, ["doc_id"], 100, bucket_rows=97).collect()}
        assert got == expected


def test_assign_ids_composite_order(spark):
    rows = [(2, 0), (1, 1), (1, 0), (3, 5), (2, 1)]
    df = spark.createDataFrame(rows, "response_id BIGINT, position INT")
    got = [(r.response_id, r.position) for r in
           assign_ids(df, ["response_id", "position"], 0, bucket_rows=2).orderBy("id").collect()]
    assert got == sorted(rows)


def test_key_violations(spark):
    staged = spark.createDataFrame([(None,), (None,), (1,), (1,), (2,), (5,), (5,)], "id BIGINT")
    existing = spark.createDataFrame([(5,), (9,)], "id BIGINT")
    got = sorted((r.id or -1, r.reason, r.n_rows) for r in key_violations(staged, existing).collect())
    assert got == [(-1, "null", 2), (1, "repeated", 2), (5, "exists", 2), (5, "repeated", 2)]


def _random_events(spark, n=3000, seed=1):
    rng = random.Random(seed)
    rows, seqs = [], rng.sample(range(1, 10**9), n)
    for i, s in enumerate(seqs):
        key = 7 if rng.random() < 0.4 else rng.randrange(50)  # key 7 is hot
        rows.append((key, s, rng.randrange(10**6)))
    return spark.createDataFrame(rows, "k BIGINT, seq BIGINT, v BIGINT")


def test_neighbours_match_plain_window_when_split(spark):
    df = _random_events(spark)
    w = Window.partitionBy("k").orderBy("seq")
    expected = {(r.k, r.seq): (r.p, r.n) for r in
                df.select("k", "seq", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()}
    for piece_rows in (10, 100, 10_000):
        prev = with_neighbour(df, "k", "seq", "v", "p", "prev", piece_rows=piece_rows)
        both = with_neighbour(prev, "k", "seq", "v", "n", "next", piece_rows=piece_rows)
        got = {(r.k, r.seq): (r.p, r.n) for r in both.collect()}
        assert got == expected


def test_hot_key_far_from_its_first_row_is_cut_evenly(spark):
    # a first row at 0, then events from 10^12 on, as after a table dump
    from changelake.operators.ordered import _pieces
    df = spark.createDataFrame([(7, 0), *((7, 10**12 + i) for i in range(5000)), (8, 3)], "k BIGINT, seq BIGINT")
    sizes = [r["count"] for r in _pieces(df, "k", "seq", 100)[0].where("k = 7").groupBy("_piece").count().collect()]
    assert len(sizes) == 51 and max(sizes) <= 150
    got = {r.seq: r.p for r in with_neighbour(df.union(df), "k", "seq", "seq", "p", piece_rows=100).where("k = 7").collect()}
    seqs = sorted(got)
    assert len(seqs) == 5001 and got == dict(zip(seqs, [None, *seqs]))


def test_running_max_matches_brute_force(spark):
    df = _random_events(spark, 2000, seed=4)
    rows = sorted((r.seq, r.v) for r in df.collect())
    best, expected = None, {}
    for s, v in rows:
        expected[s] = best
        best = v if best is None else max(best, v)
    for piece_rows in (7, 500, 10**6):
        got = {r.seq: r.m for r in with_running_max_before(df, "seq", "v", "m", piece_rows).collect()}
        assert got == expected


def test_assign_ids_with_clustered_values(spark):
    # most keys packed into a narrow range, a few far away
    keys = list(range(1000, 3000)) + [10**12, 10**12 + 5, 7 * 10**15]
    df = spark.createDataFrame([(k,) for k in keys], "doc_id BIGINT").repartition(4)
    got = {r.doc_id: r.id for r in assign_ids(df, ["doc_id"], 0, bucket_rows=100).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_range_pieces_balance_clustered_values(spark):
    from changelake.operators.ordered import range_pieces
    keys = list(range(5000)) + [10**15 + i for i in range(50)]
    df = spark.createDataFrame([(k,) for k in keys], "v BIGINT")
    sizes = [r["count"] for r in range_pieces(df, "v", 500).groupBy("_piece").count().collect()]
    assert max(sizes) <= 700 and sum(sizes) == len(keys)
