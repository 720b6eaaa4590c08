"""Targets, copies and rows of mixtures."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changelake.llm import mixing, queries


def test_targets():
    assert mixing.source_targets([60, 60, 60], [1, 2, 3], 3) == pytest.approx([30, 60, 90])
    # The second source stops at 30; the others share the rest by weight.
    assert mixing.source_targets([500, 10, 90], [1, 2, 3], 3) == pytest.approx([300, 30, 270])
    assert mixing.source_targets([0, 5], [1, 1], 3) == pytest.approx([0, 5])
    assert mixing.source_targets([], [], 3) == []


def check(rows, weights):
    sizes, taken = defaultdict(int), defaultdict(int)
    largest, targets = defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = mixing.source_targets([sizes[s] for s in order], [weights[i % len(weights)] for i in range(len(order))], 3)
    for s, target in zip(order, want):
        assert targets[s] == pytest.approx(target)
        assert abs(taken[s] - target) <= largest[s]


def test_copies_meet_targets(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", "w " * (i % 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string")
    due = mixing.copies(df, (1, 2, 3), mixing.n_words("text"))
    got = due.join(df, "doc_id").collect()
    assert len(got) == 3000
    check(got, (1, 2, 3))
    again = mixing.copies(df.repartition(13), (1, 2, 3), mixing.n_words("text"))
    assert sorted(again.collect()) == sorted(due.collect())


def test_mix_repeats_whole_rows(spark):
    rows = [(1, "a", "x y", 5), (2, "a", None, 5), (3, "b", "z " * 30, None), (None, "b", "q", 1), (3, "b", "z " * 30, None)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string, due int")
    mixed = mixing.mix(df, (1, 2, 3))
    assert mixed.columns == df.columns
    assert set(mixed.collect()) <= set(df.collect())
    assert mixing.mix(df.limit(0), (1,)).count() == 0


def test_words(spark):
    text = spark.createDataFrame([("a\tb\x0bc\x0cd\r\ne  f\xa0g\x1ch",), (None,), (" ",)], "t string")
    assert [r[0] for r in text.select(mixing.n_words("t")).collect()] == [6, 0, 0]


def test_documents(spark, sf0001):
    docs = queries.table(spark, sf0001, "documents").select("doc_id", "source")
    due = queries.mixed_documents(spark, sf0001).join(docs, "doc_id")
    assert due.where(F.col("taken") != F.col("copies") * F.col("size")).count() == 0
    check(due.collect(), queries.MIX_WEIGHTS)
