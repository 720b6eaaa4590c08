"""Shares, stability and edge rows of shard placement."""

from collections import Counter

import pytest

from changelake.llm import queries, sharding


def test_every_shard_gets_an_even_share():
    counts = Counter(sharding.lookup_table([f"s{i}" for i in range(100)], 65_537))
    assert len(counts) == 100 and max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_moves_few_other_slots():
    names = [f"s{i}" for i in range(50)]
    before = [names[i] for i in sharding.lookup_table(names, 10_007)]
    left = names[:20] + names[21:]
    after = [left[i] for i in sharding.lookup_table(left, 10_007)]
    moved = sum(a != b for a, b in zip(before, after) if a != "s20")
    assert moved < 0.05 * len(before)


def test_order_of_names_does_not_matter():
    names = ["b", "a", "c"]
    one = [names[i] for i in sharding.lookup_table(names, 101)]
    back = names[::-1]
    assert one == [back[i] for i in sharding.lookup_table(back, 101)]


@pytest.mark.parametrize("shards, size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        sharding.lookup_table(shards, size)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, "b", 0), (None, "c", 0), (None, "c", 0)], "k int, slot string, s int")
    rows = sharding.place(df, "k", ["x", "y"], 11).collect()
    assert len(rows) == 4 and rows[0].asDict().keys() == {"k", "s", "slot", "shard"}
    for key in (1, None):
        assert len({(r.slot, r.shard) for r in rows if r.k == key}) == 1
    assert sharding.place(df.limit(0), "k", ["x"], 11).count() == 0


def test_documents(spark, sf0001):
    rows = queries.document_shards(spark, sf0001).collect()
    owner = sharding.lookup_table(queries.SHARDS)
    assert len(rows) == queries.table(spark, sf0001, "documents").count()
    assert all(queries.SHARDS[owner[r.slot]] == r.shard for r in rows)
