"""Groups of near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from changelake.llm import components, near_dups, queries

SCHEMA = "doc_id long, text string, component_id string"


def shingle_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    for a, b in pairs:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            a, b = sorted((top(a), top(b)))
            label[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def edited(pick, words, n):
    out = list(words)
    for _ in range(n):
        out[pick.randrange(len(out))] = f"w{pick.randrange(10**6)}"
    return " ".join(out)


def collection():
    pick = random.Random(3)
    texts = []
    for size in (8, 30, 60, 150, 400):
        base = [f"v{pick.randrange(5000)}" for _ in range(size)]
        texts += [edited(pick, base, pick.randrange(1 + size // 15)) for _ in range(30)]
    chain = [f"c{i}" for i in range(100)]  # neighbours are similar, ends are not
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 4)]
    texts += ["One two", "one\\ttwo".replace("\\t", "\t"), "one two three", "", " \n", None, "é É", "é é", "x" * 100_000] * 2
    pick.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [4_000_000, 900])
def test_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", block)
    texts = collection()
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in near_dups.near_duplicates(df).collect()}
    assert got == brute(texts)


def test_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c", ""), (1, "a b c", ""), (2, None, "")], SCHEMA)
    assert sorted(map(tuple, near_dups.near_duplicates(df).collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert near_dups.near_duplicates(df.limit(0)).count() == 0


def test_registers_merge_and_agree():
    rng = np.random.default_rng(1)
    universe = rng.integers(0, 1 << 63, 4000, np.uint64)
    shares = []
    for at in range(0, 2000, 10):
        a, b = universe[at:at + 700], universe[at + 100:at + 800]
        x, y = near_dups.registers(a), near_dups.registers(b)
        assert (np.maximum(x, y) == near_dups.registers(np.union1d(a, b))).all()
        shares.append((x == y).mean())
    assert np.mean(shares) == pytest.approx(0.75, abs=0.02)


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7), (200, 150), (150, 200)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 103: 100, 200: 150}


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.table(spark, sf001, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.near_duplicate_documents(spark, sf001).collect()}
    assert got == brute(texts)
