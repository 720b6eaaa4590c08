"""Removal of repeated passages against a table of all stretches."""

import hashlib
import random

import numpy as np
import pytest

from changelake.llm import queries, repeats

SCHEMA = "doc_id long, text string, kept string"


def brute(texts):
    """Bytes and removed places of each document, the documents in order of id."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            stretch = hashlib.blake2b(data[at:at + 100], digest_size=16).digest()
            if stretch in seen:
                gone[at:at + 100] = True
            seen.add(stretch)
        out[i] = data, gone[:-1]
    return out


def expected(texts):
    return {i: (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()))
            for i, (data, gone) in brute(texts).items()}


def collection():
    pick = random.Random(4)

    def words(n):
        return " ".join(pick.choice(["été", "a", "the", "of", "und"]) + str(pick.randrange(999)) for _ in range(n))

    shared = [words(n) for n in (12, 20, 60, 200)]
    texts = [words(pick.randrange(60)) + pick.choice(shared)[pick.randrange(40):] + words(pick.randrange(60)) for _ in range(150)]
    texts += ["ab" * 300, "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "abc" * 40 + "x" * 150, "", None, shared[2], shared[2]]
    texts += [texts[0], texts[1][:150] + "!" + texts[1][150:], (words(15) + "\n") * 20]
    pick.shuffle(texts)
    return {3 * i - 50: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("group, size", [(100_000, 8 << 20), (5, 2000)])
def test_spans(spark, monkeypatch, group, size):
    monkeypatch.setattr(repeats, "GROUP_BLOCKS", group)
    monkeypatch.setattr(repeats, "SORTED_BYTES", size)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    texts = collection()
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(3)
    rows = repeats.remove_repeats(df).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.spans), len(r.spans)) for r in rows}
    assert got == expected(texts)


def test_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_mixed", lambda x: x & np.uint64(3 << 20))
    texts = dict(list(collection().items())[:40])
    blocks = [(i, t) for i, t in texts.items() if t and len(t) >= 100]
    found = list(repeats._sort(*(np.array(c) for c in zip(*((0, False, i, 0) for i, _ in blocks))), [t.encode() for _, t in blocks]))
    removed = {i: 0 for i, _ in blocks}
    for i, a, b in zip(*(found[0].column(n).to_pylist() for n in ("doc", "start", "end"))):
        removed[i] += b - a
    assert removed == {i: n for i, (_, n, _) in expected(dict(blocks)).items()}


def test_odd_rows(spark):
    long = "some words " * 3 + "that are not periodic at all, " + "".join(map(str, range(60)))
    df = spark.createDataFrame([(1, long, ""), (1, long, ""), (None, long, ""), (2, None, "")], SCHEMA)
    rows = repeats.remove_repeats(df).collect()
    assert len(rows) == 4 and all(bytes(r.kept).decode() == (r.text or "") and r.spans == [] for r in rows)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in queries.table(spark, sf0001, "documents").collect()}
    want = {i: (len((texts[i] or "").encode()), n, spans, hashlib.sha256(kept).hexdigest())
            for i, (kept, n, spans) in expected(texts).items()}
    assert {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, sf0001).collect()} == want
