"""The users table moves on by whole commits."""

from __future__ import annotations

import tempfile

import pytest

from changelake.operators import commits


@pytest.mark.parametrize("piece_rows", [2, 1000])
def test_rows_after_each_commit(spark, piece_rows):
    # Made-up changes: id, seq, op, commit.
    rows = [(1, 10, "insert", 12), (1, 12, "delete", 12), (1, 11, "update", 20), (2, 13, "delete", 13), (2, 15, "insert", 15),
            (3, 14, "insert", 14), (3, 16, "update", 16), (4, 18, "delete", 18), (4, 17, "update", 19), (5, 20, "insert", 20)]
    changes = spark.createDataFrame(rows, "id long, seq long, op string, commit_seq long")
    existing = spark.createDataFrame([(2,), (4,), (9,)], "id long")
    ends = spark.createDataFrame([(n,) for n in range(11, 22)], "commit_seq long")
    got = dict(map(tuple, commits.rows_after(ends, existing, changes, piece_rows).collect()))
    for end in range(11, 22):
        last = {i: (0, "there") for i in (2, 4, 9)}
        for i, seq, op, at in rows:
            if at <= end:
                last[i] = max(last.get(i, (0, "delete")), (seq, op))
        assert got[end] == sum(op != "delete" for _, op in last.values())


@pytest.mark.parametrize("commit_of", [{}, {3: 7, 7: 7}, {1: 9, 9: 9, 4: 6, 6: 6}, {n: 10 for n in range(1, 11)}])
def test_changes_are_dealt_by_the_end_of_their_commit(spark, commit_of):
    events = spark.createDataFrame([(n, commit_of.get(n, n)) for n in range(1, 11)], "seq long, commit_seq long")
    log = spark.createDataFrame([(n, f"p{n}") for n in [*range(1, 11), 3]], "seq long, payload string")
    for after, upto in [(None, 3), (3, 6), (6, 7), (7, None), (None, None)]:
        got = sorted(r.seq for r in commits.changes_of_commits(log, events, after, upto).collect())
        ends = {n: commit_of.get(n, n) for n in range(1, 11)}
        assert got == sorted(n for n in [*range(1, 11), 3] if (after or 0) < ends[n] <= (upto or 10))
