"""Routing and decoding of change events, on small rows built here (values are made up)."""

from __future__ import annotations

import json


from changelake.operators.changes import (
    decode_rows,
    distinct_events,
    failure_log,
    inserts_only,
    keyed_changes,
    replica_rows,
    scope_changes,
)
from changelake.schemas import EVENT_SCHEMA, USER_COLUMNS


def _payload(i, **extra):
    row = {c: f"{c}{i}" for c in USER_COLUMNS}
    row["id"] = i
    row.update(extra)
    return json.dumps(row)


def _events(spark, rows):
    full = [(seq, None, 1, db, tbl, op, rid, payload, None) for seq, db, tbl, op, rid, payload in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_routing_and_reasons(spark):
    rows = [
        (1, "people", "users", "insert", 1, _payload(1)),
        (2, "people", "users", " INSERT ", 2, _payload(2, postcode=1670)),
        (3, "people", "users", "update", 1, _payload(1)),
        (4, "people", "users", None, 1, _payload(1)),
        (5, "people", "users", "ddl", None, None),
        (6, "people", "users", "insert", 6, '{"id": 6, "title": "cut'),
        (7, "people", "users", "insert", 7, '[{"id": 7}]'),
        (8, "people", "users", "insert", 8, '{"title": "no id"}'),
        (9, "people", "users", "insert", 9, '{"id": "9"}'),
        (10, "people", "users", "insert", 10, '{"id": 10.5}'),
        (11, "people", "users", "insert", 11, None),
        (12, "people_stage", "users", "insert", 12, _payload(12)),
        (13, "people", "sessions", "insert", 13, _payload(13)),
        (14, "people", "users", "insert", 14, '{"id": 14} x'),  # made-up damage: text after the object
        (15, "people", "users", "insert", 15, '{"id": 15},{"id": 16}'),
        (16, "people", "users", "insert", 16, '{"title": "no id"} {}'),
        (17, "people", "users", "insert", 17, '{"id": 1, "id": 17}'),  # a repeated key: the last counts
        (1, "people", "users", "insert", 1, _payload(1)),
    ]
    ev = distinct_events(scope_changes(_events(spark, rows)))
    replica = {r["seq"]: r for r in replica_rows(ev).collect()}
    failures = {r["seq"]: r["reason"] for r in failure_log(ev).collect()}
    assert sorted(replica) == [1, 2, 17] and replica[17]["id"] == 17
    assert replica[2]["postcode"] == "1670"
    assert failures == {3: "op", 4: "op", 5: "op", 6: "payload", 7: "payload", 8: "key",
                        9: "key", 10: "key", 11: "payload", 14: "payload", 15: "payload", 16: "payload"}
    # every in-scope event lands in exactly one output; out-of-scope ones in neither
    assert set(replica) | set(failures) == {*range(1, 12), 14, 15, 16, 17}
    assert not set(replica) & set(failures)


def test_damaged_payloads_change_no_state(spark):
    rows = [(1, "people", "users", "update", 1, _payload(1)), (2, "people", "users", "delete", 1, '{"id": 1} x')]
    assert [r.seq for r in keyed_changes(_events(spark, rows)).collect()] == [1]


def test_inserts_only_keeps_copies_and_skips_null(spark):
    rows = [(1, "people", "users", "Insert", 1, "{}"), (1, "people", "users", "Insert", 1, "{}"),
            (2, "people", "users", None, 2, "{}")]
    assert inserts_only(_events(spark, rows)).count() == 2


def test_decode_keeps_text_and_nulls(spark):
    # made-up payload with quotes, commas, a newline, emoji and a JSON null
    text = 'a "quoted", value\nwith newline 😀'
    rows = [(1, "people", "users", "insert", 1, _payload(1, street=text, cell=None))]
    r = decode_rows(_events(spark, rows)).first()
    assert r["street"] == text and r["cell"] is None and r["id"] == 1


def test_dedupe_keeps_one_row_per_seq(spark):
    rows = [(s, "people", "users", "update", 1, _payload(1)) for s in (1, 1, 2, 3, 3, 3)]
    assert sorted(r.seq for r in distinct_events(_events(spark, rows)).collect()) == [1, 2, 3]


def test_scope_is_exact(spark):
    rows = [(1, "people", "users", "insert", 1, "{}"), (2, "People", "users", "insert", 1, "{}"),
            (3, "people", "users ", "insert", 1, "{}")]
    assert [r.seq for r in scope_changes(_events(spark, rows)).collect()] == [1]


def test_scope_filter_reaches_the_scan(spark, sf001):
    from changelake.plans.changelog import scope_users_changes
    plan = scope_users_changes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(db,people)" in plan and "EqualTo(tbl,users)" in plan
