"""Property tests over generated change logs (all values are made up by the generator)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from changelake.operators.changes import distinct_events, failure_log, replica_rows, scope_changes
from changelake.schemas import EVENT_SCHEMA

OPS = st.sampled_from(["insert", "INSERT", " update ", "delete", "ddl", None, "Upsert"])
PAYLOADS = st.one_of(
    st.none(),
    st.sampled_from(['{"id": 1', "[1, 2]", '"text"', '{"title": "no id"}', '{"id": "3"}', '{"id": 2.5}']),
    st.builds(lambda i, city: json.dumps({"id": i, "city": city, "postcode": 1200 + i}),
              st.integers(1, 6), st.sampled_from(["A", "B", None, "Ä, \"q\"\n"])),
)
EVENT = st.tuples(st.integers(1, 40), st.sampled_from(["people", "other"]),
                  st.sampled_from(["users", "sessions"]), OPS, PAYLOADS)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frame(spark, events):
    # same seq means the same event: copies repeat the first row with that seq
    first = {}
    for seq, db, tbl, op, payload in events:
        first.setdefault(seq, (seq, None, 1, db, tbl, op, None, payload, None))
    rows = [first[e[0]] for e in events]
    return spark.createDataFrame(rows, EVENT_SCHEMA), first


@SETTINGS
@given(st.lists(EVENT, max_size=30))
def test_every_in_scope_event_lands_in_exactly_one_output(spark, events):
    df, first = _frame(spark, events)
    scoped = distinct_events(scope_changes(df))
    replica = [r.seq for r in replica_rows(scoped).collect()]
    failures = [r.seq for r in failure_log(scoped).collect()]
    in_scope = {s for s, r in first.items() if r[3] == "people" and r[4] == "users"}
    assert len(replica) == len(set(replica)) and len(failures) == len(set(failures))
    assert set(replica) | set(failures) == in_scope
    assert not set(replica) & set(failures)
