"""Rows read by the column names in force at their log position."""

from changelake.operators.ddl import column_renames, insert_rows_by_layout, layouts
from changelake.schemas import EVENT_SCHEMA


def event(seq, op="insert", payload=None, stmt=None, db="people", tbl="users"):
    return (seq, None, 1, db, tbl, op, None, payload, stmt)


# Made-up log: phone and cell are swapped, then cell becomes mobile.
LOG = [
    event(30, payload='{"id":3,"phone":"c3","cell":"p3"}'),
    event(10, payload='{"id":1,"phone":"p1","cell":"c1"}'),
    event(50, payload='{"id":5,"phone":"c5","mobile":5}'),
    event(50, payload='{"id":5,"phone":"c5","mobile":5}'),
    event(40, "DDL", stmt="ALTER TABLE people.users CHANGE COLUMN cell mobile TEXT, ADD COLUMN note TEXT"),
    event(20, "ddl", stmt="alter table `users` rename column phone to cell, rename column cell to phone"),
    event(5, "ddl", stmt="ALTER TABLE users CHANGE city city VARCHAR(80)"),
    event(15, "ddl", stmt="ALTER TABLE sessions RENAME COLUMN phone TO x", tbl="sessions"),
    event(16, "ddl", stmt="ALTER TABLE users RENAME COLUMN phone TO x", db="billing"),
    event(35, payload='{"phone":"no id"}'), event(36, "update", payload='{"id":1,"phone":"c1"}'),
]


def test_rows_by_layout(spark):
    got = insert_rows_by_layout(spark.createDataFrame(LOG, EVENT_SCHEMA), ["phone", "cell", "city"])
    assert sorted(map(tuple, got.collect())) == [
        (10, 1, 0, "p1", "c1", None), (30, 3, 1, "p3", "c3", None), (50, 5, 2, "5", "c5", None)]


def test_log_without_renames_has_one_layout(spark):
    found = layouts(column_renames(spark.createDataFrame(LOG[:3], EVENT_SCHEMA)), ["phone"]).collect()
    assert [tuple(r) for r in found] == [(0, None, None, {"phone": "phone"})]
