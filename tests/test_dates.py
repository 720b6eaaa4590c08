"""Date normalisation and UK civil-time rendering."""

from __future__ import annotations

import pytest

from changelake.functions.dates import datetime_to_text, normalize_timestamp

CASES = [
    ("1990-07-01T11:00:00.000Z", "1990-07-01 11:00:00"),
    ("1990-07-01T11:00:00Z", "1990-07-01 11:00:00"),
    ("1990-07-01 11:00:00", "1990-07-01 11:00:00"),
    ("Sun Jul 01 12:00:00 BST 1990", "1990-07-01 11:00:00"),
    ("sun JUL 01 12:00:00 bst 1990", "1990-07-01 11:00:00"),
    ("  Mon Jan 01 00:30:00 GMT 1990 ", "1990-01-01 00:30:00"),
    ("Mon Jan 01 00:30:00 BST 1990", "1989-12-31 23:30:00"),
    ("1990-02-30T11:00:00Z", None),
    ("1990-07-01T11:00:00", None),
    ("Sun Foo 01 12:00:00 BST 1990", None),
    ("Sun Jul 01 12:00:00 CET 1990", None),
    ("Xyz Jul 01 12:00:00 BST 1990", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("value,expected", CASES)
def test_normalize(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v STRING")
    out = df.select(normalize_timestamp("v").alias("n")).first()["n"]
    assert out == expected
    if out is not None:
        again = spark.createDataFrame([(out,)], "v STRING").select(normalize_timestamp("v")).first()[0]
        assert again == out


@pytest.mark.parametrize("value,expected", [
    ("1990-07-01 11:00:00", "Sun Jul 01 12:00:00 BST 1990"),
    ("1990-01-15T10:00:00.000Z", "Mon Jan 15 10:00:00 GMT 1990"),
    ("1970-01-15 10:00:00", "Thu Jan 15 11:00:00 BST 1970"),
    ("1943-06-15 10:00:00", "Tue Jun 15 12:00:00 BDST 1943"),
    ("Sun Jul 01 12:00:00 BST 1990", "Sun Jul 01 12:00:00 BST 1990"),
    ("garbage", None),
])
def test_uk_text(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v STRING")
    assert df.select(datetime_to_text("v")).first()[0] == expected


def test_session_zone_does_not_matter(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021-03-14 07:30:00",)], "v STRING")
        r = df.select(normalize_timestamp("v"), datetime_to_text("v")).first()
        assert tuple(r) == ("2021-03-14 07:30:00", "Sun Mar 14 07:30:00 GMT 2021")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
