"""Schemas of the users table, its nested source documents and the change log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 text columns of the source ``users`` table, in table order.
USER_COLUMNS: list[str] = [
    "title", "first", "last", "street", "city", "state", "postcode", "country",
    "gender", "email", "uuid", "username", "password", "phone", "cell", "dob",
    "registered", "large", "medium", "thumbnail", "nat",
]

# Lake / warehouse layout: the key followed by the user columns.
LAKE_COLUMNS: list[str] = ["id", *USER_COLUMNS]

LAKE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in USER_COLUMNS]
)

# A row image inside a change-event payload. ``id`` is typed so that only JSON
# integers decode; every other column is text, which keeps JSON strings as they
# are and renders JSON numbers as their decimal text.
PAYLOAD_SCHEMA = LAKE_SCHEMA

# Row-level change log: one row per delivered event.
EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("server_id", T.IntegerType()),
    T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("stmt", T.StringType()),
])
EVENT_COLUMNS: list[str] = [f.name for f in EVENT_SCHEMA.fields]

# Replica rows: the log position of the insert, then the decoded row.
REPLICA_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *LAKE_SCHEMA.fields])
REPLICA_COLUMNS: list[str] = ["seq", *LAKE_COLUMNS]

# Rows of the failure log: the event as stored plus a code and reason.
FAILURE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("reason", T.StringType()),
])
FAILURE_COLUMNS: list[str] = [f.name for f in FAILURE_SCHEMA.fields]

# Where each flat column lives in a nested user document. ``street`` is built
# from two paths (number and name) and is listed separately.
USER_DOC_PATHS: dict[str, str] = {
    "title": "name.title",
    "first": "name.first",
    "last": "name.last",
    "city": "location.city",
    "state": "location.state",
    "postcode": "location.postcode",
    "country": "location.country",
    "gender": "gender",
    "email": "email",
    "uuid": "login.uuid",
    "username": "login.username",
    "password": "login.password",
    "phone": "phone",
    "cell": "cell",
    "dob": "dob.date",
    "registered": "registered.date",
    "large": "picture.large",
    "medium": "picture.medium",
    "thumbnail": "picture.thumbnail",
    "nat": "nat",
}
STREET_NUMBER_PATH = "location.street.number"
STREET_NAME_PATH = "location.street.name"

# Every path a strict load requires to be present in a document.
REQUIRED_DOC_PATHS: list[str] = [
    "name.title", "name.first", "name.last",
    STREET_NUMBER_PATH, STREET_NAME_PATH,
    "location.city", "location.state", "location.postcode", "location.country",
    "gender", "email", "login.uuid", "login.username", "login.password",
    "phone", "cell", "dob.date", "registered.date",
    "picture.large", "picture.medium", "picture.thumbnail", "nat",
]

# Structs of a landed document that must be non-NULL for a strict load.
REQUIRED_DOC_STRUCTS: list[str] = [
    "name", "location", "location.street", "login", "dob", "registered", "picture",
]

# Only the document fields the users table reads. Street number and postcode
# are text so that JSON numbers and strings are both accepted.
USER_DOC_SCHEMA = T.StructType([
    T.StructField("name", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("street", T.StructType([
            T.StructField("number", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("login", T.StructType([
        T.StructField("uuid", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("password", T.StringType()),
    ])),
    T.StructField("phone", T.StringType()),
    T.StructField("cell", T.StringType()),
    T.StructField("dob", T.StructType([T.StructField("date", T.StringType())])),
    T.StructField("registered", T.StructType([T.StructField("date", T.StringType())])),
    T.StructField("picture", T.StructType([
        T.StructField("large", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ])),
    T.StructField("nat", T.StringType()),
])

# In-scope origin of the users change stream.
USERS_DB = "people"
USERS_TABLE = "users"


def lake_ddl(columns: T.StructType = LAKE_SCHEMA) -> str:
    """Column list of a schema as SQL DDL, e.g. ``id BIGINT, title STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in columns.fields)
