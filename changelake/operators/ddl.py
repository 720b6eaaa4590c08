"""What schema statements in the change log do to columns, and rows read by the names of their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.columns import op_name
from changelake.operators.changes import distinct_events, inserts_only, only_object, scope_changes
from changelake.schemas import USER_COLUMNS, USERS_DB, USERS_TABLE

# Renaming statements that a table's log may hold; their layouts are joined by broadcast.
MAX_RENAMES = 10_000

_NAME = r"`?([\w$]+)`?"
# An ALTER TABLE statement: database if given, table, and the clauses after it.
_ALTER = rf"(?is)^\s*ALTER\s+TABLE\s+(?:IF\s+EXISTS\s+)?(?:{_NAME}\s*\.\s*)?{_NAME}\s+(.*?);?\s*$"
# A comma between clauses: neither within parentheses nor within quotes.
_NEXT_CLAUSE = r",(?!(?:[^()]++|\([^()]*+\))*+\))(?=(?:[^']*'[^']*')*[^']*$)"
# What an ADD or DROP clause names if it is not about a column.
_NO_COLUMN = r"(?!(?:PRIMARY|UNIQUE|INDEX|KEY|FULLTEXT|SPATIAL|CONSTRAINT|FOREIGN|CHECK|PARTITION)\b)"
# Several columns in one ADD clause.
_ADD_LIST = r"(?is)^\s*ADD\s+(?:COLUMNS?\s+)?\((.*)\)\s*$"
_CLAUSES = {
    "add": rf"(?i)^\s*ADD\s+(?:COLUMN\s+)?(?:IF\s+NOT\s+EXISTS\s+)?{_NO_COLUMN}{_NAME}\s+(\w+)",
    "drop": rf"(?i)^\s*DROP\s+(?:COLUMN\s+)?(?:IF\s+EXISTS\s+)?{_NO_COLUMN}{_NAME}",
    "modify": rf"(?i)^\s*MODIFY\s+(?:COLUMN\s+)?{_NAME}\s+(\w+)",
    "change": rf"(?i)^\s*CHANGE\s+(?:COLUMN\s+)?{_NAME}\s+{_NAME}\s+(\w+)",
    "rename": rf"(?i)^\s*RENAME\s+COLUMN\s+{_NAME}\s+TO\s+{_NAME}",
}


def ddl_clauses(statements: DataFrame) -> DataFrame:
    """Clauses of ``ALTER TABLE`` statements (db, seq, stmt): db, tbl, seq and ``clause``."""
    clauses = statements.where(F.col("stmt").rlike(_ALTER)).select(
        F.coalesce(F.nullif(F.regexp_extract("stmt", _ALTER, 1), F.lit("")), "db").alias("db"),
        F.regexp_extract("stmt", _ALTER, 2).alias("tbl"), "seq",
        F.explode(F.split(F.regexp_extract("stmt", _ALTER, 3), _NEXT_CLAUSE)).alias("clause"))
    listed = F.transform(F.split(F.regexp_extract("clause", _ADD_LIST, 1), _NEXT_CLAUSE), lambda c: F.concat(F.lit("ADD COLUMN "), F.trim(c)))
    return clauses.withColumn("clause", F.explode(
        F.when(F.col("clause").rlike(_ADD_LIST), listed).otherwise(F.array("clause"))))


def ddl_columns(statements: DataFrame) -> DataFrame:
    """Columns that ``ALTER TABLE`` statements (db, seq, stmt) add, drop or retype.

    Gives db, tbl, column, seq, ``action`` (add, drop or type) and ``ddl_type``. A column under
    a new name counts as the old one dropped and the new one added. Clauses about keys,
    indexes and constraints name no column.
    """
    clause = F.col("clause")

    def part(kind: str, group: int) -> Column:
        return F.regexp_extract(clause, _CLAUSES[kind], group)

    def found(action: str, column: Column, kind: Column | None = None) -> Column:
        return F.struct(F.lit(action).alias("action"), column.alias("column"),
                        (F.lit(None).cast("string") if kind is None else F.lower(kind)).alias("ddl_type"))

    clauses = ddl_clauses(statements)
    renamed = part("change", 1) != part("change", 2)
    columns = (
        F.when(clause.rlike(_CLAUSES["add"]), F.array(found("add", part("add", 1), part("add", 2))))
        .when(clause.rlike(_CLAUSES["drop"]), F.array(found("drop", part("drop", 1))))
        .when(clause.rlike(_CLAUSES["modify"]), F.array(found("type", part("modify", 1), part("modify", 2))))
        .when(clause.rlike(_CLAUSES["change"]) & renamed, F.array(
            found("drop", part("change", 1)), found("add", part("change", 2), part("change", 3))))
        .when(clause.rlike(_CLAUSES["change"]), F.array(found("type", part("change", 2), part("change", 3))))
        .when(clause.rlike(_CLAUSES["rename"]), F.array(
            found("drop", part("rename", 1)), found("add", part("rename", 2)))))
    return clauses.select("db", "tbl", "seq", F.explode(columns).alias("c")).select("db", "tbl", "seq", "c.*")


def column_renames(changes: DataFrame, db: str = USERS_DB, table: str = USERS_TABLE) -> DataFrame:
    """``seq``, old ``name`` and new ``name_after`` of every column that the log's ddl events rename."""
    ddl = changes.where((op_name("op") == "ddl") & F.col("stmt").isNotNull())
    clause, kinds = F.col("clause"), [_CLAUSES["rename"], _CLAUSES["change"]]
    old, new = (F.coalesce(*(F.nullif(F.regexp_extract(clause, k, g), F.lit("")) for k in kinds)) for g in (1, 2))
    return (ddl_clauses(distinct_events(ddl, ["seq", "db", "stmt"])).where((F.col("db") == db) & (F.col("tbl") == table))
            .select("seq", old.alias("name"), new.alias("name_after")).where("name != name_after"))


def layouts(renames: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """What each column was called between renames: ``layout``, ``after``, ``upto`` and ``names``.

    Layout 0 has the columns' own names. Each statement that renames any starts the next one;
    its clauses act together, so that names can be swapped. A layout holds for log positions
    above ``after`` and up to ``upto`` (null: no end).
    """
    steps: dict[int, dict[str, str]] = {}
    for r in renames.limit(MAX_RENAMES + 1).collect():
        steps.setdefault(r.seq, {})[r["name"]] = r.name_after
    if len(steps) > MAX_RENAMES:
        raise ValueError(f"more than {MAX_RENAMES} statements rename columns")
    names, starts = {c: c for c in columns}, [None, *sorted(steps)]
    rows = []
    for number, (after, upto) in enumerate(zip(starts, [*starts[1:], None])):
        names = {c: steps[after].get(name, name) if number else name for c, name in names.items()}
        rows.append((number, after, upto, names))
    return renames.sparkSession.createDataFrame(rows, "layout int, after long, upto long, names map<string,string>")


def insert_rows_by_layout(changes: DataFrame, columns: Sequence[str] = USER_COLUMNS) -> DataFrame:
    """Decodable in-scope inserts as rows under the columns' first names: seq, id, layout and ``columns``.

    Every event is joined with the layout in force at its log position, so it does not matter
    how late it, or the statement that renamed a column, arrives.
    """
    known = layouts(column_renames(changes), columns)
    inserts = distinct_events(inserts_only(scope_changes(changes)), ["seq", "op", "payload"])
    key = only_object("payload", T.StructType([T.StructField("id", T.LongType())])).getField("id")
    rows = inserts.select("seq", key.alias("id"), only_object("payload", T.MapType(T.StringType(), T.StringType())).alias("row"))
    in_force = (F.col("after").isNull() | (F.col("seq") > F.col("after"))) & (F.col("upto").isNull() | (F.col("seq") <= F.col("upto")))
    return (rows.where("id is not null").join(F.broadcast(known), in_force)
            .select("seq", "id", "layout", *(F.try_element_at("row", F.try_element_at("names", F.lit(c))).alias(c) for c in columns)))
