"""Reading user documents (API responses, landed files) and loading them as users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.flatten import absent_structs, flatten_records
from changelake.operators.keys import assign_ids, highest_id, key_violations
from changelake.operators.loads import LoadResult, load_users
from changelake.plans.data import api_responses, staged_users_path, user_docs, user_snapshot
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, USER_COLUMNS
from changelake.sinks.tables import append_table, ensure_database, ensure_table, insert_columns, rows_written
from changelake.sources import documents as docs
from changelake.sources.files import read_staging
from changelake.workspace import new_run_dir, unique_name


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flattened row per document of each response's ``results`` envelope (lenient)."""
    d = docs.envelope_documents(api_responses(spark, data_dir), keep=["response_id"])
    return docs.flatten_variant_documents(d, keep=["response_id", "position"])


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flattened row per element of each response body that is a bare array (lenient)."""
    d = docs.array_documents(api_responses(spark, data_dir), keep=["response_id"])
    return docs.flatten_variant_documents(d, keep=["response_id", "position"])


def api_fetch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and documents per body shape (null, malformed, array, envelope, other)."""
    r = api_responses(spark, data_dir)
    v = docs.parse_body("body")
    top, results = docs.top_level_array(v), docs.results_array(v)
    n_docs = (F.when(top.isNotNull(), F.size(top)).when(results.isNotNull(), F.size(results))
              .otherwise(F.lit(0)))
    return (r.select(docs.body_kind("body").alias("kind"), n_docs.alias("n"))
            .groupBy("kind").agg(F.count(F.lit(1)).alias("n_responses"),
                                 F.sum("n").cast("long").alias("n_documents")))


def conform_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode and street number of each envelope document as text."""
    d = docs.envelope_documents(api_responses(spark, data_dir), keep=["response_id"])
    return d.select("response_id", "position",
                    docs.doc_text(F.col("doc"), "location.postcode").alias("postcode"),
                    docs.doc_text(F.col("doc"), "location.street.number").alias("street_number"))


def flatten_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed nested documents mapped to ``doc_id`` and the 21 users columns."""
    return flatten_records(user_docs(spark, data_dir), keep=["doc_id"])


def street_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street column of each landed document."""
    return flatten_user_docs(spark, data_dir).select("doc_id", "street")


def assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for landed documents: above the highest snapshot id, in doc_id order."""
    start = highest_id(user_snapshot(spark, data_dir))
    return assign_ids(user_docs(spark, data_dir).select("doc_id"), ["doc_id"], start)


def key_violations_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that would break the users key: NULL, repeated, or already in the snapshot."""
    staged = read_staging(spark, staged_users_path(data_dir), LAKE_SCHEMA)
    return key_violations(staged, user_snapshot(spark, data_dir))


def _users_table(spark: SparkSession, root: str, seed: DataFrame | None = None) -> str:
    db = ensure_database(spark, unique_name("users_db"), f"{root}/db")
    table = f"{db}.users"
    ensure_table(spark, table, LAKE_SCHEMA, f"{root}/users")
    if seed is not None:
        append_table(seed, table)
    return table


def load_from_api(spark: SparkSession, responses: DataFrame, table: str, work_dir: str) -> LoadResult:
    """Strict load of API responses (HTTP 200 only) into ``table``.

    A response is refused whole when its body is NULL or malformed, or when
    any of its documents lacks a required path; refused responses are listed
    with the reason. Accepted documents get ids in (response_id, position)
    order and are appended after the key check.
    """
    ok = responses.where(F.col("http_status") == 200)
    v = docs.parse_body("body")
    arr = F.coalesce(docs.top_level_array(v), docs.results_array(v))
    # Each body is parsed once: its documents are written out with the flags and
    # missing paths the refusal needs, and every later step reads that copy.
    (ok.select("response_id", F.col("body").isNull().alias("_null"), v.isNull().alias("_bad"),
               F.posexplode_outer(arr).alias("position", "doc"))
     .withColumn("_missing", F.when(F.col("doc").isNotNull(), docs.missing_paths(F.col("doc"))))
     .write.mode("errorifexists").parquet(f"{work_dir}/documents"))
    exploded = spark.read.parquet(f"{work_dir}/documents")
    refused = (exploded.groupBy("response_id").agg(
        F.max("_null").alias("_null"), F.max("_bad").alias("_bad"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_missing")))).alias("_missing"))
        .select("response_id",
                F.when(F.col("_null"), F.lit("null body")).when(F.col("_bad"), F.lit("malformed json"))
                .when(F.size("_missing") > 0, F.concat(F.lit("missing "), F.array_join("_missing", ", ")))
                .alias("reason"))
        .where(F.col("reason").isNotNull()))
    accepted = (exploded.where(F.col("doc").isNotNull())
                .join(refused.select("response_id"), "response_id", "left_anti"))
    rows = docs.flatten_variant_documents(accepted, keep=["response_id", "position"])
    return load_users(spark, rows, refused, table, ["response_id", "position"], work_dir)


def load_users_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API users into a users table seeded with the snapshot; the rows appended.

    Refused responses and the number of rows stay in tables beside the users table.
    """
    root = new_run_dir(spark, "api_load")
    table = _users_table(spark, root, user_snapshot(spark, data_dir))
    result = load_from_api(spark, api_responses(spark, data_dir), table, f"{root}/work")
    return result.loaded.select("id", "response_id", "position", *USER_COLUMNS)


def load_from_docs(spark: SparkSession, documents: DataFrame, table: str, work_dir: str) -> LoadResult:
    """Strict load of landed documents: refuse those with a NULL required struct, key the rest."""
    tagged = documents.withColumn("_absent", absent_structs())
    refused = tagged.where(F.size("_absent") > 0).select(
        "doc_id", F.concat(F.lit("missing "), F.array_join("_absent", ", ")).alias("reason"))
    rows = flatten_records(tagged.where(F.size("_absent") == 0), keep=["doc_id"])
    return load_users(spark, rows, refused, table, ["doc_id"], work_dir)


def load_users_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed documents into a users table seeded with the snapshot; the rows appended.

    Refused documents and the number of rows stay in tables beside the users table.
    """
    root = new_run_dir(spark, "docs_load")
    table = _users_table(spark, root, user_snapshot(spark, data_dir))
    result = load_from_docs(spark, user_docs(spark, data_dir), table, f"{root}/work")
    return result.loaded.select("id", "doc_id", *USER_COLUMNS)


def rows_written_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened documents into an empty table; report the rows written, counted in flight."""
    root = new_run_dir(spark, "rows_written")
    table = _users_table(spark, root)
    rows = flatten_user_docs(spark, data_dir).select(F.lit(None).cast("long").alias("id"), *USER_COLUMNS)
    n = rows_written(rows, lambda df: append_table(df, table))
    return spark.createDataFrame([(n,)], "rows_written BIGINT")


def insert_columns_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert flattened documents naming only the 21 user columns; id reads back NULL."""
    root = new_run_dir(spark, "insert_columns")
    table = _users_table(spark, root)
    insert_columns(flatten_user_docs(spark, data_dir), table, USER_COLUMNS)
    return spark.table(table).select(*LAKE_COLUMNS)


def _doc_struct_sql(alias: str = "d") -> str:
    from changelake.schemas import STREET_NAME_PATH, STREET_NUMBER_PATH, USER_DOC_PATHS

    def ref(path: str) -> str:
        return f"{alias}." + ".".join(f'"{p}"' for p in path.split("."))
    cols = []
    for c in USER_COLUMNS:
        if c == "street":
            cols.append(f"{ref(STREET_NUMBER_PATH)} || ' ' || {ref(STREET_NAME_PATH)} AS street")
        else:
            cols.append(f'CAST({ref(USER_DOC_PATHS[c])} AS VARCHAR) AS "{c}"')
    return ", ".join(cols)


def _doc_json_sql(doc: str = "doc") -> str:
    from changelake.schemas import STREET_NAME_PATH, STREET_NUMBER_PATH, USER_DOC_PATHS
    cols = []
    for c in USER_COLUMNS:
        if c == "street":
            cols.append(f"json_extract_string({doc}, '$.{STREET_NUMBER_PATH}') || ' ' || "
                        f"json_extract_string({doc}, '$.{STREET_NAME_PATH}') AS street")
        else:
            cols.append(f"json_extract_string({doc}, '$.{USER_DOC_PATHS[c]}') AS \"{c}\"")
    return ", ".join(cols)


FLATTEN_USER_DOCS_SQL = f"SELECT doc_id, {_doc_struct_sql()} FROM user_docs d"
STREET_ADDRESS_SQL = f"SELECT doc_id, street FROM ({FLATTEN_USER_DOCS_SQL})"
INSERT_COLUMNS_SQL = f"SELECT NULL::BIGINT AS id, * EXCLUDE (doc_id) FROM ({FLATTEN_USER_DOCS_SQL})"
ROWS_WRITTEN_SQL = "SELECT count(*) AS rows_written FROM user_docs"
ASSIGN_USER_IDS_SQL = """
SELECT doc_id, (SELECT max(id) FROM user_snapshot) + row_number() OVER (ORDER BY doc_id) AS id FROM user_docs
"""
KEY_VIOLATIONS_SQL = """
SELECT NULL::BIGINT AS id, 'null' AS reason, count(*) AS n_rows FROM staged_users WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT id, 'repeated', count(*) FROM staged_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT id, 'exists', count(*) FROM staged_users WHERE id IN (SELECT id FROM user_snapshot) GROUP BY id
"""
LOAD_USERS_FROM_DOCS_SQL = f"""
SELECT (SELECT max(id) FROM user_snapshot) + row_number() OVER (ORDER BY doc_id) AS id, *
FROM ({FLATTEN_USER_DOCS_SQL} WHERE name IS NOT NULL AND location IS NOT NULL AND location.street IS NOT NULL
      AND login IS NOT NULL AND dob IS NOT NULL AND registered IS NOT NULL AND picture IS NOT NULL)
"""

# Kind of each body, and its documents as (response_id, position, doc).
_BODY_KIND_SQL = """
CASE WHEN body IS NULL THEN 'null' WHEN NOT json_valid(body) THEN 'malformed'
     WHEN json_type(body) = 'ARRAY' THEN 'array'
     WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN 'envelope'
     ELSE 'other' END
"""
_DOCS_SQL = f"""
SELECT response_id, http_status, kind, CAST(i AS INT) AS position,
       CASE kind WHEN 'array' THEN json_extract(body, '$[' || i || ']')
                 ELSE json_extract(body, '$.results[' || i || ']') END AS doc
FROM (SELECT *, unnest(range(0, CAST(CASE kind WHEN 'array' THEN json_array_length(body)
                                          ELSE json_array_length(body, '$.results') END AS BIGINT))) AS i
      FROM (SELECT *, {_BODY_KIND_SQL} AS kind FROM api_responses) WHERE kind IN ('array', 'envelope'))
"""
READ_ENVELOPES_SQL = f"SELECT response_id, position, {_doc_json_sql()} FROM ({_DOCS_SQL}) WHERE kind = 'envelope'"
READ_JSON_ARRAY_SQL = f"SELECT response_id, position, {_doc_json_sql()} FROM ({_DOCS_SQL}) WHERE kind = 'array'"
CONFORM_POSTCODES_SQL = f"""
SELECT response_id, position, json_extract_string(doc, '$.location.postcode') AS postcode,
       json_extract_string(doc, '$.location.street.number') AS street_number
FROM ({_DOCS_SQL}) WHERE kind = 'envelope'
"""
API_FETCH_QUALITY_SQL = f"""
SELECT kind, count(*) AS n_responses, CAST(sum(n) AS BIGINT) AS n_documents FROM (
  SELECT kind, CASE kind WHEN 'array' THEN json_array_length(body)
                         WHEN 'envelope' THEN json_array_length(body, '$.results') ELSE 0 END AS n
  FROM (SELECT *, {_BODY_KIND_SQL} AS kind FROM api_responses)) GROUP BY kind
"""


def _required_paths_sql(doc: str = "doc") -> str:
    from changelake.schemas import REQUIRED_DOC_PATHS
    return " AND ".join(f"json_exists({doc}, '$.{p}')" for p in REQUIRED_DOC_PATHS)


LOAD_USERS_FROM_API_SQL = f"""
WITH ok AS (SELECT * FROM api_responses WHERE http_status = 200),
docs AS (SELECT * FROM ({_DOCS_SQL}) WHERE http_status = 200),
refused AS (SELECT response_id FROM ok WHERE body IS NULL OR NOT json_valid(body)
            UNION SELECT response_id FROM docs WHERE NOT ({_required_paths_sql()}))
SELECT (SELECT max(id) FROM user_snapshot) + row_number() OVER (ORDER BY response_id, position) AS id,
       response_id, position, {_doc_json_sql()}
FROM docs WHERE response_id NOT IN (SELECT response_id FROM refused)
"""
