"""Reports, checks and transforms over users rows and landed documents."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.columns import digits_only
from changelake.functions.dates import datetime_to_text as render_uk_text
from changelake.functions.dates import normalize_timestamp
from changelake.operators.graph import connected_components
from changelake.operators.ordered import join_unique
from changelake.operators.partitioning import broadcast_if_small
from changelake.operators.transforms import chart_counts, transform_fields
from changelake.plans.data import nat_codes, user_docs, user_snapshot
from changelake.schemas import LAKE_COLUMNS
from changelake.sinks.tables import append_table, ensure_database, ensure_table
from changelake.workspace import new_run_dir, unique_name

def user_counts_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per (country, gender, nat) exactly as stored, for dashboard charts."""
    return chart_counts(user_snapshot(spark, data_dir), ["country", "gender", "nat"])


USER_COUNTS_CHART_SQL = "SELECT country, gender, nat, count(*) AS n_users FROM user_snapshot GROUP BY ALL"


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per registration year (UTC) and nationality code."""
    year = F.substring(normalize_timestamp("registered"), 1, 4).cast("int")
    return (user_snapshot(spark, data_dir).groupBy(year.alias("reg_year"), "nat")
            .agg(F.count(F.lit(1)).alias("n_users")))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dob`` and ``registered`` rewritten as ``yyyy-MM-dd HH:mm:ss`` UTC (NULL if unreadable)."""
    return user_snapshot(spark, data_dir).select(
        "id", normalize_timestamp("dob").alias("dob"), normalize_timestamp("registered").alias("registered"))


def datetime_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates rendered in UK civil time with the zone label, as the source table stores them."""
    return user_snapshot(spark, data_dir).select(
        "id", render_uk_text("dob").alias("dob_text"), render_uk_text("registered").alias("registered_text"))


def mask_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Password, phone and cell removed; email replaced by a SHA-256 that still matches equals."""
    rules = {"email": "email_sha256", "password": "drop", "phone": "drop", "cell": "drop"}
    return transform_fields(user_snapshot(spark, data_dir), rules).select(*LAKE_COLUMNS)


def nat_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose country differs from the country of their (known) nationality code."""
    codes = broadcast_if_small(nat_codes(spark, data_dir).select(
        "nat", F.col("country").alias("expected_country")))
    j = user_snapshot(spark, data_dir).join(codes, "nat")
    differs = (F.col("country").isNull() | (F.trim("country") == "")
               | (F.lower(F.trim("country")) != F.lower("expected_country")))
    return j.where(differs).select("id", "nat", "country", "expected_country")


NAT_COUNTRY_MISMATCH_SQL = """
SELECT u.id, u.nat, u.country, n.country AS expected_country
FROM user_snapshot u JOIN nat_codes n ON u.nat = n.nat
WHERE u.country IS NULL OR trim(u.country) = '' OR lower(trim(u.country)) <> lower(n.country)
"""



def validation_failures(df: DataFrame, known_nats: DataFrame) -> DataFrame:
    """Add ``failed``: the names of the rules a row breaks, in ascending order."""
    nats = broadcast_if_small(known_nats.select(F.col("nat").alias("_known")).distinct())
    j = df.join(nats, df["nat"] == nats["_known"], "left")
    email = F.trim("email")
    domain = F.substring_index(email, "@", -1)
    email_ok = ((F.size(F.split(email, "@", -1)) == 2) & (F.length(F.substring_index(email, "@", 1)) > 0)
                & domain.rlike(r"^.+\..+$"))
    rules = {
        "country": F.col("country").isNull() | (F.trim("country") == ""),
        "dob": normalize_timestamp("dob").isNull(),
        "email": ~F.coalesce(email_ok, F.lit(False)),
        "gender": ~F.coalesce(F.col("gender").isin("female", "male"), F.lit(False)),
        "nat": F.col("_known").isNull(),
        "registered": normalize_timestamp("registered").isNull(),
    }
    failed = F.filter(F.array(*(F.when(cond, F.lit(name)) for name, cond in sorted(rules.items()))),
                      lambda x: x.isNotNull())
    return j.withColumn("failed", failed).drop("_known")


def validate_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine users rows that break a field rule; passing rows go on unchanged.

    Both outputs are written as tables, the quarantine with the whole rows and the rules
    that they break; id and rules of these are returned.
    """
    root = new_run_dir(spark, "validate")
    db = ensure_database(spark, unique_name("checks"), f"{root}/db")
    checked = validation_failures(user_snapshot(spark, data_dir), nat_codes(spark, data_dir))
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    ensure_table(spark, f"{db}.quarantine", checked.schema, f"{root}/quarantine")
    ensure_table(spark, f"{db}.users", user_snapshot(spark, data_dir).schema, f"{root}/users")
    append_table(checked.where(F.size("failed") > 0), f"{db}.quarantine")
    append_table(checked.where(F.size("failed") == 0).select(*LAKE_COLUMNS), f"{db}.users")
    return spark.table(f"{db}.quarantine").select("id", "failed")


def sample_users_by_country(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample: each row kept with probability ``fraction``, per country.

    The draw is a hash of (seed, id), so it is reproducible and does not depend
    on partitioning or task retries; with one rate for every stratum, this is
    exactly an independent draw per row within each country.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
    return (user_snapshot(spark, data_dir).where(draw < F.lit(int(fraction * buckets)))
            .select("id", "country"))


def _uuid_key() -> F.Column:
    return F.lower(F.trim(F.col("login.uuid")))


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login uuids held by two or more landed documents, with their doc ids in order.

    Counting first keeps the lists to the keys that repeat.
    """
    d = user_docs(spark, data_dir).select(_uuid_key().alias("uuid"), "doc_id").where(F.col("uuid").isNotNull())
    repeated = d.groupBy("uuid").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") >= 2)
    lists = (join_unique(d, repeated.select("uuid"), "uuid", "left_semi").groupBy("uuid")
             .agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")))
    return repeated.join(lists, "uuid").select("uuid", "n_docs", "doc_ids")


def identity_edges(docs: DataFrame) -> DataFrame:
    """(doc_id, key) pairs: normalised email, login uuid, and phone digits (six or more)."""
    phone = digits_only("phone")
    keys = F.array(
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.lower(F.trim("email")))),
        F.when(F.col("login.uuid").isNotNull(), F.concat(F.lit("u:"), _uuid_key())),
        F.when(F.length(phone) >= 6, F.concat(F.lit("p:"), phone)))
    return (docs.select("doc_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull()))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked (transitively) by email, uuid or phone: doc_id and cluster_id.

    Only keys shared by two or more documents create links, so singletons drop
    out before the iterations start.
    """
    edges = identity_edges(user_docs(spark, data_dir))
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    linking = join_unique(edges, shared.select("key"), "key", "left_semi")
    comp = connected_components(linking)
    return comp.select("doc_id", F.col("component").alias("cluster_id"))


def approx_distinct_emails_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised emails per document country (HyperLogLog++, 1% error)."""
    d = user_docs(spark, data_dir)
    return d.groupBy(F.col("location.country").alias("country")).agg(
        F.approx_count_distinct(F.lower(F.trim("email")), 0.01).cast("double").alias("n_emails_est"))


def _normal_form_sql(col: str) -> str:
    v = f"trim({col})"
    iso = r"'^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z$'"
    sql_form = r"'^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$'"
    named = r"'^([a-z]{3}) ([a-z]{3}) (\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (gmt|bst) (\d{4})$'"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def ts(src: str, pat: str, idx: list[int], month: str | None = None) -> str:
        parts = [f"CAST(regexp_extract({src}, {pat}, {i}) AS INT)" for i in idx]
        if month is not None:
            parts[1] = month
        y, mo, d, h, mi, s = parts
        return (f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {mo}, {d}, {h}, {mi}, {s}),"
                f" '%Y-%m-%d %H:%M:%S')")
    low = f"lower({v})"
    month = f"list_position({months}, regexp_extract({low}, {named}, 2))"
    named_ts = (f"{ts(low, named, [8, 2, 3, 4, 5, 6], month)} - CASE regexp_extract({low}, {named}, 7) "
                f"WHEN 'bst' THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END")
    return (f"strftime(CASE WHEN regexp_matches({v}, {iso}) THEN {ts(v, iso, [1, 2, 3, 4, 5, 6])} "
            f"WHEN regexp_matches({v}, {sql_form}) THEN {ts(v, sql_form, [1, 2, 3, 4, 5, 6])} "
            f"WHEN regexp_matches({low}, {named}) AND {month} > 0 THEN {named_ts} END, '%Y-%m-%d %H:%M:%S')")


NORMALIZE_TIMESTAMPS_SQL = (f"SELECT id, {_normal_form_sql('dob')} AS dob, "
                            f"{_normal_form_sql('registered')} AS registered FROM user_snapshot")
REGISTRATION_COHORTS_SQL = (f"SELECT CAST(substr({_normal_form_sql('registered')}, 1, 4) AS INT) AS reg_year, "
                            "nat, count(*) AS n_users FROM user_snapshot GROUP BY ALL")


def _uk_text_sql(col: str) -> str:
    utc = f"CAST({_normal_form_sql(col)} AS TIMESTAMP)"
    local = f"timezone('Europe/London', timezone('UTC', {utc}))"
    hours = f"CAST(date_diff('minute', {utc}, {local}) / 60 AS INT)"
    label = f"CASE {hours} WHEN 0 THEN 'GMT' WHEN 1 THEN 'BST' WHEN 2 THEN 'BDST' END"
    return (f"strftime({local}, '%a %b %d %H:%M:%S') || ' ' || {label} || ' ' || strftime({local}, '%Y')")


DATETIME_TO_TEXT_SQL = (f"SELECT id, {_uk_text_sql('dob')} AS dob_text, "
                        f"{_uk_text_sql('registered')} AS registered_text FROM user_snapshot")

MASK_PERSONAL_FIELDS_SQL = "SELECT " + ", ".join(
    "sha256(lower(trim(email))) AS email" if c == "email" else
    f'NULL::VARCHAR AS "{c}"' if c in ("password", "phone", "cell") else f'"{c}"'
    for c in LAKE_COLUMNS) + " FROM user_snapshot"

DUPLICATE_PEOPLE_SQL = """
SELECT lower(trim(login.uuid)) AS uuid, count(*) AS n_docs, list_sort(list(doc_id)) AS doc_ids
FROM user_docs WHERE login.uuid IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

VALIDATE_USER_ROWS_SQL = f"""
SELECT id, failed FROM (
  SELECT id, list_filter([
      CASE WHEN country IS NULL OR trim(country) = '' THEN 'country' END,
      CASE WHEN {_normal_form_sql('dob')} IS NULL THEN 'dob' END,
      CASE WHEN NOT coalesce(len(string_split(trim(email), '@')) = 2
                         AND length(split_part(trim(email), '@', 1)) > 0
                         AND regexp_matches(split_part(trim(email), '@', 2), '^.+[.].+$'), false) THEN 'email' END,
      CASE WHEN NOT coalesce(gender IN ('female', 'male'), false) THEN 'gender' END,
      CASE WHEN nat IS NULL OR nat NOT IN (SELECT nat FROM nat_codes) THEN 'nat' END,
      CASE WHEN {_normal_form_sql('registered')} IS NULL THEN 'registered' END], lambda x: x IS NOT NULL) AS failed
  FROM user_snapshot) WHERE len(failed) > 0
"""
