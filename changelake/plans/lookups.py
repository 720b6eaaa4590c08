"""A users table stored so that lookups by country and by registration year both read few files.

Users are placed on a square: by country along one side and by registration year along the
other, each taking as much of its side as it has users. Files follow a space-filling curve over
the square, so each holds a compact patch of it: few countries and few years. An index tells
which files hold a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.dates import normalize_timestamp
from changelake.operators.partitioning import broadcast_if_small
from changelake.plans.data import user_snapshot
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from changelake.workspace import new_run_dir

FILES = 64
# Bits of a place along either side of the square.
_BITS = 12


def lookup_values() -> dict[str, Column]:
    """What users are looked up by: the country as stored, and the year (UTC) of registration as text."""
    return {"country": F.col("country"), "year": F.substring(normalize_timestamp("registered"), 1, 4).cast("int").cast("string")}


def _places(users: DataFrame, value: Column, name: str) -> DataFrame:
    """Each different value with the middle of its stretch of the side, in units of 1 / 2^_BITS."""
    counts = users.groupBy(value.alias(name)).agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(name))  # one row for each value, not for each user
    whole = F.sum("_n").over(Window.partitionBy())
    middle = (upto - F.col("_n") / 2) / whole * (1 << _BITS)
    return counts.select(F.col(name).alias(f"_{name}"), F.floor(middle).cast("long").alias(f"_{name}_at"))


def store_for_lookups(users: DataFrame, folder: str, n_files: int = FILES) -> None:
    """Write users to ``folder/users`` in ``n_files`` files of about the same size, and their index beside it."""
    placed = users
    for name, value in lookup_values().items():
        places = broadcast_if_small(_places(users, value, name))
        placed = placed.join(places, value.eqNullSafe(F.col(f"_{name}")))
    curve = F.lit(0).cast("long")
    for bit in range(_BITS):
        for side, at in enumerate(("_country_at", "_year_at")):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(at, bit).bitwiseAND(F.lit(1)), 2 * bit + side))
    (placed.repartitionByRange(n_files, curve, "id").select(*LAKE_COLUMNS).write.parquet(f"{folder}/users"))
    stored = users.sparkSession.read.schema(LAKE_SCHEMA).parquet(f"{folder}/users")
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("lookup"), value.alias("value")) for name, value in lookup_values().items())))
    (stored.select(F.input_file_name().alias("file"), pairs.alias("p")).groupBy("p.lookup", "p.value", "file").count()
     .write.parquet(f"{folder}/index"))


def look_up(spark: SparkSession, folder: str, by: str, value: str | None) -> DataFrame:
    """The users with a country, or a registration year, from the files that have any."""
    index = spark.read.parquet(f"{folder}/index").where((F.col("lookup") == by) & F.col("value").eqNullSafe(F.lit(value)))
    found = [r.file for r in index.select("file").collect()]
    if not found:
        return spark.createDataFrame([], LAKE_SCHEMA)
    return spark.read.schema(LAKE_SCHEMA).parquet(*found).where(lookup_values()[by].eqNullSafe(F.lit(value)))


def store_users_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country and registration year of the snapshot, its users and the files that a lookup opens."""
    folder = new_run_dir(spark, "lookups")
    store_for_lookups(user_snapshot(spark, data_dir), folder)
    index = spark.read.parquet(f"{folder}/index")
    total = index.agg(F.count_distinct("file").alias("files_total"))
    return (index.groupBy("lookup", "value").agg(F.sum("count").alias("n_users"), F.count("*").alias("files_read"))
            .join(F.broadcast(total)).select("lookup", "value", "n_users", "files_read", "files_total"))
