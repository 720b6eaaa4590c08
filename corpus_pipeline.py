"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes the session, the documents that the stage before it kept and the folder with
the other tables. All but the last return the columns of the documents table. ``run`` writes
what a stage returns and hands what it reads back to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import bpe, mixing, near_dups, queries, repeats
from changelake.operators.partitioning import broadcast_if_small
from changelake.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language and are not toxic."""
    return queries.judged(spark, docs, sf_dir).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    others = near_dups.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(broadcast_if_small(others, queries.MAX_BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def _readable(kept: Column) -> Column:
    """What is left of a text, without the bytes of characters that were cut in two.

    Such bytes become replacement characters, which are then removed; those that the text had
    itself stand aside as a pair of characters meanwhile.
    """
    mark, own, bad = "\x01", "\x01b", "\ufffd"
    text = F.replace(F.replace(kept.cast("string"), F.lit(mark), F.lit("\x01a")), F.lit(bad), F.lit(own))
    whole = F.replace(F.make_valid_utf8(text), F.lit(bad), F.lit(""))
    return F.replace(F.replace(whole, F.lit(own), F.lit(bad)), F.lit("\x01a"), F.lit(mark))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; characters cut in two at an end go as well."""
    left = repeats.remove_repeats(docs)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(_readable(F.col("kept")))
    return (left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the targets of their sources ask for."""
    return mixing.mix(docs, queries.MIX_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, packed for training."""
    ids = bpe.encode_texts(docs, bpe.tokenizer_definition())
    return ids.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table of a folder."""
    docs, folder = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
