"""The operators applied to the ``documents``, ``pages`` and ``embeddings`` tables of a folder.

Every function takes the session and the folder, and works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import (
    bpe,
    html_text,
    mixing,
    near_dups,
    nearest,
    quality,
    repeats,
    sharding,
    token_links,
    topk,
    toxicity,
    trusted_ratio,
)
from changelake.operators.partitioning import broadcast_if_small

# Training reads this many shards in parallel.
SHARDS = [f"shard-{i:04d}" for i in range(256)]
# Sources take these weights in turn.
MIX_WEIGHTS = (1, 2, 3)
# Ids of trusted documents are broadcast up to this number (8 MB), else joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    definition = bpe.tokenizer_definition()
    ids = bpe.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), definition)
    return bpe.decode_ids(ids.drop("text"), definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot and shard of every document, by its id."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return sharding.place(docs, "doc_id", SHARDS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources, weighted 1, 2 and 3 in turn, takes of each document."""
    docs = table(spark, data_dir, "documents")
    due = mixing.copies(docs, MIX_WEIGHTS, mixing.n_words("text"))
    return due.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = table(spark, data_dir, "pages")
    texts = html_text.extract_text(pages, weights=html_text.fit_weights(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other embeddings, by cosine, of every fiftieth."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def top_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest inner products, in whole numbers, of every hundredth embedding."""
    return topk.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The model of all documents that are labelled as good and not toxic."""
    labels = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.fit(docs.join(broadcast_if_small(labels, MAX_BROADCAST_IDS), "doc_id", "left_semi"))


def toxic_words(spark: SparkSession, data_dir: str) -> toxicity.ToxicWords:
    """Evidence of words, from all documents that are labelled as toxic or not and read well."""
    labels = table(spark, data_dir, "labels").where("quality = 1").select("doc_id", "toxic")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(broadcast_if_small(labels, MAX_BROADCAST_IDS), "doc_id"))


def judged(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with perplexity, threshold, and ``kept`` where they read like trusted text and are not toxic."""
    rated = quality.classify(docs, quality_model(spark, data_dir))
    return toxicity.reject(rated, toxic_words(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, the threshold of its language and whether it is kept."""
    return judged(spark, table(spark, data_dir, "documents").select("doc_id", "lang", "text"), data_dir).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return near_dups.near_duplicates(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, how much of it occurs earlier, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return repeats.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    digest = token_links.align(table(spark, data_dir, "documents"),
                               groups=lambda written: F.when(written == "", "").otherwise(F.sha2(written, 256)))
    return digest.withColumnRenamed("groups", "groups_sha256")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What rules count in every document, and whether it reads like the trusted ones.

    Trusted are documents that are labelled as good and not toxic.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("trusted")).distinct()
    model = trusted_ratio.fit(docs.join(broadcast_if_small(trusted, MAX_BROADCAST_IDS), "doc_id", "left"))
    judged_docs = trusted_ratio.judge(docs, model)
    return judged_docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                              "kept", "word_ratio", "pair_ratio")
