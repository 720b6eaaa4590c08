"""Toxic texts, found by the words that labelled toxic documents use more than others do.

Toxic text can be as fluent as any, so how surprising it is as a whole says little. A
likelihood-ratio test finds the words that toxic documents hold more often than chance
explains. The evidence of such a word is the log odds of meeting it in a toxic rather than in
a clean document, and a text's evidence is the sum over its different words.

Labelled documents are split into halves with evidence each. The limit comes from how each
half's clean documents look by the other half's evidence, so it holds for unseen text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.partitioning import broadcast_if_small
from changelake.workspace import work_root

# Least likelihood-ratio statistic of a word; chance exceeds it once in 10,000 words.
LEAST_RATIO = 15.0
# The limit is this quantile of the clean documents' evidence.
QUANTILE = 0.99
# Words or texts are broadcast up to this number, else joined by a shuffle.
MAX_BROADCAST = 1_000_000


@dataclass(frozen=True)
class ToxicWords:
    """Each ``word`` with its evidence in either half, ``e0`` and ``e1``, and the limit for a text."""

    words: DataFrame
    limit: float


def _words(text: str) -> Column:
    """Different words of a text in lower case; what is neither letter nor digit parts them."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))


def _text_id(text: str) -> Column:
    """Stands for a text, so that texts need not be moved."""
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))


def _surplus(seen: Column, expected: Column) -> Column:
    """One term of the likelihood-ratio statistic."""
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def _evidence(texts: DataFrame, words: DataFrame, text: str, evidence: Column) -> DataFrame:
    """``id`` and ``evidence`` of the different texts that have any."""
    found = texts.select(_text_id(text).alias("id"), F.explode(_words(text)).alias("word"))
    return (found.join(broadcast_if_small(words, MAX_BROADCAST), "word")
            .select("id", "word", evidence.alias("e")).distinct()
            .groupBy("id").agg(F.sum("e").alias("evidence")))


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicWords:
    """Evidence of words and the limit, from all ``labelled`` documents; ``toxic`` is 0 or 1.

    Copies of a text share a half. Three numbers reach the driver for each half.
    """
    work_root(labelled.sparkSession)
    docs = labelled.where(F.col(toxic).isin(0, 1)).select(
        text, F.col(toxic).alias("toxic"), F.pmod(F.xxhash64(text), F.lit(2)).alias("half"))
    groups = {f"{kind}{half}": (F.col("toxic") == t) & (F.col("half") == half)
              for half in (0, 1) for t, kind in enumerate(("clean", "toxic"))}
    n = docs.agg(*(F.count_if(found).alias(name) for name, found in groups.items())).first()
    counts = (docs.select("toxic", "half", F.explode(_words(text)).alias("word")).where("word != ''")
              .groupBy("word").agg(*(F.count_if(found).alias(name) for name, found in groups.items())))

    def odds(half: int) -> Column:
        toxic_docs, clean_docs = n[f"toxic{half}"], n[f"clean{half}"]
        if not toxic_docs or not clean_docs:
            return F.lit(0.0)
        t, c = F.col(f"toxic{half}"), F.col(f"clean{half}")
        share = (t + c) / (toxic_docs + clean_docs)
        ratio = 2 * (_surplus(t, toxic_docs * share) + _surplus(toxic_docs - t, toxic_docs * (1 - share))
                     + _surplus(c, clean_docs * share) + _surplus(clean_docs - c, clean_docs * (1 - share)))
        found = F.log((t + 0.5) / (toxic_docs + 1)) - F.log((c + 0.5) / (clean_docs + 1))
        return F.when((t > toxic_docs * share) & (ratio > LEAST_RATIO), F.greatest(found, F.lit(0.0))).otherwise(0.0)

    words = counts.select("word", odds(0).alias("e0"), odds(1).alias("e1")).where("e0 > 0 or e1 > 0").checkpoint()
    limits = []
    for half in (0, 1):
        clean = docs.where(groups[f"clean{half}"])
        found = _evidence(clean, words, text, F.col(f"e{1 - half}"))
        scores = (clean.select(_text_id(text).alias("id")).join(found, "id", "left")
                  .select(F.coalesce("evidence", F.lit(0.0)).alias("evidence")))
        limits.append(scores.agg(F.percentile_approx("evidence", QUANTILE, 10_000)).first()[0] or 0.0)
    return ToxicWords(words, max(limits))


def reject(df: DataFrame, model: ToxicWords, text: str = "text", kept: str = "kept") -> DataFrame:
    """``df`` with ``kept`` false where the text is toxic; all else stays as it is."""
    mean = (F.col("e0") + F.col("e1")) / 2
    toxic = (_evidence(df, model.words, text, mean).where(F.col("evidence") > model.limit)
             .select(F.col("id").alias("_toxic_id")).checkpoint())
    rows = df.withColumn("_text_id", _text_id(text))
    joined = rows.join(broadcast_if_small(toxic, MAX_BROADCAST), F.col("_text_id") == F.col("_toxic_id"), "left")
    return (joined.withColumn(kept, F.col(kept) & F.col("_toxic_id").isNull())
            .drop("_text_id", "_toxic_id"))
