"""Mixing sources to target weights by systematic sampling.

Every source has a target, in words; the ratio of target to size is what each of its
documents is expected to be emitted. The expected copies are summed up over the source's
documents, one random offset is added, and a document is emitted once for each integer
that its part of the sum crosses. Documents are summed up in order of size, so that every
run of neighbours gives its due and the words taken stay close to the target: they differ
from it by less than one of the source's largest documents.

The sum over a source of any size is spread over many tasks: documents are dealt out in
ranges of (source, size), positions are counted within each range, and the counts of the
ranges before it, one row for each range, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.workspace import work_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Random offsets that are drawn for a source. The one that comes closest to its target is used.
OFFSETS = 32


def n_words(text: Column | str) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times the source's own size.

    What a source can't take is shared again among the others by weight until none is above.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def copies(df: DataFrame, weights: Sequence[float], size: Column, key: str = "doc_id",
           source: str = "source", most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often to emit each document: ``key``, size, source_size, target and copies.

    Sources, sorted by code point with null last, take ``weights`` in turn, repeating. The
    table of sources, a row for each, is what passes through the driver. Reruns give the same
    result. Documents without words are emitted like others and count nothing. Rows with equal
    keys are counted one by one. An empty table gives no rows.
    """
    work_root(df.sparkSession)
    docs = df.select(F.col(key).alias("k"), F.col(source).alias("s"), size.alias("n"))
    found = docs.groupBy("s").agg(F.sum("n").alias("n")).collect()
    found.sort(key=lambda r: (r.s is None, r.s))
    turn = [weights[i % len(weights)] for i in range(len(found))]
    targets = source_targets([r.n for r in found], turn, most)
    table = df.sparkSession.createDataFrame(
        [(r.s, i, r.n, t, t / r.n if r.n else 0.0) for i, (r, t) in enumerate(zip(found, targets))],
        f"t {df.schema[source].dataType.simpleString()}, i int, source_size long, target double, ratio double")
    mixed = F.xxhash64("k", F.lit(seed))
    dealt = (docs.join(table, F.col("s").eqNullSafe(F.col("t")))
             .select("k", "n", "i", "source_size", "target", "ratio", mixed.alias("h"))
             .repartitionByRange("i", "n", "h")
             .withColumn("piece", F.spark_partition_id())
             .checkpoint())  # a range keeps its number when a task is repeated
    before = (dealt.groupBy("i", "piece").count()
              .withColumn("start", F.sum("count").over(
                  Window.partitionBy("i").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)))
              .select("i", "piece", F.coalesce("start", F.lit(0)).alias("start")))
    rank = F.row_number().over(Window.partitionBy("i", "piece").orderBy("n", "h", "k"))
    placed = dealt.withColumn("rank", rank).join(before, ["i", "piece"]).withColumn(
        "at", F.col("start") + F.col("rank"))

    def crossed(offset: Column) -> Column:
        return (F.floor(F.col("at") * F.col("ratio") + offset)
                - F.floor((F.col("at") - 1) * F.col("ratio") + offset))

    def draw(number: int) -> Column:
        return F.pmod(F.xxhash64("i", F.lit(seed), F.lit(number)), F.lit(1 << 30)) / float(1 << 30)

    taken = placed.groupBy("i", "target").agg(
        *(F.sum(crossed(draw(j)) * F.col("n")).alias(f"taken{j}") for j in range(OFFSETS)))
    best = taken.select("i", F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"taken{j}") - F.col("target")).alias("miss"), draw(j).alias("offset"))
        for j in range(OFFSETS)))).offset.alias("offset"))
    return placed.join(best, "i").select(
        F.col("k").alias(key), F.col("n").alias("size"), "source_size", "target",
        crossed(F.col("offset")).cast("int").alias("copies"))


def mix(df: DataFrame, weights: Sequence[float], text: str = "text", key: str = "doc_id",
        source: str = "source", most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixture: each row of ``df`` as often as ``copies`` says, with its columns unchanged.

    Rows that share a key, null included, are emitted equally often: as often as the first of
    them is due.
    """
    due = (copies(df, weights, n_words(text), key, source, most, seed)
           .groupBy(F.col(key).alias("due_key")).agg(F.max("copies").alias("due")))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))
    return (rows.join(due, F.col(f"row.{key}").eqNullSafe(F.col("due_key")))
            .where("due > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "due")))
            .select("row.*"))
