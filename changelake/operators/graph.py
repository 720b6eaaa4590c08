"""Connected components over documents linked by shared keys.

Documents and keys form a bipartite graph. Labels start as the document ids
and are propagated until nothing changes: each key takes the smallest label
of its documents (an aggregation, combined map-side, so a key shared by
millions of documents costs one row per task before the shuffle), each
document takes the smallest label of its keys, and a pointer-jumping step
(label of the label) shortens long chains so the number of rounds grows with
the logarithm of the component diameter. Each round is checkpointed into the
session's checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.ordered import DEFAULT_PIECE_ROWS, hot_keys, join_split, join_unique
from changelake.workspace import work_root


def connected_components(edges: DataFrame, node: str = "doc_id", key: str = "key",
                         checkpoint_every: int = 1, hot_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """``node`` and ``component`` (smallest node id of its component) for every node in ``edges``.

    ``edges`` holds (node, key) pairs; two nodes are linked when they share a key.
    Iterates to convergence: there is no round limit, and every round strictly
    lowers at least one label until none changes.
    """
    work_root(edges.sparkSession)  # checkpoints go to the session's shared folder
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint()
    hot = hot_keys(e, "k", hot_rows)  # the edges stay the same, so their hot keys do too
    hot = None if hot is None else hot.checkpoint()
    labels = e.select("n").distinct().withColumn("c", F.col("n"))
    rounds = 0
    while True:
        rounds += 1
        key_min = e.join(labels, "n").groupBy("k").agg(F.min("c").alias("kc"))
        spread = join_split(e, key_min, "k", hot).groupBy("n").agg(
            F.min("kc").alias("c2"))
        stepped = (labels.join(spread, "n", "left")
                   .select("n", F.least("c", F.coalesce("c2", "c")).alias("c")))
        parents = stepped.select(F.col("n").alias("c"), F.col("c").alias("cc"))
        jumped = (join_unique(stepped, parents, "c", "left", hot_rows=hot_rows)
                  .select("n", F.least("c", F.coalesce("cc", "c")).alias("c")))
        if rounds % checkpoint_every == 0:
            jumped = jumped.checkpoint()
        changed = (jumped.alias("x").join(labels.alias("y"), "n")
                   .where(F.col("x.c") != F.col("y.c")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("c").alias("component"))
