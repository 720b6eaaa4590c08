"""Meeting of every query vector with every candidate vector, in blocks of bounded size.

Queries and candidates are dealt into groups by their ids. Each pair of groups is one cell,
worked on by one task; its size is the same however large the tables are. Only each query's
best rows of a cell leave it, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries and candidates of a cell, on average.
CELL_QUERIES, CELL_CANDIDATES = 4096, 32_768

#: (query ids, query vectors, candidate ids, candidate vectors, k) to (query ids, ids, scores).
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a cell's rows, in order of id."""
    ids = table.column("id").to_numpy()
    flat = table.column("v").combine_chunks()
    values = (flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays(
        [c.flatten() for c in flat.chunks])).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], values.reshape(len(ids), -1)[order]


def first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows that have fewer than ``most`` equal vectors before them.

    With ids in order, no other row can be among the best ``most`` of any query, as equal
    vectors score alike and the smaller id goes first.
    """
    rows = np.ascontiguousarray(vectors + 0.0)  # makes -0.0 equal to 0.0
    _, kind = np.unique(rows.view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.argsort(kind, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(kind[order]) > 0])
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
    return np.sort(order[place < most])


def search(vectors: DataFrame, is_query: Column, kernel: Kernel, k: int, score_type: str,
           key: str, vector: str) -> DataFrame:
    """The ``k`` rows that ``kernel`` scores highest for each query: query_id, rank, key, score.

    Candidates are all rows but the query's own; ties go to the smaller id. Only vectors of
    equal length are compared. Ids should not repeat.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
                          F.size(vector).alias("dim"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    n = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    columns, lines = max(1, ceil(n[0] / CELL_CANDIDATES)), max(1, ceil(n[1] / CELL_QUERIES))

    def dealt(df: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        return df.select("id", "v", "dim", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            (q_ids, q), (ids, c) = _matrix(queries), _matrix(candidates)
            kept = first_copies(ids, c, k + 1)  # one more, for the query's own row
            found = kernel(q_ids, q, ids[kept], c[kept], k)
        else:
            found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2], pa.int64() if score_type == "long" else pa.float64())],
                        ["query_id", "id", "score"])

    cell = ["dim", "line", "column"]
    found = (dealt(rows.where("is_query"), "line", lines, "column", columns).groupBy(*cell)
             .cogroup(dealt(rows, "column", columns, "line", lines).groupBy(*cell))
             .applyInArrow(best, f"query_id long, id long, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
