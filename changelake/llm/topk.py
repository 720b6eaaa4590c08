"""Exact search for the largest inner products through vector approximations.

Every component of a candidate is known at first only by the cell of a coarse grid that it
lies in, one byte instead of eight. The corners of the cells bound a candidate's inner
product with a query. Exact vectors are read in the order of these bounds, the most
promising first, until the k-th best product found is above every bound that is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from changelake.llm import vectors

# Components are scaled by this and rounded down to whole numbers.
SCALE = 1024
_CELLS = 256
# Exact vectors that are read at first; each further step reads twice as many.
_FIRST_READ = 64


def whole(x: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) as 64-bit integers."""
    return np.floor(SCALE * x.astype(np.float64)).astype(np.int64)


def best_products(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` candidates with the largest product: query ids, ids and products."""
    q, c = whole(q), whole(c)
    base = c.min(axis=0)
    width = int((c.max(axis=0) - base).max()) // _CELLS + 1
    cells = ((c - base) // width).astype(np.uint8).astype(np.float64)
    # A component lies from its cell's lower corner to width - 1 above it.
    upper_corner = q @ base + np.maximum(q, 0).sum(axis=1) * (width - 1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(q), 256):
        bounds = cells @ (q[at:at + 256].T * float(width))
        for i in range(at, min(at + 256, len(q))):
            bound = bounds[:, i - at] + upper_corner[i]
            bound[ids == q_ids[i]] = -np.inf
            read, step = np.empty(0, np.int64), _FIRST_READ
            products, left = np.empty(0, np.int64), np.flatnonzero(bound > -np.inf)
            while len(left):
                if len(left) > step:
                    order = np.argpartition(-bound[left], step)
                    now, left = left[order[:step]], left[order[step:]]
                else:
                    now, left = left, left[:0]
                read, products = np.r_[read, now], np.r_[products, c[now] @ q[i]]
                best = np.lexsort((ids[read], -products))[:k]
                read, products = read[best], products[best]
                if len(read) == k:
                    left = left[bound[left] >= products[-1]]
                step *= 2
            out.append((np.full(len(read), q_ids[i]), ids[read], products))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_products(df: DataFrame, is_query: Column, k: int, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` other rows with the largest inner product of whole-number vectors.

    Returns query_id, rank, ``key`` and score. Ties go to the smaller id. A query with fewer
    candidates gets them all. Vectors that are null, empty or hold null or non-finite
    components take no part. Products must stay below 2^53, as they do for components up to
    a thousand in some thousand dimensions.
    """
    return vectors.search(df.where(vectors.usable(vector)), is_query, best_products, k, "long", key, vector)
