"""Nearest neighbours by cosine, found through products of 8-bit matrices.

Vectors are scaled to length one and rounded to 8 bits. A tile of queries times a tile of
candidates gives approximate cosines, and the lengths of the rounding errors bound how far
they can be off. Only pairs that may still be among the best are computed again from the
original vectors, in double precision, and kept in a heap for each query. So the result is
exact although nearly all of the work is done on small integers.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm import vectors

TILE_QUERIES, TILE_CANDIDATES = 512, 4096
# Allowance for rounding in the bounds themselves.
_SLACK = 1e-6


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, the lengths of the rows they stand for and of their errors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)


def best_cosines(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, c: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` candidates with the largest cosine: query ids, ids and cosines."""
    q, c = q.astype(np.float64), c.astype(np.float64)
    q_length, c_length = np.sqrt((q * q).sum(axis=1)), np.sqrt((c * c).sum(axis=1))
    q8, q_scale, q_back, q_error = _rounded(q / q_length[:, None])
    c8, c_scale, c_back, c_error = _rounded(c / c_length[:, None])
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    for at in range(0, len(q), TILE_QUERIES):
        lines = slice(at, at + TILE_QUERIES)
        # Whole numbers up to 2^24 are exact in single precision, which has the fast product.
        left = q8[lines].astype(np.float32)
        floor = np.full(len(left), -np.inf)
        for start in range(0, len(c), TILE_CANDIDATES):
            tile = slice(start, start + TILE_CANDIDATES)
            near = (left @ c8[tile].astype(np.float32).T) * q_scale[lines, None] * c_scale[None, tile]
            error = (q_error[lines, None] * (c_back + c_error)[None, tile]
                     + q_back[lines, None] * c_error[None, tile] + _SLACK)
            if near.shape[1] > k:  # one more, as a query may meet its own row
                least = np.partition(near - error, near.shape[1] - k - 1, axis=1)[:, -k - 1]
                floor = np.maximum(floor, least)
            line, place = np.nonzero(near + error >= floor[:, None])
            other = q_ids[at + line] != ids[start + place]
            line, place = line[other], place[other] + start
            for part in range(0, len(line), 1 << 16):
                i, j = at + line[part:part + (1 << 16)], place[part:part + (1 << 16)]
                cosines = (q[i] * c[j]).sum(axis=1) / (q_length[i] * c_length[j])
                for row, cosine, own in zip(i.tolist(), cosines.tolist(), ids[j].tolist()):
                    if len(heaps[row]) < k:
                        heapq.heappush(heaps[row], (cosine, -own))
                    else:
                        heapq.heappushpop(heaps[row], (cosine, -own))
            floor = np.maximum(floor, [h[0][0] - _SLACK if len(h) == k else -np.inf for h in heaps[lines]])
    found = [(q_id, -own, cosine) for q_id, heap in zip(q_ids.tolist(), heaps) for cosine, own in heap]
    return tuple(np.array(x) for x in zip(*found)) if found else (q_ids[:0], ids[:0], np.empty(0))


def nearest(df: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows by cosine: query_id, rank, ``key``, score.

    Ties go to the smaller id. A query with fewer candidates gets them all. Vectors that are
    null, empty, zero or hold null or non-finite components take no part.
    """
    rows = df.where(vectors.usable(vector)).where(F.exists(vector, lambda x: x != 0))
    return vectors.search(rows, is_query, best_cosines, k, "double", key, vector)
