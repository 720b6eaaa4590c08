"""Vector searches against brute force, with ties, copies and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import nearest, queries, topk, vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def rows():
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 8)).astype(np.float32)
    data[100:250] = data[7]  # one very common vector
    data[300] = -0.0
    data[301] *= 1e-12
    data[302] *= 1e3
    data[303] = 2 * data[304]
    out = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    return out + [(1000, None, "x"), (1010, [None] * 8, "x"), (1020, [math.nan] * 8, "x"), (1030, [math.inf] * 8, "x"),
                  (1040, [], "x"), (1050, [1.0, 2.0], "x"), (1060, [2.0, 1.0], "x")]


def brute(data, every, k, score):
    valid = {i: np.array(v, np.float64) for i, v, _ in data if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in valid.items():
        if q % every == 0 and score(a, a) is not None:
            found = [(-s, i) for i, b in valid.items() if i != q and len(a) == len(b) and (s := score(a, b)) is not None]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def cosine(a, b):
    lengths = np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())
    return float((a * b).sum() / lengths) if lengths else None


def product(a, b):
    return int(np.floor(1024 * a).astype(int) @ np.floor(1024 * b).astype(int))


@pytest.fixture(params=[(4096, 32768), (7, 60)])
def cells(request, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_QUERIES", request.param[0])
    monkeypatch.setattr(vectors, "CELL_CANDIDATES", request.param[1])


def test_nearest(spark, cells):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = sorted(map(tuple, nearest.nearest(df, F.col("vec_id") % 10 == 0, 5).collect()))
    want = brute(rows(), 10, 5, cosine)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1e-12)
    exact = {r[0] for r in want if len({round(x[3], 12) for x in want if x[0] == r[0]}) == 5}
    assert [r[:3] for r in got if r[0] in exact] == [r[:3] for r in want if r[0] in exact]
    # A query equal to the common vector gets its copies in order of id.
    assert [r[2] for r in got if r[0] == 110] == [7, 100, 101, 102, 103]


def test_top_products(spark, cells):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = sorted(map(tuple, topk.top_products(df, F.col("vec_id") % 10 == 0, 10).collect()))
    assert got == brute(rows(), 10, 10, product)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest(empty, F.lit(True), 5).count() == topk.top_products(empty, F.lit(True), 5).count() == 0


def test_embeddings(spark, odd):
    data = [(r.vec_id, r.embedding, "") for r in queries.table(spark, odd, "embeddings").collect()]
    got = sorted(map(tuple, queries.top_vector_products(spark, odd).collect()))
    assert got == brute(data, 100, 10, product)
    near = sorted(map(tuple, queries.nearest_vectors(spark, odd).collect()))
    want = brute(data, 50, 5, cosine)
    assert [r[:2] for r in near] == [r[:2] for r in want]
    assert [r[3] for r in near] == pytest.approx([r[3] for r in want], abs=1e-12)
