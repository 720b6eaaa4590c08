"""Every stage of the corpus pipeline on the smallest tables and on odd ones."""

import numpy as np
import pytest

import corpus_pipeline
from changelake.llm import queries


def test_stages(spark, sf0001, tmp_path):
    docs = queries.table(spark, sf0001, "documents")
    sizes = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf0001)
        if number < 4:
            assert out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{number}")
        docs, before = spark.read.parquet(f"{tmp_path}/{number}"), docs
        sizes.append(docs.count())
        if number < 3:
            assert docs.select("doc_id").distinct().count() == sizes[-1]
            assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens for r in docs.collect())


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_documents(spark, odd, rows):
    docs = queries.table(spark, odd, "documents")
    docs = docs.limit(0) if rows == "none" else docs.union(docs.limit(5)).union(spark.createDataFrame([
        (None, "text without an id", None, None, None), (-1, None, None, None, None), (-2, "é" * 3000, "en", None, 1)], docs.schema))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() >= (0 if rows == "none" else 1)


def test_cut_characters_go_and_others_stay(spark):
    texts = ["A \ufffd sign", "\x01b \x01a \x01", "plain é"]
    rows = [(t.encode() + "é".encode()[:1], t) for t in texts] + [("é".encode()[1:] + t.encode(), t) for t in texts]
    rows.append(("a".encode() + "日".encode()[:2] + "日b".encode(), "a日b"))
    df = spark.createDataFrame(rows, "kept binary, want string")
    assert [r.got for r in df.select(corpus_pipeline._readable(df.kept).alias("got")).collect()] == [want for _, want in rows]
