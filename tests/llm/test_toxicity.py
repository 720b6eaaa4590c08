"""Toxic documents among fluent ones, told apart by labelled words."""

import numpy as np

from changelake.llm import queries, toxicity


def test_held_out_documents(spark, sf001):
    docs = queries.table(spark, sf001, "documents").join(
        queries.table(spark, sf001, "labels").where("quality = 1"), "doc_id").selectExpr("*", "true as kept")
    model = toxicity.fit(docs.where("doc_id % 2 = 0"))
    rows = toxicity.reject(docs.where("doc_id % 2 = 1"), model).collect()
    kept = {t: np.mean([r.kept for r in rows if r.toxic == t]) for t in (0, 1)}
    assert kept[0] > 0.97 and kept[1] < 0.4


def test_odd_rows(spark):
    # Made-up texts: "grub" stands for an insult.
    rows = [(i, f"plain words {i} here", 0) for i in range(40)] + [(i, f"plain GRUB, {i} here", 1) for i in range(40, 80)]
    model = toxicity.fit(spark.createDataFrame(rows, "id int, text string, toxic int"))
    new = [(1, "you grub!", True), (1, "you grub!", True), (2, "you grubby", True), (3, None, False), (4, "", False),
           (5, "plain words", True), (5, "plain words", True)]
    df = spark.createDataFrame(new, "id int, text string, kept boolean")
    got = toxicity.reject(df, model)
    assert got.columns == df.columns
    assert sorted((r.id, r.kept) for r in got.collect()) == [
        (1, False), (1, False), (2, True), (3, False), (4, False), (5, True), (5, True)]
    clean = toxicity.fit(spark.createDataFrame(rows[:40], "id int, text string, toxic int"))
    assert toxicity.reject(df, clean).where("kept").count() == 5
