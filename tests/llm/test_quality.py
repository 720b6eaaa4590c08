"""The language model against a plain one, and what the classifier keeps."""

import math
import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import quality, queries
from tests.conftest import data_root

SCHEMA = "doc_id int, text string, lang string, kept string"


def plain_model(grams, symbols):
    """Interpolated modified Kneser-Ney probabilities of tuples, by the textbook formulas."""
    levels = [Counter(grams)]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(g[1:] for g in levels[-1]))
    models = []
    for counts in levels:
        n = [sum(c == i for c in counts.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else 0
        d = [i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)] if all(n) else [0.5, 0.75, 1.0]
        d = [min(max(x, 0.1), i + 0.9) for i, x in enumerate(d)]
        total, left = defaultdict(int), defaultdict(float)
        for gram, c in counts.items():
            total[gram[:-1]] += c
            left[gram[:-1]] += d[min(c, 3) - 1]
        models.append((counts, d, total, left))

    def probability(gram, level=0):
        if not gram:
            return 1 / symbols
        counts, d, total, left = models[level]
        context, c = gram[:-1], counts.get(gram, 0)
        lower = probability(gram[1:], level + 1)
        if context not in total:
            return lower
        return ((c - d[min(c, 3) - 1] if c else 0) + left[context] * lower) / total[context]

    probability.single = lambda word: probability((word,), 1)
    return probability


def run(number):
    return tuple(number // quality.SYMBOLS**i % quality.SYMBOLS for i in reversed(range(quality.ORDER)))


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "FREQUENT_PAIRS", 0.01)  # so that many pairs are joined rather than looked up in place
    words, rng = "the cat sat on a mat The dog saw 3 ducks , . ! é Straße".split(), random.Random(3)
    texts = [" ".join(rng.choices(words, [1 / i for i in range(1, len(words) + 1)], k=60)) + f" rare{i}" for i in range(40)]
    df = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    model = quality.fit(df)
    assert 0 < len(model.pairs) < spark.read.parquet(model.rare).where("kind = 0").count()
    read = {t: model.symbols.read(t) for t in [*texts, "the unseen dog . The dog , the the mat", "a"]}
    spelling = plain_model([run(r) for t in texts for r in read[t][1].tolist()], quality.SYMBOLS)
    keys = {r.text: r.key for r in df.select("text", quality._key("text").alias("key")).collect()}
    halves = [plain_model([p for t in texts if keys[t] % 2 == half for p in zip(read[t][0].tolist(), read[t][0][1:].tolist())],
                          quality.SHAPES + len(model.symbols.words)) for half in (0, 1)]
    asked = spark.createDataFrame([(t,) for t in [*read, texts[0], texts[0]]], "text string").withColumn("key", quality._key("text"))
    got = {r.key: r for r in quality._score(asked.repartition(3), model).collect()}
    assert len(got) == len(read)
    for row in asked.distinct().collect():
        numbers, runs = read[row.text]
        pairs = list(zip(numbers.tolist(), numbers[1:].tolist()))
        spelt = -sum(math.log(spelling(run(r))) for r in runs.tolist())
        for half, probability in enumerate(halves):
            surprise = spelt - sum(math.log(probability(p)) for p in pairs)
            order = sum(math.log(probability(p) / probability.single(p[1])) for p in pairs)
            assert got[row.key][f"s{half}"] == pytest.approx(surprise, abs=0.002 * len(pairs) + 0.01)
            assert got[row.key][f"o{half}"] == pytest.approx(order, abs=0.002 * len(pairs) + 0.01)
        assert (got[row.key].chars, got[row.key].words) == (len(row.text), len(pairs))


def test_texts_read_together_equal_a_plain_reading(monkeypatch):
    monkeypatch.setattr(quality, "CHARS", 60)  # so that there are several groups
    symbols = quality.Symbols(["the", "...", "é"], "eth. ")
    texts = ["the Cat SAT... on_the MAT", "\t", "é É ÉA Éa ǅA Aǅ 1a ² _x", "", "😀the 😀\u3000the\x1cthe", "x" * 90, "A", " the  end "]

    def shape(word):
        if word[0].isalpha():
            return (quality.UPPER if len(word) > 1 and word.isupper() else quality.CAPITALISED) if word[0].isupper() else quality.LOWER
        return quality.DIGITS if word[0].isalnum() else quality.MARKS

    numbers, runs, sizes = [], [], []
    for text in texts:
        words = re.findall(r"\w+|[^\w\s]+", text)
        others = [w for w in words if w not in symbols.words]
        numbers += [quality.START, *(shape(w) if w in others else quality.SHAPES + symbols.words.index(w) for w in words)]
        classes = [0, 0, *(c for w in others for c in [*(symbols.chars.find(x) + 2 if x in symbols.chars else 1 for x in w), 0, 0])]
        runs += zip(classes, classes[1:], classes[2:])
        sizes.append(len(classes) - 2)
    groups = list(quality._groups(texts))
    assert len(groups) > 2
    got = [np.concatenate(x).tolist() for x in zip(*(symbols.read_all(texts[g]) for g in groups))]
    assert (got[0], [run(r) for r in got[1]], got[2]) == (numbers, runs, sizes)


def test_rare_words_take_no_python_call_each():
    symbols, calls = quality.Symbols(["the"], "the"), []

    def count(n):
        text = " ".join(f"rare{i}" for i in range(n))
        symbols.read(text)
        calls.clear()
        sys.setprofile(lambda frame, event, arg: calls.append(event))
        try:
            symbols.read(text)
        finally:
            sys.setprofile(None)
        return len(calls)

    assert count(5000) <= count(50) + 20


def test_odd_rows(spark):
    rows = [(1, "some plain words here", "en", "x"), (1, "some plain words here", "en", "x"), (2, None, "en", "x"),
            (3, " ", "en", "x"), (4, "some plain words", None, "x"), (5, "some plain words", "xx", "x"),
            (6, "#%9#%9" * 50_000, "en", "x"), (7, "😀", "en", "x")]
    df = spark.createDataFrame(rows[:-1], SCHEMA)
    model = quality.fit(df.where("doc_id = 1"))
    got = quality.classify(df, model).collect()
    assert sorted((r.doc_id, r.kept) for r in got) == [
        (1, True), (1, True), (2, False), (3, False), (4, True), (5, True), (6, False)]
    assert all((r.perplexity is None) == (r.doc_id in (2, 3)) for r in got)
    empty = quality.fit(df.limit(0))
    assert quality.classify(spark.createDataFrame(rows, SCHEMA), empty).where("kept").count() == 6
    assert quality.classify(df.limit(0), model).count() == 0


def test_labelled_documents(spark, sf001):
    labels = {r.doc_id: (r.quality, r.toxic) for r in queries.table(spark, sf001, "labels").collect()}
    rows = queries.document_quality(spark, sf001).collect()
    assert len(rows) == queries.table(spark, sf001, "documents").count()
    kept = {label: np.mean([r.kept for r in rows if labels.get(r.doc_id) == label]) for label in set(labels.values())}
    assert kept[1, 0] > 0.98 and kept[1, 1] < 0.3
    assert np.mean([r.kept for r in rows if labels.get(r.doc_id, (1, 0))[0] == 0]) < 0.3


def test_held_out_documents(spark):
    """Good documents stay; junk goes, and so do good documents that are spoilt for the test."""
    folder = os.path.join(data_root(), "sf0.1")
    docs = queries.table(spark, folder, "documents").join(queries.table(spark, folder, "labels"), "doc_id")
    model = quality.fit(docs.where("quality = 1 and toxic = 0 and doc_id % 2 = 0"))
    held, rng = docs.where("doc_id % 2 = 1"), random.Random(1)
    rows = [("good" if r.quality else "junk", r.lang, r.text) for r in held.select("quality", "lang", "text").collect()]
    for _, lang, text in [r for r in rows if r[0] == "good"][:500]:
        words = text.split()
        rows += [("shuffled", lang, " ".join(rng.sample(words, len(words)))), ("one word", lang, " ".join(words[:1] * 200)),
                 ("scrambled", lang, " ".join("".join(rng.sample(w, len(w))) for w in words))]
    df = spark.createDataFrame(rows, "kind string, lang string, text string")
    kept = {r.kind: r.share for r in quality.classify(df, model).groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept["good"] > 0.98 and kept["junk"] < 0.2
    assert kept["shuffled"] < 0.1 and kept["scrambled"] < 0.01 and kept["one word"] < 0.5
