"""Rules against plain versions, and the ratio on documents that it has not seen."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from changelake.llm import queries, trusted_ratio


def plain_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again)


# Made-up texts with white space, symbols and repeats of all kinds.
ODD = [None, "", " \n ", "one", "a b c", "a b c d a b c", "a a a a", "x\nx\n x\nx \n\n\n", "é\xa0ü   日本 #*$%&|<>",
       "A b\tc\x0bd\x0ce\rf\x1fg", "line one\nline one\nline two\n" * 30, " ".join(map(str, range(60)))]


def test_rules_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id int, text string, n_words int")
    model = trusted_ratio.fit(df.selectExpr("text", "cast(null as boolean) as trusted"))
    got = {r.doc_id: r for r in trusted_ratio.judge(df, model).collect()}
    for i, text in enumerate(ODD):
        own = plain_rules(text)
        assert tuple(got[i][name] for name in trusted_ratio._RULES) == own
        assert got[i].base_failed == (own[0] < 50 or own[4] * 100 > 50 * own[0]) == (not got[i].kept)
    assert trusted_ratio.judge(df.limit(0), model).count() == 0


def test_windows_of_very_many_words(monkeypatch):
    text = " ".join(str(i % 997 if i % 5 else i % 10) for i in range(5000))
    assert trusted_ratio.Words(text.encode()).repeated() == plain_rules(text)[4] > 0
    words = trusted_ratio.Words((" ".join(map(str, range(1 << 21))) + " 5 6 7 8 1").encode())
    assert words.repeated() == 8


def test_ratios_equal_plain_version(spark, sf0001):
    docs = queries.table(spark, sf0001, "documents").selectExpr("text", "doc_id % 3 = 0 as trusted")
    rows = docs.collect()
    model = trusted_ratio.fit(docs)
    counts = [Counter(), Counter(), Counter()]
    for r in rows:
        words = trusted_ratio.Words((r.text or "").encode()).buckets()[0].tolist()
        counts[0].update(words)
        if r.trusted:
            counts[1 + trusted_ratio._half((r.text or "").encode())].update(words)
    totals = [sum(c.values()) for c in counts]
    for half in (0, 1):
        table = model.halves[half]
        for bucket, n in counts[0].items():
            log = math.log((counts[1 + half][bucket] + 1) / (n * totals[1 + half] / totals[0] + 1))
            assert table[bucket] == pytest.approx(log if abs(log) > 1.5 else 0, abs=1e-5)


def test_held_out_documents(spark, sf001):
    docs = queries.table(spark, sf001, "documents").join(queries.table(spark, sf001, "labels"), "doc_id", "left")
    model = trusted_ratio.fit(docs.selectExpr("text", "quality = 1 and toxic = 0 and doc_id % 2 = 0 as trusted"))
    rows = trusted_ratio.judge(docs.where("doc_id % 2 = 1 and quality is not null"), model).where("not base_failed").collect()
    kept = {(q, t): np.mean([r.kept for r in rows if (r.quality, r.toxic) == (q, t)]) for q, t in ((1, 0), (0, 0))}
    assert kept[1, 0] > 0.95 and kept[0, 0] < 0.2
