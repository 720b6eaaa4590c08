"""Tokens of two tokenizers lined up, against a plain version over single tokens."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from changelake.llm import packing, queries, token_links


def plain(texts):
    """Numbers of each text and its groups, from token pairs compared one by one."""
    a_file, b_file = token_links.tokenizer_files()
    first = Tokenizer.from_str(a_file.decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=b_file)
    letters = token_links._byte_alphabet()
    rows = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
            rows.append(([], [], [], []))
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {f for _, _, f in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in own if lo < e <= hi) for own in spans)
                  for lo, hi in zip([0, *cuts], cuts)]
        rows.append((a, b, groups, links))
    counts = Counter(link for *_, links in rows for link in links)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
             sum(counts[link] for link in links), ";".join(groups)) for a, b, groups, links in rows]


def aligned(df, **options):
    return sorted(((r[0], tuple(r[1:])) for r in token_links.align(df, **options).collect()), key=str)


# Made-up texts with what tokenizers treat in their own ways.
ODD = [None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces \n\n", "café naïve",
       "日本語 \U0001f600\U0001f468‍\U0001f469", "<|endoftext|> <s> </s>", "under▁score", "tab\tnul\0end",
       "it's 1234567 !!!???", "x" * 3000, "word " * 2000]


@pytest.mark.parametrize("sizes", [{}, {"run_bytes": 64, "fan_in": 2}])
def test_equals_plain_version(spark, sizes):
    rows = [(i, 1, text) for i, text in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, n_links int, text string").repartition(2)
    assert aligned(df, **sizes) == sorted(((i, row) for i, row in enumerate(plain(ODD))), key=str)


def test_documents_and_their_sums(spark, sf0001):
    docs = queries.table(spark, sf0001, "documents").select("doc_id", "text")
    rows = docs.collect()
    small = [r for r in rows if len(r.text or "") < 1500][:60]
    expected = plain([r.text for r in small])
    got = aligned(spark.createDataFrame(small, docs.schema))
    assert got == sorted(((r.doc_id, row) for r, row in zip(small, expected)), key=str)
    whole = token_links.align(docs)
    assert whole.count() == len(rows)
    assert whole.where("n_links != n_a + n_b - n_groups or n_best > n_links or count_sum < n_links").count() == 0


def test_odd_keys_and_empty_table(spark):
    schema = "doc_id string, text string"
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), ("k", None)], schema)
    got = aligned(df, groups=lambda written: written.substr(1, 0))
    assert [k for k, _ in got] == ["k", None, None] and got[1] == got[2] and got[1][1][0] == 2
    assert token_links.align(spark.createDataFrame([], schema)).count() == 0


def test_merged_counts_in_frames(monkeypatch):
    monkeypatch.setattr(token_links, "FRAME", 4)
    runs = [np.arange(0, 10), np.arange(5, 30, 3), np.array([7])]
    rows = [(1, 0, i, 0, packing.pack(np.diff(run, prepend=0), run + 1)) for i, run in enumerate(runs)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], list("abcde"))
    frames = [packing.unpack(r["totals"]) for out in token_links._merge([batch]) for r in out.to_pylist()]
    expected = Counter()
    for run in runs:
        expected.update({int(i): int(i) + 1 for i in run})
    assert len(frames) == 5 and all(len(steps) <= 4 for steps, _ in frames)
    assert [(i, n) for steps, counts in frames for i, n in zip(np.cumsum(steps).tolist(), counts.tolist())] == sorted(expected.items())
