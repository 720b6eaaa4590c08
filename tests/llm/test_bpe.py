"""Encoding and decoding against the tokenizers library."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from changelake.llm import bpe, queries


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_definition()


@pytest.fixture(scope="module")
def both(definition):
    return bpe.codec(definition), Tokenizer.from_str(definition)


def check(both, text):
    own, library = both
    want = library.encode(text, add_special_tokens=False).ids
    packed = own.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == want, text[:100]
    assert own.decode(packed) == library.decode(want, skip_special_tokens=False)


def test_mixed_text(both):
    pick = random.Random(7)
    symbols = [*"aaabbetionthe  \n\t\x1c\x85\xa0'sdrvml.,!?#<|>ΑΣσİ1234éß́̈Å漢字한글😀​‍_-",
               "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'re", "'LL", "the", "ing"]
    for _ in range(4000):
        check(both, "".join(pick.choice(symbols) for _ in range(pick.randint(0, 40))))


def test_any_characters(both):
    pick = random.Random(8)
    for _ in range(1000):
        check(both, "".join(chr(pick.choice([pick.randint(1, 0x2FF), pick.randint(0x300, 0xD7FF),
                                             pick.randint(0xE000, 0x1FFFF)])) for _ in range(20)))


@pytest.mark.parametrize("text", ["", " \n ", "a" * 50_000, "ab" * 20_000, "!" * 3000, "word " * 20_000])
def test_empty_and_very_long_text(both, text):
    check(both, text)


def test_latin_characters_one_by_one(both):
    for code in [*range(1, 0x250), *range(0x2000, 0x2070), 0x20AC]:
        check(both, f"a{chr(code)}b {chr(code)}{chr(code)}1'S {chr(code)}")


def test_only_listed_merges_join(definition):
    spec = json.loads(definition)
    symbols = [t for t, i in spec["model"]["vocab"].items() if i < 512]
    # "ab" comes first, so "a" and "bc" never meet and "abc" is not made, though the file names it.
    merges = [("a", "b"), ("b", "c"), ("a", "bc"), ("c", "d</w>"), ("abc", "cd</w>"), ("ab", "ab")]
    spec["model"] |= {"merges": merges, "vocab": {t: i for i, t in enumerate([*symbols, *map("".join, merges)])}}
    small = json.dumps(spec)
    for text in ("abc abcd xabcx", "abcabc bc bcd", "ababab abababab ab", "abccd cd d"):
        check((bpe.Codec(small), Tokenizer.from_str(small)), text)


def test_nothing_is_remembered_from_text_to_text(definition):
    own, pick = bpe.Codec(definition), random.Random(9)

    def held():
        return {name: len(value) for name, value in vars(own).items() if hasattr(value, "__len__")}

    before = held()
    for _ in range(200):
        own.encode(" ".join("".join(pick.choices("abcdeéß,1", k=8)) for _ in range(50)))
    assert held() == before


def test_frame_keeps_rows_and_replaces_named_columns(spark, definition):
    df = spark.createDataFrame([(1, "Hello world", "x"), (1, "Hello world", "x"), (None, None, None), (2, "", "y")],
                               "doc_id int, text string, token_ids string")
    encoded = bpe.encode_texts(df, definition)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    rows = bpe.decode_ids(encoded, definition).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == [
        (0, ""), (1, "hello</w> world</w>"), (1, "hello</w> world</w>"), (2, "")]
    assert bpe.encode_texts(df.limit(0), definition).count() == 0


def test_documents(spark, sf0001, both):
    import hashlib

    texts = {r.doc_id: r.text for r in queries.table(spark, sf0001, "documents").collect()}
    rows = queries.tokenized_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = both[1].encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        text = both[1].decode(want, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
