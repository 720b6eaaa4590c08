"""Byte-pair encoding and decoding of texts for a given public tokenizer file.

A text is put in lower case and split into pieces as the tokenizer file says, and the pieces are
joined with a space behind each. The space stands for the word-end mark, as no piece holds one.
That turns the file's vocabulary into one of plain bytes, which ``tiktoken`` merges for a whole
text at a time; nothing about earlier texts has to be remembered.

``tiktoken`` joins two neighbours whenever the vocabulary holds what they make together, whatever
merges the file lists. Both come to the same as long as the vocabulary holds only tokens that the
listed merges really make of their own string, so all others are left out.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changelake.llm.batches import bound_batches

# Texts of these characters need no normalizer but lower case, and are split by the pattern below.
_LATIN = re.compile("[\0-\u017f\u2010-\u2027\u20ac]*")
_LETTERS, _DIGITS, _BLANKS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}{_BLANKS}]+")
_END = b" "  # stands for the word-end mark


def byte_alphabet() -> dict[str, int]:
    """Letters that stand for bytes: printable Latin-1 as itself, all others from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _made(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """The tokens that merging makes of their own string, in the order of their merges after the symbols."""
    ranks: dict[tuple[str, str], int] = {}
    made: dict[str, tuple[int, str, str]] = {s: (-1, "", "") for s in symbols}

    def stays_open(a: str, b: str, until: int) -> bool:
        """Whether no merge before rank ``until`` joins neighbours ``a`` and ``b`` or their parts.

        Merges are undone from the latest to the earliest. Whenever one is undone, a merge
        across the border must not have come before it; of equal merges the left one is first.
        """
        while ranks.get((a, b), until) >= until:
            last_a, last_b = made[a][0], made[b][0]
            if last_a < 0 and last_b < 0:
                return True
            if last_a > last_b:
                a, until = made[a][2], last_a
            else:
                b, until = made[b][1], last_b + 1
        return False

    for rank, (a, b) in enumerate(merges):
        if a in made and b in made and a + b not in made and stays_open(a, b, rank):
            made[a + b] = rank, a, b
        ranks[a, b] = rank
    return list(made)


class Codec:
    """Encoder and decoder for a BPE tokenizer file with a byte alphabet and a word-end mark."""

    def __init__(self, definition: str) -> None:
        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("a BPE tokenizer with a word-end mark and no decoder is needed")
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        vocab, mark, letters = model["vocab"], model["end_of_word_suffix"], byte_alphabet()
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._hint = os.path.commonprefix([*self._special])
        self._names = {i: t for t, i in [*vocab.items(), *self._special.items()]}
        tokens = {}
        for name in _made([*letters, *(x + mark for x in letters)], list(map(tuple, model["merges"]))):
            core = name.removesuffix(mark)
            tokens.setdefault(bytes(letters[x] for x in core) + _END * (core != name), vocab[name])
        self._ids = np.array([*tokens.values()], "<u4")  # by place in the order of merges
        self._merging = tiktoken.Encoding("word level", pat_str="[^ ]+ ", special_tokens={},
                                          mergeable_ranks={token: i for i, token in enumerate(tokens)})

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text without special tokens."""
        if _LATIN.fullmatch(text):
            return _PIECES.findall(text.lower())
        text = self._normalize(text)
        return [text[start:end] for _, (start, end) in self._split(text)]

    def _part(self, text: str) -> bytes:
        """Packed ids of a text without special tokens."""
        return self._ids[self._merging.encode_to_numpy(" ".join([*self._pieces(text), ""]))].tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (null: empty) as little-endian unsigned 32-bit integers."""
        if not text or self._hint not in text:
            return self._part(text or "")
        return b"".join(struct.pack("<I", self._special[part]) if part in self._special else self._part(part)
                        for part in self._special_split.split(text))

    def decode(self, packed: bytes | None) -> str:
        """The tokens' strings, joined by spaces as a tokenizer without a decoder gives them."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@lru_cache(maxsize=4)
def codec(definition: str) -> Codec:
    """The codec of a tokenizer file's content, built once in each process."""
    return Codec(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level BPE file in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def encoder(spark: SparkSession, definition: str):
    """A column function from text to packed token ids; null text gives no ids."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(definition)  # one vocabulary file, of fixed size

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.encode(t.as_py()) for t in texts], pa.binary())

    return encode


def decoder(spark: SparkSession, definition: str):
    """A column function from packed token ids to the text that they stand for."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.decode(i.as_py()) for i in ids], pa.string())

    return decode


def encode_texts(df: DataFrame, definition: str, text: Column | str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``df`` with the packed ``ids`` of each whole text; a column of that name is replaced.

    Ids are packed as little-endian unsigned 32-bit integers, the form that training jobs
    map into memory. Null and empty texts give no ids; every other row is treated alone, so
    repeated rows, ties and empty tables need no rule.
    """
    return df.withColumn(ids, encoder(df.sparkSession, definition)(text))


def decode_ids(df: DataFrame, definition: str, ids: Column | str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """``df`` with the ``text`` that packed ids stand for; null ids give an empty text."""
    return df.withColumn(text, decoder(df.sparkSession, definition)(ids))
