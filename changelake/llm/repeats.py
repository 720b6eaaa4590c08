"""Removal of passages that occur earlier in the corpus, found by sorting hashed suffixes.

Every stretch of LENGTH bytes that also starts earlier, in a document with a smaller id or
further up in the same one, is removed. Two suffixes share such a stretch exactly if their
first LENGTH bytes are equal, and prefix sums of a polynomial give the hash of any stretch at
once, so suffixes are sorted by that hash; equal neighbours are then compared byte by byte.

To bring equal stretches together without moving every suffix, each stretch is filed under
the smallest hash of the short grams within it, which equal stretches share. Neighbouring
stretches mostly have the same smallest gram and travel as one block of text:

1. Blocks that are equal as a whole to an earlier one are removed. Only hashes are moved.
2. The text of the remaining blocks is fetched where different blocks share a gram, as at the
   ends of copied passages, and their suffixes are sorted.

A gram that very many blocks share is dealt out to several tasks. They pass on the first place
of each stretch, and the first of those is found by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.batches import bound_batches

LENGTH, GRAM = 100, 16
# Blocks with one gram that a single task compares, and bytes of text that it sorts at a time;
# sorting takes some forty times as much memory.
GROUP_BLOCKS, SORTED_BYTES = 100_000, 1 << 20

_rng = np.random.default_rng(9)
_BYTES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_PLACES = np.uint64((1 << 20) - 1)  # low bits of a gram's hash that give way to its place


class _Powers:
    """Powers of the polynomial's base and of its inverse, as many as the longest text needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
                                for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
        return cls.up, cls.down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix(data: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any stretch of ``data``."""
    up, _ = _Powers.upto(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)])


def _hashes(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, length: np.ndarray | int) -> np.ndarray:
    down = _Powers.down[:len(prefix)]
    return _mixed((prefix[end] - prefix[start]) * down[start] + np.asarray(length).astype(np.uint64))


def _slide(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def blocks(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of a text: gram, hash, start, end, and whether the gram occurs again in the block."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    prefix = _prefix(data)
    n = len(data) - GRAM + 1
    grams = _hashes(prefix, slice(0, n), slice(GRAM, n + GRAM), GRAM) & ~_PLACES
    places = np.arange(n, dtype=np.uint64) & _PLACES
    left = _slide(grams | places, LENGTH - GRAM + 1)
    right = _slide(grams | (_PLACES - places), LENGTH - GRAM + 1)
    gram = left >> np.uint64(20)
    start = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    last = np.r_[start[1:], len(gram)] - 1
    again = (left[start] & _PLACES) != _PLACES - (right[last] & _PLACES)
    end = last + LENGTH
    return gram[start].view(np.int64), _hashes(prefix, start, end, end - start).view(np.int64), start, end, again


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unions of the spans that overlap or touch within a document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    _, number = np.unique(doc, return_inverse=True)
    shift = number * (int(end.max()) + 2)  # sets documents apart on one line
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]])
    return doc[first], start[first], (reach - shift)[np.r_[first[1:], len(doc)] - 1]


def _apart(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Negative keys, which no gram has, that deal out spans already known to be repeated."""
    return -1 - (_mixed(doc.astype(np.uint64) * np.uint64(_FACTOR) + start.astype(np.uint64)) >> np.uint64(1)).view(np.int64)


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of all documents. Those that occur earlier in the same batch are known already."""
    for batch in batches:
        found, docs = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if doc is not None and text.is_valid:
                found.append(blocks(np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)))
                docs.append(np.full(len(found[-1][0]), doc, np.int64))
        if not found:
            continue
        doc = np.concatenate(docs)
        gram, block, start, end, again = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, doc, block, gram))
        same = np.r_[False, (np.diff(gram[order]) == 0) & (np.diff(block[order]) == 0)]
        first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        known = np.zeros(len(doc), bool)
        known[order] = same & ((doc[order] != doc[first]) | (start[order] != start[first]))
        names = ["gram", "block", "doc", "start", "end", "again", "known"]
        new = ~known
        yield _batch(names, gram[new], block[new], doc[new], start[new], end[new], again[new], known[new])
        spans = _merged(doc[known], start[known], end[known])
        off = np.zeros(len(spans[0]), bool)
        yield _batch(names, _apart(*spans[:2]), np.zeros(len(off), np.int64), *spans, off, ~off)


_CUT = ["gram", "part", "split", "doc", "start", "end", "data"]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the blocks to compare, and the spans known to be repeated."""
    for batch in batches:
        rows, doc, start, end = [], [], [], []
        for key, text, marks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(3)):
            if not marks.is_valid:
                continue
            data = text.as_py().encode("utf-8", "replace")
            a, b, gram, parts = (marks.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            known = gram < 0
            doc.append(np.full(known.sum(), key, np.int64))
            start.append(a[known])
            end.append(b[known])
            for i in np.flatnonzero(~known):
                rows.append((gram[i], hash((key, int(a[i]))) % parts[i], parts[i] > 1, key, a[i], b[i], data[a[i]:b[i]]))
        if rows:
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield _batch(_CUT, *(pa.array(c, t) for c, t in zip(zip(*rows), types)))
        if doc:
            spans = _merged(*map(np.concatenate, (doc, start, end)))
            n = len(spans[0])
            yield _batch(_CUT, _apart(*spans[:2]), np.zeros(n, np.int64), np.zeros(n, bool), *spans, pa.nulls(n, pa.binary()))


_FOUND = ["gram", "stretch", "doc", "start", "end", "known"]


def _sort(gram: np.ndarray, split: np.ndarray, doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of blocks; spans that start earlier, and first places where a gram is split."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    length = np.array([len(t) for t in texts])
    base, n = np.cumsum(length) - length, length - LENGTH + 1
    row = np.repeat(np.arange(len(texts)), n)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at, begin = base[row] + inside, start[row] + inside
    value = _hashes(_prefix(data), at, at + LENGTH, LENGTH)
    order = np.lexsort((begin, doc[row], value))
    same = np.r_[False, value[order[1:]] == value[order[:-1]]]
    first = np.empty(len(order), np.int64)  # the suffix, among equal ones, that starts first
    first[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    # A pair right after an equal pair differs at most in its last byte; others are compared in full.
    follows = np.r_[False, (np.diff(first) == 1) & (np.diff(row) == 0) & (np.diff(row[first]) == 0)]
    equal = data[at + LENGTH - 1] == data[at[first] + LENGTH - 1]
    heads = np.flatnonzero(~follows & (first != np.arange(len(first))))
    for some in np.array_split(heads, len(heads) // 50_000 + 1):
        span = np.arange(LENGTH)
        equal[some] = (data[at[some, None] + span] == data[at[first[some], None] + span]).all(axis=1)
    if not equal.all():
        # Different stretches have the same hash: tell them apart by their bytes.
        seen: dict[bytes, int] = {}
        for i in order[np.isin(value[order], value[~equal])]:
            first[i] = seen.setdefault(data[at[i]:at[i] + LENGTH].tobytes(), i)
    again = (doc[row] != doc[row[first]]) | (begin != begin[first])
    spans = _merged(doc[row[again]], begin[again], begin[again] + LENGTH)
    yield _batch(_FOUND, _apart(*spans[:2]), np.zeros(len(spans[0]), np.int64), *spans, np.ones(len(spans[0]), bool))
    new = split[row] & ~again
    yield _batch(_FOUND, gram[row[new]], value[new].view(np.int64), doc[row[new]], begin[new], begin[new] + LENGTH,
                 np.zeros(new.sum(), bool))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the blocks of whole groups, as many at a time as SORTED_BYTES allow, and pass known spans on."""
    held: list[tuple] = []
    size, now = 0, None

    def done() -> Iterator[pa.RecordBatch]:
        gram, split, doc, start, texts = zip(*held)
        return _sort(np.array(gram), np.array(split), np.array(doc), np.array(start), list(texts))

    for batch in batches:
        known = batch.column(6).is_null().to_numpy(zero_copy_only=False)
        if known.any():
            gram, doc, start, end = (batch.column(i).to_numpy()[known] for i in (0, 3, 4, 5))
            yield _batch(_FOUND, gram, np.zeros(len(doc), np.int64), doc, start, end, np.ones(len(doc), bool))
        for gram, part, split, doc, start, _, data in zip(*(c.to_pylist() for c in batch.filter(pa.array(~known)).columns)):
            if (gram, part) != now and size >= SORTED_BYTES:
                yield from done()
                held, size = [], 0
            now = gram, part
            held.append((gram, split, doc, start, data))
            size += len(data)
    if held:
        yield from done()


def _spans(docs: DataFrame) -> DataFrame:
    """``id`` and ``found``, spans that occur earlier, of the documents (id, t, row) that have any."""
    place = F.struct("doc", "start")
    filed = docs.select("id", "t").mapInArrow(_file, "gram long, block long, doc long, start long, end long, again boolean, known boolean")
    of_gram = Window.partitionBy("gram")
    marked = (filed.withColumn("differ", F.min("block").over(of_gram) != F.max("block").over(of_gram))
              .withColumn("again", F.max("again").over(of_gram))
              .withColumn("parts", F.ceil(F.count("*").over(of_gram) / GROUP_BLOCKS))
              .withColumn("first", F.first(place).over(Window.partitionBy("gram", "block").orderBy("doc", "start")))
              .withColumn("known", F.col("known") | (place != F.col("first")))
              .where("known or differ or again"))
    marks = marked.groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct(
        "start", "end", F.when(F.col("known"), -1).otherwise(F.col("gram")).alias("gram"), "parts")).alias("marks"))
    # All columns go along, so that Spark moves the texts once for this join and the one that cuts them.
    cut = docs.join(marks, "id", "left").mapInArrow(
        _cut, "gram long, part long, split boolean, doc long, start long, end long, data binary")
    found = (cut.repartition("gram", "part").sortWithinPartitions("gram", "part")
             .mapInArrow(_compare, "gram long, stretch long, doc long, start long, end long, known boolean"))
    first = F.first(place).over(Window.partitionBy("gram", "stretch").orderBy("doc", "start"))
    return (found.withColumn("first", first).where(F.col("known") | (place != F.col("first")))
            .groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("start", "end")).alias("found")))


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", kept: str = "kept",
                   spans: str = "spans") -> DataFrame:
    """``df`` with the ``kept`` bytes of each text and the ``spans`` (start, end) removed from it.

    Spans are as long as they can be: they neither overlap nor touch. Null texts count as empty.
    Keys are integers; rows without one keep their text whole, and rows that repeat a key and
    its text count as one. Columns of ``df`` that are named like the new ones are replaced.
    """
    bound_batches(df.sparkSession)

    @F.arrow_udf("struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>>")
    def cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for t, s in zip(texts, found):
            data = (t.as_py() or "").encode("utf-8", "replace")
            if not s.is_valid:
                rows.append({"kept": data, "spans": []})
                continue
            start, end = (s.values.field(i).to_numpy() for i in range(2))
            _, start, end = _merged(np.zeros(len(start), np.int64), start, end)
            bounds = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
            rows.append({"kept": b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
                         "spans": [{"start": a, "end": b} for a, b in zip(bounds[1:-1:2], bounds[2:-1:2])]})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(span))]))

    names = [c for c in df.columns if c not in (kept, spans)]
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"),
                     F.struct(*(F.col(f"`{c}`") for c in names if c != text)).alias("row"))
    done = rows.join(_spans(rows), "id", "left").withColumn("cut", cut_out("t", "found"))
    return done.select(*((F.col("t") if c == text else F.col(f"row.`{c}`")).alias(c) for c in names),
                       F.col("cut.kept").alias(kept), F.col("cut.spans").alias(spans))
