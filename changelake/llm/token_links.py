"""How the tokens of two tokenizers line up over a corpus.

Both encode every text. Where tokens of either side end at the same byte, a group ends; tokens
whose bytes overlap are linked. How often two ids are linked in the whole corpus tells which
token of one vocabulary stands for which of the other.

Counts come from an external merge. Each task cuts its texts into runs. A run's records, one
for each pair of ids and document, are sorted, parted by the second id into buckets and stored
compressed. Heap merges of many runs at a time add up the counts of each pair. A bucket holds
all pairs of its ids, the second one first, so an id's highest count is known as soon as its
pairs have passed. The runs are then read once more and pass what their records are worth on
to their documents.

A pair that every document holds has one number in each run, not one for each document, and
the records of a bucket are dealt out to many tasks, so no id is too frequent.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.batches import bound_batches
from changelake.llm.bpe import byte_alphabet as _byte_alphabet
from changelake.llm.packing import pack, unpack
from changelake.workspace import new_run_dir

# Text that a task encodes at a time, and texts in it.
RUN_BYTES, RUN_TEXTS = 4 << 20, 1 << 14
# Buckets of second ids, runs that are merged at a time, and pairs in a row of merged counts.
BUCKETS, FAN_IN, FRAME = 64, 128, 1 << 16
# How byte-level tokenizer files split a text before they merge.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokens:
    """A byte-level BPE tokenizer file (JSON) whose ids follow the order of its merges.

    Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: bytes) -> None:
        spec, letters = json.loads(definition), _byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text after a space."""
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentence-piece model, which sets a space before a text itself."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i in range(self._model.get_piece_size()) for piece in [self._model.id_to_piece(i)]]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text after a space."""
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _tokens(kind: type, definition: bytes) -> ByteTokens | PieceTokens:
    """A tokenizer, built once in each process."""
    return kind(definition)


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Contents of the byte-level and the piece tokenizer file in a folder, by default $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def _steps(x: np.ndarray) -> np.ndarray:
    """A sorted column as distances, which pack better."""
    return np.diff(x, prepend=0)


def _starts(x: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted column."""
    return np.flatnonzero(np.r_[True, x[1:] != x[:-1]]) if len(x) else np.empty(0, np.int64)


class _Names:
    """Decimal ids with the mark that follows, as bytes; unused ones are 0."""

    def __init__(self, sides: tuple[int, int]) -> None:
        texts = [f"{i}{mark}".encode() for n, marks in zip(sides, (",|", ",;")) for i in range(n) for mark in marks]
        self.width = max(map(len, texts))
        self.table = np.frombuffer(b"".join(t.ljust(self.width, b"\0") for t in texts), np.uint8).reshape(-1, self.width)
        self.second = 2 * sides[0]


class _Aligner:
    """Groups and links of texts, a run at a time."""

    def __init__(self, first: bytes, second: bytes) -> None:
        self.sides = _tokens(ByteTokens, first), _tokens(PieceTokens, second)
        self.lengths = [np.array([len(b) for b in side.bytes], np.int64) for side in self.sides]
        self.n_first = len(self.lengths[0])
        self.width = -(-len(self.lengths[1]) // BUCKETS)  # second ids in a bucket
        self.names = _Names((self.n_first, len(self.lengths[1])))

    def _encoded(self, texts: list[bytes | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of either side; a text that its tokens don't add up to has none."""
        strings = [(t or b"").decode(errors="replace") for t in texts]
        pairs = []
        for text, *ids in zip(texts, *(side.encode(strings) for side in self.sides)):
            right = text and all(b"".join(map(side.bytes.__getitem__, own)) == b" " + text
                                 for side, own in zip(self.sides, ids))
            pairs.append(tuple(ids) if right else ([], []))
        return pairs

    def run(self, texts: list[bytes | None]) -> tuple[dict[str, list], Iterator[tuple[int, bytes, bytes]]]:
        """Numbers and groups of each text, and the bucket, pair counts and records of the run."""
        ids = self._encoded(texts)
        a, b = (np.fromiter(chain.from_iterable(own[side] for own in ids), np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(own[side]) for own in ids], np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        mark = np.zeros(int(end_a[-1]) + 1 if len(a) else 1, np.uint8)
        mark[end_a] = 1
        mark[end_b] += 2
        mark = mark[mark > 0]  # one for each link: tokens that overlap do so in one stretch
        ends_a, ends_b = mark & 1, mark >> 1
        link_a, link_b = np.cumsum(ends_a, dtype=np.int64) - ends_a, np.cumsum(ends_b, dtype=np.int64) - ends_b
        closed = np.cumsum(mark == 3)  # groups up to each link
        upto_a = np.flatnonzero(ends_a)[np.cumsum(n_a)[n_a > 0] - 1] + 1  # links up to the end of each text with tokens
        n_links, n_groups = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        n_links[n_a > 0], n_groups[n_a > 0] = np.diff(upto_a, prepend=0), np.diff(closed[upto_a - 1], prepend=0)
        stats = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                 "groups": self._groups(a, b, mark, n_a + n_b)}
        return stats, self._records(a[link_a], b[link_b], np.repeat(np.arange(len(ids)), n_links), len(ids))

    def _groups(self, a: np.ndarray, b: np.ndarray, mark: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of either side, group by group."""
        both = mark == 3
        group = np.cumsum(both) - both
        of_a, of_b = group[(mark & 1) > 0], group[mark > 1]
        last_a, last_b = both[(mark & 1) > 0], both[mark > 1]
        in_a, in_b = np.bincount(of_a, minlength=1), np.bincount(of_b, minlength=1)
        tokens = np.empty(len(a) + len(b), np.int64)
        tokens[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[of_a]] = 2 * a + last_a
        tokens[np.arange(len(b)) + np.cumsum(in_a)[of_b]] = self.names.second + 2 * b + last_b
        letters = self.names.table[tokens]
        used = letters > 0
        upto = np.r_[0, np.cumsum(used.sum(axis=1))][np.r_[0, np.cumsum(n_tokens)]]
        text = letters[used].tobytes().decode("ascii")
        return [text[i:max(i, j - 1)] for i, j in zip(upto[:-1].tolist(), upto[1:].tolist())]

    def _records(self, a: np.ndarray, b: np.ndarray, doc: np.ndarray, n: int) -> Iterator[tuple[int, bytes, bytes]]:
        # Second ids are numbered by bucket, so that one sort parts and orders the records.
        second = b % BUCKETS * self.width + b // BUCKETS
        records = np.sort((second * self.n_first + a) * n + doc)
        first = _starts(records)
        times, pair, doc = np.diff(first, append=len(records)), records[first] // n, records[first] % n
        first = _starts(pair)
        uses, pair = np.diff(first, append=len(pair)), pair[first]
        total = np.add.reduceat(times, first) if len(first) else first
        edges = np.searchsorted(pair, np.arange(BUCKETS + 1) * self.width * self.n_first)
        at = np.r_[first, len(doc)]
        for bucket in range(BUCKETS):
            i, j = edges[bucket:bucket + 2]
            if i < j:
                own = slice(at[i], at[j])
                yield bucket, pack(_steps(pair[i:j]), total[i:j]), pack(uses[i:j], doc[own], times[own])


def _runs(batches: Iterable[pa.RecordBatch], run_bytes: int) -> Iterator[tuple[list[pa.Scalar], list[bytes | None]]]:
    """Keys and texts of as many rows as a run may hold; a longer text is a run by itself."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            text = text.as_py()
            if texts and (size + len(text or b"") > run_bytes or len(texts) == RUN_TEXTS):
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text or b"")
    if texts:
        yield keys, texts


def _same(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Neighbouring rows with equal first columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, lambda row: row[:n_keys])


def _merged(runs: Iterable[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Pairs in order with their counts over all runs; each run is read frame by frame."""
    def stream(frames: list[bytes]) -> Iterator[tuple[int, int]]:
        for frame in frames:
            steps, counts = unpack(frame)
            yield from zip(np.cumsum(steps).tolist(), counts.tolist())

    pair = count = None
    for found, n in heapq.merge(*map(stream, runs)):
        if found == pair:
            count += n
            continue
        if pair is not None:
            yield pair, count
        pair, count = found, n
    if pair is not None:
        yield pair, count


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of many runs as one run: rows of bucket, part, run, frame and totals, sorted."""
    for (bucket, part), rows in _same(batches, 2):
        runs = [[row[4] for row in own] for _, own in groupby(rows, lambda row: row[2])]
        frames, pairs = 0, _merged(runs)
        while True:
            found = np.fromiter((x for _, pair in zip(range(FRAME), pairs) for x in pair), np.int64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_pydict(
                    {"bucket": pa.array([bucket], pa.int32()), "run": pa.array([part], pa.int64()),
                     "frame": pa.array([frames], pa.int32()),
                     "totals": pa.array([pack(_steps(found[:, 0]), found[:, 1])], pa.binary())})
                frames += 1
            if len(found) < FRAME:
                break


def _worth(n_first: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each run of a bucket, what its records add to the documents; merged counts come first."""
    def worth(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _same(batches, 2):
            frames, known = [], None
            for _, _, run, _, totals, records in rows:
                if records is None:
                    steps, counts = unpack(totals)
                    frames.append((np.cumsum(steps), counts))
                    continue
                if known is None:
                    pairs, counts = (np.concatenate(x) for x in zip(*frames))
                    first = _starts(pairs // n_first)
                    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
                    known = pairs, counts, counts == highest
                pairs, counts, best = known
                uses, doc, times = unpack(records)
                place = np.repeat(np.searchsorted(pairs, np.cumsum(unpack(totals)[0])), uses)
                sums = np.zeros((2, int(doc.max()) + 1), np.int64)
                np.add.at(sums[0], doc, times * best[place])
                np.add.at(sums[1], doc, times * counts[place])
                yield pa.RecordBatch.from_pydict({"run": pa.array([run], pa.int64()),
                                                  "sums": pa.array([pack(*sums)], pa.binary())})
    return worth


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each document of a run gets from all buckets."""
    for (run,), rows in _same(batches, 1):
        total = np.zeros((2, 0), np.int64)
        for _, sums in rows:
            sums = np.array(unpack(sums))
            if sums.shape[1] > total.shape[1]:
                total, sums = sums, total
            total[:, :sums.shape[1]] += sums
        n = total.shape[1]
        yield pa.RecordBatch.from_pydict({"run": pa.array(np.full(n, run)), "place": pa.array(np.arange(n, dtype=np.int32)),
                                          "n_best": pa.array(total[0]), "count_sum": pa.array(total[1])})


def _store_runs(docs: DataFrame, files: tuple[bytes, bytes], groups: Callable[[Column], Column], run_bytes: int,
                path: str) -> DataFrame:
    """Encode all texts; store a row for each document and one for each bucket of a run."""
    shared = docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files, of fixed size
    schema = T.StructType([T.StructField(name, kind) for name, kind in (
        ("run", T.LongType()), ("bucket", T.IntegerType()), ("_key", docs.schema["_key"].dataType), ("place", T.IntegerType()),
        *((n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", T.StringType()),
        ("totals", T.BinaryType()), ("records", T.BinaryType()))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first_run = _Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for number, (keys, texts) in enumerate(_runs(batches, run_bytes)):
            types = {"bucket": pa.int32(), "_key": keys[0].type, "place": pa.int32(), "groups": pa.string(),
                     "totals": pa.binary(), "records": pa.binary()}

            def rows(n: int, bucket: int, **columns: object) -> pa.RecordBatch:
                columns |= {"run": np.full(n, first_run + number), "bucket": np.full(n, bucket)}
                return pa.RecordBatch.from_pydict({
                    c: pa.array(columns[c], types.get(c, pa.int64())) if c in columns else pa.nulls(n, types.get(c, pa.int64()))
                    for c in schema.fieldNames()})

            stats, buckets = aligner.run(texts)
            yield rows(len(texts), -1, _key=keys, place=np.arange(len(texts)), **stats)
            for bucket, totals, records in buckets:
                yield rows(1, bucket, totals=[totals], records=[records])

    (docs.mapInArrow(encode, schema).withColumn("groups", groups(F.col("groups")))
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _counted(spark: SparkSession, runs: DataFrame, fan_in: int, folder: str) -> DataFrame:
    """Counts of all pairs, a run for each bucket, from as many passes as the number of runs asks for."""
    left = runs.select("run").distinct().count()
    now = runs.select("bucket", "run", F.lit(0).alias("frame"), "totals")
    passes = 0
    while True:
        parts = -(-left // fan_in) or 1
        merged = (now.select("bucket", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"), "run", "frame", "totals")
                  .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "run", "frame")
                  .mapInArrow(_merge, "bucket int, run long, frame int, totals binary"))
        merged.write.parquet(f"{folder}/counts{passes}")
        now, left, passes = spark.read.parquet(f"{folder}/counts{passes}"), parts, passes + 1
        if parts == 1:
            return now


def align(df: DataFrame, files: tuple[bytes, bytes] | None = None, key: str = "doc_id", text: str = "text",
          groups: Callable[[Column], Column] = lambda written: written, run_bytes: int = RUN_BYTES,
          fan_in: int = FAN_IN) -> DataFrame:
    """How two tokenizers cut each whole text, and how usual their links are in the corpus.

    ``files`` holds the contents of a byte-level tokenizer file (A) and of a piece model (B); see
    ``tokenizer_files``. A row of the result has ``key``; ``n_a`` and ``n_b``, the tokens of
    either side; ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``, and ``n_groups``;
    ``n_links``; ``n_best``, the links that hold their B id's most frequent partner, ties
    included; and ``count_sum``, how often the pair of each link is linked in all texts, summed
    up. What ``groups`` makes of the written groups is stored in their place, a digest for
    example. A task encodes ``run_bytes`` of text at a time and merges ``fan_in`` runs, at least 2.

    Texts that are null, empty, or not what their tokens add up to have no tokens: all numbers
    are 0 and the groups are empty. Every row is a document of its own, also where keys are
    null or repeated. Columns other than ``key`` and ``text`` play no part, whatever their
    names. An empty table gives no rows.
    """
    spark = df.sparkSession
    bound_batches(spark)
    folder = new_run_dir(spark, "token-links")
    docs = df.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    stored = _store_runs(docs, files or tokenizer_files(), groups, run_bytes, f"{folder}/runs")
    runs = stored.where("bucket >= 0").select("run", "bucket", "totals", "records")
    counts = _counted(spark, runs, fan_in, folder)
    n_first = len(_tokens(ByteTokens, (files or tokenizer_files())[0]).bytes)
    # A bucket's runs are dealt out to parts, each with the bucket's counts before them.
    parts = runs.select("run").distinct().count() // fan_in + 1
    ahead = counts.select("bucket", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, parts - 1)))).alias("part"),
                          F.lit(-1).cast("long").alias("run"), "frame", "totals", F.lit(None).cast("binary").alias("records"))
    dealt = runs.select("bucket", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"), "run", F.lit(0).alias("frame"),
                        "totals", "records")
    sums = (ahead.unionByName(dealt).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "run", "frame")
            .mapInArrow(_worth(n_first), "run long, sums binary")
            .repartition("run").sortWithinPartitions("run")
            .mapInArrow(_added, "run long, place int, n_best long, count_sum long"))
    rows = stored.where("bucket = -1").drop("bucket", "totals", "records")
    return rows.join(sums, ["run", "place"], "left").select(
        F.col("_key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups")
