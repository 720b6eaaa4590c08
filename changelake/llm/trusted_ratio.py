"""Documents that read like trusted ones: rules on words and lines, and a likelihood ratio.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. How often each
occurs in trusted text and in the whole corpus gives two multinomials; the log of their ratio is
what an occurrence says for or against a document. Only clear ratios count, so that the chance
differences of very many rare words don't drown the few that matter. A document's ratio is the
sum over its words, or pairs, divided by their number.

Trusted documents are split into halves by their text, with ratios each. How either half looks
by the other's ratios gives the limits, so they hold for documents that were never seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import bound_batches
from changelake.llm.packing import pack, unpack
from changelake.workspace import new_run_dir

# Buckets of words, and as many of pairs; slices in which their counts are added up.
BUCKETS, SLICES = 1 << 20, 64
# Occurrences added to both sides of a ratio, and the least log of a ratio that counts.
ADDED, CLEAR = 1.0, 1.5
# Share of trusted documents that either limit, for words and for pairs, leaves out.
QUANTILE = 0.005
# A document needs this many words, and at most half of them in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class RatioModel:
    """Buckets with clear log ratios, these by half, and the limits for words and for pairs."""

    buckets: np.ndarray
    logs: np.ndarray
    limits: tuple[float, float] = (-np.inf, -np.inf)

    @cached_property
    def halves(self) -> np.ndarray:
        """Log ratios of all buckets by either half, built once in each process."""
        table = np.zeros((2, 2 * BUCKETS), np.float32)
        table[:, self.buckets] = self.logs
        return table

    @cached_property
    def both(self) -> np.ndarray:
        """Their means, for documents of neither half."""
        return self.halves.mean(axis=0)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Words:
    """The words of one text (UTF-8, null: none), each as its number among the different ones."""

    def __init__(self, text: bytes | None) -> None:
        self.text = text or b""
        self.known = _Numbers()
        # Splitting bytes parts words at ASCII white space only.
        self.numbers = np.fromiter(map(self.known.__getitem__, self.text.split()), np.int64)

    def repeated(self) -> int:
        """Words within windows of three that the text holds twice or more."""
        a, n = self.numbers, len(self.known)
        if len(a) < 4:
            return 0
        windows = a[:-2] * n + a[1:-1]
        if n >= 1 << 21:  # the window's number would not fit into 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * n + a[2:]
        order = np.sort(windows)
        again = np.isin(windows, order[1:][order[1:] == order[:-1]])
        return int((np.r_[again, False, False] | np.r_[False, again, False] | np.r_[False, False, again]).sum())

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all words and of all pairs, in lower case."""
        own = np.array([zlib.crc32(w.lower()) for w in self.known], np.uint64)[self.numbers] + np.uint64(1)
        shift = np.uint64(64 - BUCKETS.bit_length() + 1)
        words, pairs = own * _FIRST, (own[:-1] * _SECOND ^ own[1:]) * _FIRST
        return (words >> shift).astype(np.int64), (pairs >> shift).astype(np.int64) + BUCKETS

    def rules(self) -> tuple[int, ...]:
        """Words, their characters, symbols, lines equal to an earlier one, and repeated words."""
        data = np.frombuffer(self.text, np.uint8)
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return (len(self.numbers), int(((data & 0xC0 != 0x80) & ~_SPACE[data]).sum()), int(_SYMBOLS[data].sum()),
                len(lines) - len(set(lines)), self.repeated())


_RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _half(text: bytes | None) -> int:
    return zlib.crc32(text or b"") & 1


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences in all documents and in both halves of the trusted ones, in slices of buckets."""
    counts = np.zeros((3, 2 * BUCKETS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            text = text.as_py()
            grams = np.concatenate(Words(text).buckets())
            np.add.at(counts[0], grams, 1)
            if trusted:
                np.add.at(counts[1 + _half(text)], grams, 1)
    width = 2 * BUCKETS // SLICES
    for i in range(SLICES):
        own = counts[:, i * width:(i + 1) * width]
        if own.any():
            sums = own.sum(axis=1).tolist()
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([i], pa.int32()), "counts": pa.array([pack(*own)], pa.binary()),
                **{f"n{j}": pa.array([n], pa.int64()) for j, n in enumerate(sums)}})


def _log_ratios(totals: dict[bool, list[int]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Clear log ratios of a slice, from the counts of all tasks."""
    def ratios(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(batch[c].to_pylist() for c in ("slice", "counts"))):
                sums[i] = sums.get(i, 0) + np.array(unpack(counts))
        for i, (every, *halves) in sums.items():
            n_all, *n_halves = totals[i >= SLICES // 2]
            logs = []
            for seen, n in zip(halves, n_halves):
                log = np.log((seen + ADDED) / (every * (n / n_all) + ADDED))
                logs.append(np.where(np.abs(log) > CLEAR, log, 0.0) if n else np.zeros(len(seen)))
            found = np.flatnonzero(np.any(logs, axis=0))
            if len(found):
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(found + i * (2 * BUCKETS // SLICES)), **{f"log{j}": pa.array(x[found]) for j, x in enumerate(logs)}})
    return ratios


def _ratios(words: Words, table: np.ndarray) -> list[float]:
    """Mean log ratio of words and of pairs by a table; 0 without any."""
    return [float(table[own].mean(dtype=np.float64)) if len(own) else 0.0 for own in words.buckets()]


def fit(df: DataFrame, text: str = "text", trusted: str = "trusted") -> RatioModel:
    """Ratios and limits from all documents, of which some are ``trusted`` (null: not).

    Clear ratios, at most one for each bucket, pass through the driver. Without trusted documents
    there are no ratios, and every document is as good as any other.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "ratios")
    bound_batches(spark)
    docs = df.select(F.col(text).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    docs.mapInArrow(_count, "slice int, counts binary, n0 long, n1 long, n2 long").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = {r[0]: list(r[1:]) for r in counts.groupBy(F.col("slice") >= SLICES // 2).agg(*(F.sum(f"n{j}") for j in range(3))).collect()}
    clear = (counts.select("slice", "counts").repartition("slice")
             .mapInArrow(_log_ratios(totals), "bucket long, log0 double, log1 double").toArrow())
    model = RatioModel(clear["bucket"].to_numpy(), np.array([clear[f"log{j}"].to_numpy() for j in (0, 1)]))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def by_other_half(texts: pa.Array) -> pa.Array:
        own = [t.as_py() for t in texts.cast(pa.binary())]
        return pa.array([_ratios(Words(t), shared.value.halves[1 - _half(t)]) for t in own], pa.list_(pa.float64()))

    found = docs.where("trusted").select(by_other_half("text").alias("r"))
    limits = found.agg(*(F.percentile_approx(F.col("r")[i], QUANTILE, 10_000) for i in (0, 1))).first()
    return replace(model, limits=tuple(-np.inf if x is None else x for x in limits))


def judge(df: DataFrame, model: RatioModel, text: str = "text") -> DataFrame:
    """``df`` with what the rules count, both ratios, ``base_failed`` and ``kept``.

    Added are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, word_ratio and
    pair_ratio; columns of these names are replaced. ``base_failed`` is true with fewer than 50
    words or more than half of them in repeated windows of three, so for null and empty texts.
    Other documents are ``kept`` if neither ratio is below its limit. Every row is judged by its
    own text alone: repeated rows get equal results.
    """
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = [*_RULES, "word_ratio", "pair_ratio"]
    types = [pa.int64()] * len(_RULES) + [pa.float64()] * 2

    @F.arrow_udf("struct<" + ", ".join(f"{n}: {'long' if n in _RULES else 'double'}" for n in names) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        table, rows = shared.value.both, []
        for t in texts.cast(pa.binary()):
            words = Words(t.as_py())
            rows.append((*words.rules(), *_ratios(words, table)))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names)

    rows = df.withColumn("_measured", measured(text)).withColumns({n: F.col(f"_measured.{n}") for n in names}).drop("_measured")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("word_ratio") >= model.limits[0]) & (F.col("pair_ratio") >= model.limits[1]))
