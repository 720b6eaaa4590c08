"""Near-duplicate documents by SetSketch registers of their word shingles.

A document is the set of its runs of five words. A register is the smallest of the set's
hashes under one hash function, turned into an exponential variable and cut off to the
exponent of a grid: sets merge by taking the larger exponent, and similar sets agree in many
registers. Bands of registers bring similar documents together. The groups that this forms,
chains included, are then searched for links: the registers of two documents give the joint
likelihood that they are similar enough, which rules out most pairs, and the full sets decide
on the rest.

Documents with equal sets are treated as one from the start. A group too large for one task is
cut into blocks, and each pair of blocks is searched by a task of its own, so no pair is lost
and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import bound_batches
from changelake.llm.components import components
from changelake.operators.partitioning import broadcast_if_small
from changelake.workspace import work_root

WORDS = 5
# Documents are linked if 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
# A pair at the limit of similarity shares no band once in 200,000 times.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
# Grid of the exponents and the rate of the exponential variables.
BASE, RATE, LAST = 1.001, 20.0, (1 << 16) - 1
# Pairs so many standard deviations less similar than the limit are ruled out by their registers.
DEVIATIONS = 6.0
# Shingles of the documents that one task searches for links, about.
BLOCK_SHINGLES = 4_000_000
# Ids of grouped documents are broadcast up to this number (8 MB), else joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000

_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ORDER = _rng.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(0, 1 << 32, REGISTERS, np.uint64).astype(np.uint32)[:, None]
_TURN = (_rng.integers(0, 1 << 31, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint32)[:, None]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of WORDS words of the whole text.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Fewer
    words count as one run; without words the set is empty.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    # A byte's share in its word's hash depends on its place in the word.
    bounds = np.concatenate([[0], start, [len(data)]])
    place = (np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    share = np.where(inside, _mixed(_BYTES[data] + place * _STEP), np.uint64(0))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(share, dtype=np.uint64)])
    words = _mixed(total[end] - total[start])
    n = min(WORDS, len(words))
    run = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        run += words[i:len(words) - n + 1 + i] * _ORDER[i]
    return np.unique(_mixed(run))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The REGISTERS exponents of a non-empty set. The larger exponents of two sets are those of their union."""
    low = hashes.astype(np.uint32)
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, ((low[at:at + 512] ^ _FLIP) * _TURN).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LAST).astype(np.uint16)


def likely(sizes: np.ndarray, sketches: np.ndarray, size: int, sketch: np.ndarray) -> np.ndarray:
    """Which sets may be similar enough to one set, by sizes and registers together.

    At the limit of similarity the sizes fix how often either set has the larger register and
    how often they are equal. A pair with fewer equal ones is ruled out if the likelihood of
    what is seen is too low against that of the best explanation.
    """
    limit = SIMILARITY / 100
    own = size / (size + sizes)
    more, less = own - limit * (1 - own), 1 - own - limit * own
    seen = np.stack([(sketches < sketch).sum(axis=1), (sketches > sketch).sum(axis=1)]).astype(float)
    seen = np.vstack([seen, REGISTERS - seen.sum(axis=0)])
    expected = np.maximum(np.stack([more, less, np.full(len(sizes), limit)]), 0.5 / REGISTERS)
    ratio = 2 * (seen * np.log(np.maximum(seen, 1e-9) / REGISTERS / expected)).sum(axis=0)
    return (np.minimum(more, less) >= -1e-9) & ((seen[2] >= limit * REGISTERS) | (ratio < DEVIATIONS**2))


def linked(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray) -> np.ndarray:
    """For each document the smallest id that it reaches by links among these documents.

    Documents are taken in turn and compared only with those not reached so far, as one link
    is enough to reach a document.
    """
    n, sizes = len(ids), np.array([len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(number, np.cumsum(sizes)[:-1])
    label, unseen = ids.copy(), np.ones(n, bool)
    holders = starts = np.empty(0, np.int64)
    held = 0  # documents that the two arrays above cover
    for root in np.argsort(ids, kind="stable"):
        queue = [root] if unseen[root] else []
        unseen[root] = False
        while queue:
            one = queue.pop()
            left = np.flatnonzero(unseen)
            able = left[likely(sizes[left], sketches[left], sizes[one], sketches[one])] if len(left) else left
            if not len(able):
                continue
            if not held or 2 * len(left) < held:
                numbers = np.concatenate([own[i] for i in left])
                order = np.argsort(numbers, kind="stable")
                holders, held = np.repeat(left, sizes[left])[order], len(left)
                starts = np.searchsorted(numbers[order], np.arange(number.max() + 2))
            first, length = starts[own[one]], np.diff(starts)[own[one]]
            places = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            shared = np.bincount(holders[places], minlength=n)[able]
            reached = able[100 * shared >= SIMILARITY * (sizes[able] + sizes[one] - shared)]
            label[reached] = ids[root]
            unseen[reached] = False
            queue += reached.tolist()
    return label


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each tile; the rows of a tile follow each other."""
    def found(tile: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        ids = np.array([row[0] for row in tile])
        label = linked(ids, [np.frombuffer(row[1], np.uint64) for row in tile],
                       np.frombuffer(b"".join(row[2] for row in tile), np.uint16).reshape(-1, REGISTERS))
        return pa.RecordBatch.from_arrays([pa.array(x[label != ids]) for x in (ids, label)], ["a", "b"])

    tile, now = [], None
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        for i, key in enumerate(keys):
            if key != now and tile:
                yield found(tile)
                tile = []
            now = key
            tile.append((batch.column(3)[i].as_py(), batch.column(4)[i].as_py(), batch.column(5)[i].as_py()))
    if tile:
        yield found(tile)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for each document of ``df``.

    ``component_id`` is the smallest key that the document reaches by links, its own included;
    the document with that key is kept. Null and blank texts have no shingles and no links.
    Keys are integers; rows that share a key count as one document. An empty table gives no rows.
    """
    work_root(df.sparkSession)
    bound_batches(df.sparkSession)

    @F.arrow_udf("struct<n: bigint, low: bigint, high: bigint, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found = shingles(t.as_py())
            sums = np.array([found.sum(dtype=np.uint64), _mixed(found + _STEP).sum(dtype=np.uint64)]).view(np.int64)
            bands = registers(found).view(np.int64) if len(found) else None
            rows.append({"n": len(found), "low": int(sums[0]), "high": int(sums[1]), "bands": bands})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                                         ("bands", pa.list_(pa.int64()))]))

    @F.arrow_udf("struct<hashes: binary, registers: binary>")
    def full(texts: pa.Array) -> pa.Array:
        hashes, sketches = [], []
        for t in texts:
            found = shingles(t.as_py())
            hashes.append(found.tobytes())
            sketches.append(registers(found).tobytes())
        return pa.StructArray.from_arrays([pa.array(hashes, pa.binary()), pa.array(sketches, pa.binary())],
                                          ["hashes", "registers"])

    sketched = df.select(F.col(key).alias("k"), sketch(text).alias("s")).select("k", "s.*").checkpoint()
    equal = ["n", "low", "high"]
    sets = sketched.where("n > 0").groupBy(*equal).agg(F.min("k").alias("node"), F.min_by("bands", "k").alias("bands"))
    banded = sets.select("node", F.posexplode("bands").alias("band", "value"))
    # Stored, so that Spark can split the rows of a band value or set that very many documents share.
    first = (banded.groupBy("band", "value").agg(F.min("node").alias("b"), F.count("*").alias("c"))
             .where("c > 1").checkpoint())
    near = components(banded.join(first, ["band", "value"]).select(F.col("node").alias("a"), "b"))

    grouped = near.union(near.select("component", "component").distinct()).join(sets.select("node", "n"), "node")
    blocks = grouped.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    grouped = grouped.join(blocks, "component").select("node", "component", "blocks").checkpoint()
    texts = df.select(F.col(key).alias("node"), text).join(broadcast_if_small(grouped, MAX_BROADCAST_IDS), "node")
    own = F.pmod(F.xxhash64("node"), "blocks")
    tile = ["component", "x", "y"]
    links = (texts.select("node", "component", own.alias("own"), "blocks", full(text).alias("f"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "f.*")
             .repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_search, "a long, b long"))
    reached = components(links)
    return (sketched.join(sets.select(*equal, "node").checkpoint(), equal, "left").join(reached, "node", "left")
            .select(F.col("k").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "k").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
