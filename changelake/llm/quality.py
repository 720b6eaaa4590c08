"""Quality classifier: how surprising a text is to a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs. Frequent words stand for
themselves. Any other word stands for its shape (capitalised, digits and so on), and a
Kneser-Ney model of character runs says how surprising its spelling is.

Pairs of all trusted documents are counted in a Spark table that grows with them. Documents are
scored by a join with it that is sharded by pair: each task reads its shard of the table and then
looks up the pairs of one block of documents after another. The most frequent pairs, whose
number is bounded, are looked up where the documents lie, so that no shard is much larger than
the others. Text itself is not moved.

Two figures judge a text. Its perplexity is high if words are misspelt or symbols stand between
them. Its coherence says how much better words are foreseen from the word before than without
it; it is low if words are shuffled or repeated over and over. Trusted documents are split into
halves with pairs each, and the thresholds of a language come from how either half looks by the
other's pairs, so they hold for unseen text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import bound_batches
from changelake.llm.packing import pack, unpack
from changelake.operators.partitioning import broadcast_if_small
from changelake.workspace import new_run_dir

# Words, and pairs, that make up at least this share of all are frequent: at most 100,000 and 1,000,000 (24 MB).
FREQUENT, FREQUENT_PAIRS = 1e-5, 1e-6
# Longer words are always judged by their spelling.
LONGEST_WORD = 40
# The character model tells the most frequent characters apart and looks at runs of ORDER.
SYMBOLS, ORDER = 128, 3
# The highest perplexity of a language is this quantile of its trusted documents', times the margin.
MOST_SURPRISE, MARGIN = 0.99, 1.2
# The least coherence is as far below this quantile of its trusted documents' as that is below the median.
LEAST_COHERENCE = 0.05
# A short text says little: each starts with this many characters, and words, of average figures.
PRIOR_CHARS, PRIOR_WORDS = 40, 20
# Log probabilities are added up in whole numbers of this part, so that reruns agree.
UNIT = 1 / 1024
# Texts are read together up to this number of characters, which bounds the memory that takes.
CHARS = 1 << 19
# Scores of different texts are broadcast up to this number (24 MB), else joined by a shuffle.
MAX_BROADCAST = 1_000_000

# Numbers of the shapes; frequent words follow them.
START, LOWER, CAPITALISED, UPPER, DIGITS, MARKS, SHAPES = range(7)
# A pair's number is that of its first word times this, plus that of its second.
_PAIR = 1 << 20
# Kinds of characters; words consist of letters, digits and underscores, or of marks.
_BLANK, _WORD, _MARK = range(3)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every character: its kind, the shape of words that start with it, and whether it may not stand in upper case."""
    chars = np.arange(0x110000, dtype=np.uint32).view("U1")
    letter, word, upper = np.strings.isalpha(chars), np.strings.isalnum(chars) | (chars == "_"), np.strings.isupper(chars)
    kinds = np.select([word, np.strings.isspace(chars)], [_WORD, _BLANK], _MARK).astype(np.uint8)
    shapes = np.select([letter & upper, letter, word & (chars != "_")], [CAPITALISED, LOWER, DIGITS], MARKS).astype(np.uint8)
    return kinds, shapes, ~upper & (np.strings.islower(chars) | np.strings.istitle(chars))


@dataclass(frozen=True)
class _Words:
    """All words of some texts, in order."""

    codes: np.ndarray  # characters of all texts, with blanks around each
    starts: np.ndarray
    ends: np.ndarray
    words: pa.Array  # in UTF-32
    sizes: np.ndarray  # how many words each text has


def _split(texts: list[str]) -> _Words:
    codes = np.frombuffer(" ".join(["", *texts, " " * ORDER]).encode("utf-32-le", "replace"), np.uint32)
    kinds = _characters()[0][codes]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    # Blanks between words are parts as well, until they are left out.
    parts = pa.Array.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges * 4), pa.py_buffer(codes)])
    found = kinds[edges[:-1]] != _BLANK
    starts = edges[:-1][found]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return _Words(codes, starts, edges[1:][found], parts.filter(pa.array(found)), np.diff(np.searchsorted(starts, bounds)))


def _groups(texts: list[str]) -> Iterator[slice]:
    """Parts of a list of texts that are read together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


@dataclass(frozen=True)
class Symbols:
    """Frequent words, and frequent characters as one string."""

    words: list[str]
    chars: str

    @cached_property
    def _frequent(self) -> pa.Array:
        return pa.array([w.encode("utf-32-le") for w in self.words], pa.large_binary())

    @cached_property
    def _classes(self) -> np.ndarray:
        """Class of each character: 0 for blanks, 1 for rare ones; those beyond the first plane count as its last."""
        classes = np.ones(1 << 16, np.int64)
        classes[ord(" ")] = 0
        for i, char in enumerate(self.chars, 2):
            classes[min(ord(char), (1 << 16) - 1)] = i
        return classes

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's words after START, and the character runs of those that aren't frequent."""
        return self.read_all([text])[:2]

    def read_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is read in one text after another, and how many character runs each text has."""
        found = _split(texts)
        numbers = pc.fill_null(pc.index_in(found.words, self._frequent), -1).to_numpy().astype(np.int64) + SHAPES
        others = np.flatnonzero(numbers < SHAPES)
        starts, ends = found.starts[others], found.ends[others]
        _, shapes, small = _characters()
        numbers[others] = shapes[found.codes[starts]]
        capital = (numbers[others] == CAPITALISED) & (ends - starts > 1)
        smalls = np.concatenate([[0], np.cumsum(small[found.codes])])
        numbers[others[capital & (smalls[ends] == smalls[starts])]] = UPPER
        before = np.cumsum(found.sizes) - found.sizes
        sizes = ends - starts + ORDER - 1
        text = np.repeat(np.arange(len(texts)), found.sizes)[others]
        return (np.insert(numbers, before, START), self._runs(found.codes, starts, sizes),
                np.bincount(text, sizes, len(texts)).astype(np.int64))

    def _runs(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of the run of ORDER characters that ends at each character of the words and of the gap behind them."""
        gap, ends = ORDER - 1, np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
        symbols = np.zeros(gap + len(places), np.int64)
        symbols[gap:] = self._classes[np.minimum(codes[places], (1 << 16) - 1)]
        for i in range(gap):  # where the next word may stand already
            symbols[gap + ends - 1 - i] = 0
        runs = np.zeros(len(places), np.int64)
        for i in range(ORDER):
            runs = runs * SYMBOLS + symbols[i:i + len(runs)]
        return runs


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs; arrays with two rows hold one for each half of the trusted documents."""

    symbols: Symbols
    spelling: np.ndarray  # surprise of each character run
    left: np.ndarray  # log of the weight that each first word leaves to the model of single words
    single: np.ndarray  # log probability of each word by itself
    discounts: np.ndarray
    totals: np.ndarray  # occurrences of each first word
    pairs: np.ndarray  # frequent pairs in order, and by how much each is likelier than by single words
    gains: np.ndarray
    rare: str | None = None  # folder with the counts of all other pairs
    means: tuple[float, float] = (0.0, 0.0)  # of surprise by character and coherence by word
    limits: dict[str | None, tuple[float, float]] | None = None  # by language
    other: tuple[float, float] = (float("inf"), -float("inf"))  # for languages without trusted documents


def _discounts(n: list[int]) -> list[float]:
    """Discounts of things seen once, twice and more often, from how many were seen 1 to 4 times."""
    # Where counts of counts are missing, as in tiny corpora, the discounts are those of large ones.
    y = n[0] / (n[0] + 2 * n[1]) if all(n) else 0.0
    found = [i + 1 - (i + 2) * y * n[i + 1] / n[i] if all(n) else 0.5 + 0.25 * i for i in range(3)]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(found)]


def _levels(counts: np.ndarray, symbols: int, orders: int) -> np.ndarray:
    """Probability of the last symbol of every run given those before it, from the counts of all runs."""
    p = np.full(1, 1 / symbols)
    levels = [counts]
    for order in range(orders - 1, 0, -1):
        # Lower orders count in how many different contexts a run occurs, not how often.
        levels.append((levels[-1].reshape(symbols, -1) > 0).sum(axis=0))
    for order, c in enumerate(reversed(levels), 1):
        d = np.array([0.0, *_discounts([int((c == i).sum()) for i in range(1, 5)])])[np.minimum(c, 3)]
        c, d = c.reshape(-1, symbols), d.reshape(-1, symbols)
        total = c.sum(axis=1, keepdims=True)
        lower = p if order == 1 else np.tile(p.reshape(-1, symbols), (symbols, 1))
        p = np.where(total > 0, (c - d + d.sum(axis=1, keepdims=True) * lower) / np.maximum(total, 1), lower)
    return p.ravel()


def _frequent(docs: DataFrame) -> Symbols:
    """Words and characters that are frequent in all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for group in _groups(texts):
                found = _split(texts[group])
                chars, n = np.unique(found.codes, return_counts=True)
                words = found.words.value_counts()
                for kind, items, n in ((0, words.field(0).to_pylist(), words.field(1)), (1, [c.tobytes() for c in chars], pa.array(n))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(items), pa.int32()), pa.array([i.decode("utf-32-le") for i in items], pa.string()), n],
                        ["kind", "item", "n"])

    path = new_run_dir(docs.sparkSession, "words")
    docs.select("text").mapInArrow(count, "kind int, item string, n long").groupBy("kind", "item").agg(
        F.sum("n").alias("n")).where(f"n > 1 or length(item) <= {LONGEST_WORD}").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    total = found.where("kind = 0").agg(F.sum("n")).first()[0] or 0
    words = found.where((F.col("kind") == 0) & (F.col("n") >= max(total * FREQUENT, 2))
                        & (F.length("item") <= LONGEST_WORD)).select("item").toArrow()
    chars = found.where("kind = 1 and trim(item) != ''").orderBy(F.desc("n"), "item").limit(SYMBOLS - 2).select("item").toArrow()
    return Symbols(sorted(words["item"].to_pylist()), "".join(chars["item"].to_pylist()))


def _pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words of some texts, and which text each is from."""
    second = np.flatnonzero(words != START)
    return words[second - 1] * _PAIR + words[second], np.cumsum(words == START)[second] - 1


def _count(docs: DataFrame, symbols: Symbols) -> DataFrame:
    """Occurrences ``n0`` and ``n1`` in either half of word pairs (kind 0) and character runs (kind 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(symbols)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ([[], []], [[], []])
            own, texts = batch.column("key").to_numpy() & 1, batch.column("text").to_pylist()
            for group in _groups(texts):
                words, runs, sizes = shared.value.read_all(texts[group])
                pairs, text = _pairs(words)
                for half in (0, 1):
                    found[0][half].append(pairs[own[group][text] == half])
                    found[1][half].append(runs[np.repeat(own[group] == half, sizes)])
            for kind, halves in enumerate(found):
                for half, grams in enumerate(halves):
                    gram, n = np.unique(np.concatenate([np.empty(0, np.int64), *grams]), return_counts=True)
                    none = np.zeros(len(gram), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(none.astype(np.int32) + kind), pa.array(gram), pa.array(none if half else n), pa.array(n if half else none)],
                        ["kind", "gram", "n0", "n1"])

    return (docs.select("key", "text").mapInArrow(count, "kind int, gram long, n0 long, n1 long")
            .groupBy("kind", "gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def _gains(model: QualityModel, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """By how much either half makes each pair likelier than its words by themselves, in units."""
    first, second = pairs // _PAIR, pairs % _PAIR
    gains = []
    for half, n in enumerate(counts):
        share = (n - model.discounts[half][np.minimum(n, 3)]) / np.maximum(model.totals[half][first], 1)
        gains.append(np.log1p(share * np.exp(-model.left[half][first] - model.single[half][second])))
    return np.rint(np.array(gains) / UNIT).astype(np.int64).reshape(2, -1)


def _pair_model(counts: DataFrame, symbols: Symbols, spelling: np.ndarray, path: str) -> QualityModel:
    """The model of word pairs; what is kept for each word, and frequent pairs, pass through the driver."""
    size = SHAPES + len(symbols.words)
    seen = [f"n{half}" for half in (0, 1)]
    row = counts.agg(*(F.count_if(F.col(n) == i) for n in seen for i in range(1, 5)), F.sum(F.col("n0") + F.col("n1"))).first()
    discounts = np.array([[0.0, *_discounts(list(row[4 * half:4 * half + 4]))] for half in (0, 1)])
    discount = [F.element_at(F.array(*map(F.lit, d.tolist())), (F.least(n, F.lit(3)) + 1).cast("int")) for n, d in zip(seen, discounts)]
    first = counts.groupBy(F.floor(F.col("gram") / _PAIR).alias("word")).agg(
        *(F.sum(n).alias(n) for n in seen), *(F.sum(d).alias(f"d{half}") for half, d in enumerate(discount))).toArrow()
    second = counts.groupBy((F.col("gram") % _PAIR).alias("word")).agg(*(F.count_if(F.col(n) > 0).alias(n) for n in seen)).toArrow()
    totals, left, single = np.zeros((2, size), np.int64), np.zeros((2, size)), np.zeros((2, size))
    for half, n in enumerate(seen):
        totals[half][first["word"].to_numpy()] = first[n].to_numpy()
        weight = np.zeros(size)
        weight[first["word"].to_numpy()] = first[f"d{half}"].to_numpy()
        left[half] = np.log(np.where(totals[half] > 0, weight / np.maximum(totals[half], 1), 1.0))
        contexts = np.zeros(size, np.int64)
        contexts[second["word"].to_numpy()] = second[n].to_numpy()
        single[half] = np.log(_levels(contexts, size, 1))
    model = QualityModel(symbols, spelling, left, single, discounts, totals, np.empty(0, np.int64), np.empty((2, 0), np.int64), path)
    frequent = counts.where(F.col("n0") + F.col("n1") >= max((row[8] or 0) * FREQUENT_PAIRS, 1)).orderBy("gram").toArrow()
    pairs = frequent["gram"].to_numpy()
    return replace(model, pairs=pairs, gains=_gains(model, pairs, np.array([frequent[n].to_numpy() for n in seen])))


def _find(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted number is among the known ones, which are in order, and where."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, at


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _by_shard(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its pairs, smallest pair first."""
    shard = _shard(pairs, shards)
    order = np.lexsort((pairs, shard))
    found, starts = np.unique(shard[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


_MESSAGE = "shard int, kind int, block long, data binary, keys binary"
_FIGURES = ["s0", "s1", "o0", "o1", "chars", "words", "copies"]
_TABLE, _ASKED, _OWN = range(3)


def _messages(rows: list[tuple[int, int, int, bytes, bytes]]) -> pa.RecordBatch:
    """What tasks tell one another; a block is the documents that were read together."""
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["shard", "kind", "block", "data", "keys"])


def _joined(batches: Iterable[pa.RecordBatch], rows: int = 500_000) -> Iterator[list[np.ndarray]]:
    """The columns of many small batches at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if len(waiting) * waiting[0].num_rows >= rows:
            yield [c.to_numpy() for c in pa.Table.from_batches(waiting).columns]
            waiting = []
    if waiting:
        yield [c.to_numpy() for c in pa.Table.from_batches(waiting).columns]


def _own_figures(model: QualityModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's figures as far as they need no rare pairs; the rare pairs, and which text each is from."""
    words, runs, sizes = model.symbols.read_all(texts)
    pairs, text = _pairs(words)
    first, second = pairs // _PAIR, pairs % _PAIR
    known, at = _find(pairs, model.pairs)

    def total(of: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(of, values, len(texts))

    spelling = total(np.repeat(np.arange(len(texts)), sizes), model.spelling[runs])
    order = [np.rint(total(text, model.left[half][first]) / UNIT) + total(text[known], model.gains[half][at[known]]) for half in (0, 1)]
    surprise = [np.rint((spelling - total(text, model.single[half][second])) / UNIT) - order[half] for half in (0, 1)]
    figures = [*surprise, *order, [len(t) for t in texts], np.bincount(text, minlength=len(texts)), np.ones(len(texts))]
    return np.array(figures).T.astype(np.int64), pairs[~known], text[~known]


def _score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``key`` of each different text with its surprise and coherence by either half.

    Rows of equal texts add up and are divided by their number at the end, so it does not matter
    how rows are dealt to tasks, or dealt anew after an executor is lost.
    """
    spark = docs.sparkSession
    shared: Broadcast[QualityModel] = spark.sparkContext.broadcast(model)
    shards, size = int(spark.conf.get("spark.sql.shuffle.partitions")), model.single.shape[1]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            if texts:
                found = [(group.start, *_own_figures(shared.value, texts[group])) for group in _groups(texts)]
                own, pairs = (np.concatenate([f[i] for f in found]) for i in (1, 2))
                doc, rows = np.concatenate([start + text for start, _, _, text in found]), []
                yield _messages([(int(keys[0] % shards), _OWN, int(keys[0]), own.tobytes(), keys.tobytes())])
                for shard, places in _by_shard(pairs, shards):
                    asking, number = np.unique(doc[places], return_inverse=True)
                    dense = pairs[places] // _PAIR * size + pairs[places] % _PAIR
                    rows.append((shard, _ASKED, int(keys[0]), pack(np.diff(dense, prepend=0), number), keys[asking].tobytes()))
                yield _messages(rows)

    def table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, *counts in _joined(batches):
            rare = ~_find(pairs, shared.value.pairs)[0]
            pairs, gains = pairs[rare], _gains(shared.value, pairs[rare], np.array(counts)[:, rare])
            yield _messages([(shard, _TABLE, 0, pack(pairs[own], *gains[:, own]), b"") for shard, own in _by_shard(pairs, shards)])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, known, gains = None, [], np.empty(0, np.int64), np.empty((2, 0), np.int64)
        for batch in batches:
            rows = []
            for s, kind, block, data, keys in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if s != shard:
                    shard, parts, known, gains = s, [], np.empty(0, np.int64), np.empty((2, 0), np.int64)
                if kind == _TABLE:
                    parts.append(np.array(unpack(data)))
                    continue
                if parts:
                    whole = np.concatenate(parts, axis=1)
                    whole = whole[:, np.argsort(whole[0])]
                    parts, known, gains = [], whole[0], whole[1:]
                if kind == _ASKED:
                    dense, doc = unpack(data)
                    dense, keys = np.cumsum(dense), np.frombuffer(keys, np.int64)
                    found, at = _find(dense // size * _PAIR + dense % size, known)
                    more = np.array([np.bincount(doc[found], g[at[found]], len(keys)) for g in gains]).astype(np.int64)
                    some = more.any(axis=0)
                    data, keys = pack(*more[:, some]), keys[some].tobytes()
                rows.append((s, kind, block, data, keys))
            yield _messages(rows)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(1, 5))))
        for _, block in groupby(rows, key=lambda row: row[1]):
            all_keys, all_figures = [], []
            for kind, _, data, keys in block:
                all_keys.append(np.frombuffer(keys, np.int64))
                if kind == _OWN:
                    all_figures.append(np.frombuffer(data, np.int64).reshape(-1, len(_FIGURES)))
                else:
                    more = np.array(unpack(data)).T
                    all_figures.append(np.hstack([-more, more, np.zeros((len(more), 3), np.int64)]))
            found, number = np.unique(np.concatenate(all_keys), return_inverse=True)
            sums = np.zeros((len(found), len(_FIGURES)), np.int64)
            np.add.at(sums, number, np.concatenate(all_figures))
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums.T)], ["key", *_FIGURES])

    messages = docs.select("key", "text").mapInArrow(ask, _MESSAGE)
    if model.rare:
        counts = spark.read.parquet(model.rare).where("kind = 0").select("gram", "n0", "n1")
        messages = messages.union(counts.mapInArrow(table, _MESSAGE))
    sums = (messages.repartition(shards, "shard").sortWithinPartitions("shard", "kind")
            .mapInArrow(answer, _MESSAGE).repartition(shards, "block").sortWithinPartitions("block")
            .mapInArrow(add_up, "key long, " + ", ".join(f"{c} long" for c in _FIGURES))
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in _FIGURES)))
    one = [F.col(c) / F.col("copies") for c in _FIGURES[:-1]]
    return sums.select("key", *((c * UNIT if i < 4 else c).alias(n) for i, (c, n) in enumerate(zip(one, _FIGURES))))


def _perplexity(surprise: Column, means: tuple[float, float]) -> Column:
    return F.exp((surprise + PRIOR_CHARS * means[0]) / (F.col("chars") + PRIOR_CHARS))


def _coherence(order: Column, means: tuple[float, float]) -> Column:
    return (order + PRIOR_WORDS * means[1]) / (F.col("words") + PRIOR_WORDS)


def _key(text: str) -> Column:
    """Stands for a text, so that texts need not be moved."""
    return F.xxhash64(text).bitwiseAND(F.lit((1 << 63) - 1))


def fit(trusted: DataFrame, text: str = "text", lang: str = "lang") -> QualityModel:
    """The model of all ``trusted`` documents and the thresholds of their languages.

    Copies of a text share a half, so that none is judged by itself; only the spelling of rare
    words is learned from both halves. Without trusted text every document passes.
    """
    spark = trusted.sparkSession
    bound_batches(spark)
    docs = trusted.where(F.trim(text) != "").select(F.col(text).alias("text"), F.col(lang).alias("l"), _key(text).alias("key"))
    symbols, path = _frequent(docs), new_run_dir(spark, "pairs")
    _count(docs, symbols).write.parquet(path)
    counts = spark.read.parquet(path)
    runs = counts.where("kind = 1").select("gram", (F.col("n0") + F.col("n1")).alias("n")).toArrow()  # of bounded number
    seen = np.zeros(SYMBOLS**ORDER, np.int64)
    seen[runs["gram"].to_numpy()] = runs["n"].to_numpy()
    model = _pair_model(counts.where("kind = 0"), symbols, -np.log(_levels(seen, SYMBOLS, ORDER)).astype(np.float32), path)

    figures = new_run_dir(spark, "figures")
    _score(docs, model).write.parquet(figures)
    scores = spark.read.parquet(figures)
    total = scores.agg(*(F.sum(c) for c in _FIGURES[:-1])).first()
    if not total[0]:
        return model
    means = ((total[0] + total[1]) / 2 / total[4], (total[2] + total[3]) / 2 / total[5])
    unseen = [F.when(F.col("key") % 2 == 0, F.col(f"{c}1")).otherwise(F.col(f"{c}0")) for c in "so"]
    judged = scores.select("key", _perplexity(unseen[0], means).alias("p"), _coherence(unseen[1], means).alias("c"))
    rows = (docs.select("l", "key").join(broadcast_if_small(judged, MAX_BROADCAST), "key").groupBy("l")
            .agg(F.percentile_approx("p", MOST_SURPRISE, 10_000).alias("p"),
                 F.percentile_approx("c", [LEAST_COHERENCE, 0.5], 10_000).alias("c"), F.count("*").alias("n")).collect())
    limits = {r.l: (r.p * MARGIN, 2 * r.c[0] - r.c[1]) for r in rows}
    n = sum(r.n for r in rows)
    other = tuple(sum(limits[r.l][i] * r.n for r in rows) / n for i in (0, 1))
    return replace(model, means=means, limits=limits, other=other)


def classify(df: DataFrame, model: QualityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """``df`` with each whole text's figures, the thresholds of its language and whether it is kept.

    Added are perplexity (by character), threshold, coherence (by word), least_coherence and kept;
    columns of these names are replaced. Null, empty and blank texts have no figures and are not
    kept. Languages without trusted documents, null among them, have the mean thresholds of all.
    Repeated rows stay and get equal results.
    """
    bound_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, "figures")
    texts = df.where(F.trim(text) != "").select(F.col(text).alias("text"), _key(text).alias("key"))
    surprise, order = ((F.col(f"{c}0") + F.col(f"{c}1")) / 2 for c in "so")
    _score(texts, model).select(F.col("key").alias("_scored"), _perplexity(surprise, model.means).alias("_perplexity"),
                                _coherence(order, model.means).alias("_coherence")).write.parquet(path)
    limits = [F.lit(x) for x in model.other]
    for name, values in (model.limits or {}).items():
        limits = [F.when(F.col(lang).eqNullSafe(F.lit(name)), x).otherwise(rest) for x, rest in zip(values, limits)]
    scores = broadcast_if_small(df.sparkSession.read.parquet(path), MAX_BROADCAST)
    rows = df.withColumn("_key", F.when(F.trim(text) != "", _key(text))).withColumns(dict(zip(("_most", "_least"), limits)))
    return rows.join(scores, F.col("_key") == F.col("_scored"), "left").withColumns({
        "perplexity": F.col("_perplexity"), "threshold": F.col("_most"), "coherence": F.col("_coherence"), "least_coherence": F.col("_least"),
        "kept": F.coalesce((F.col("_perplexity") <= F.col("_most")) & (F.col("_coherence") >= F.col("_least")), F.lit(False)),
    }).drop("_key", "_scored", "_perplexity", "_coherence", "_most", "_least")
