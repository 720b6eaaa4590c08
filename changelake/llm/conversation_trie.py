"""Conversations as a prefix trie: which openings they share, and what storing each once saves.

A node stands for a sequence of turns that some conversation starts with. The trie is found by
peeling: from the longest sequences upwards, conversations that end at a depth join the nodes
that are left there, the last turn of every node is struck off, and what is equal then becomes
one node again. Nodes are found and summed up in the same pass.

Equal conversations are counted first. The different ones are sorted and cut into chunks, so
that nodes of a chunk are complete unless its first or last sequence starts with them. Those
few are left to the next round, which peels them in the same way, until one chunk holds all.
Conversations that share their first turns, however many, are thus spread over the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import bound_batches
from changelake.llm.mixing import n_words
from changelake.operators.partitioning import broadcast_if_small
from changelake.workspace import new_run_dir

# Sequences that are peeled at a time, and ids in one piece of a member list.
CHUNK, PIECE = 50_000, 10_000
# Bytes of a turn within a path: 16 for role and text, 8 for its number of words.
_STEP = 24
_NO_MEMBERS = hashlib.sha256().hexdigest()

_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PARTS = f"path binary, {_SUMS}"
# Complete nodes have no path, only digests of their own and their parent's.
_NODES = f"{_PARTS}, depth long, node binary, parent binary, parent_conv_id long"
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}


def _batches(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches; ``columns`` names and types them."""
    names, types = zip(*(c.split() for c in columns.split(", ")))
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(zip(*some), types)], list(names))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _turn(role: Column, text: Column) -> Column:
    """A turn as hexadecimal text: digest of role and text, then the number of words."""
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(n_words(text)), 16, "0"))


def _paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """``conv_id`` and its turns, one after the other, as a binary ``path``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    steps = turns.select("conv_id", F.struct("turn", role.alias("role"), _turn(role, text).alias("step")).alias("s"))
    if members is not None:
        steps = steps.unionByName(members.select(F.col("conv_id").cast("long"), F.lit(None).cast(steps.schema["s"].dataType).alias("s")))
    found = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("s")).alias("s"))
    return found.select("conv_id", F.unhex(F.array_join("s.step", "")).alias("path"))


_PIECES = "path binary, conv_id long, n_convs long, ids string"


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted members of each path as text, in pieces of bounded size."""
    def pieces() -> Iterator[tuple]:
        for path, own in groupby(_rows(batches), lambda row: row[0]):
            for some in batched((conv for _, conv in own), PIECE):
                yield path, some[0], len(some), ",".join(map(str, some))
    return _batches(pieces(), _PIECES)


def _sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path once, with its smallest member, their number and a digest of all their ids."""
    def sequences() -> Iterator[tuple]:
        for path, own in groupby(_rows(batches), lambda row: row[0]):
            _, first, n, ids = next(own)
            digest = hashlib.sha256(ids.encode())
            for _, _, more, ids in own:
                digest.update(b"," + ids.encode())
                n += more
            yield path, first, n, 0, 0, 0, digest.hexdigest()
    return _batches(sequences(), _PARTS)


def _merge(nodes: dict[bytes, list], path: bytes, part: Iterable) -> None:
    """Add what is known of a node: smallest member, counts, and the digest of those that end there."""
    conv, n_convs, n_children, n_leaves, saved, ends = part
    node = nodes.get(path)
    if node is None:
        nodes[path] = [conv, n_convs, n_children, n_leaves, saved, ends]
        return
    node[0] = min(node[0], conv)
    node[1] += n_convs
    node[2] += n_children
    node[3] += n_leaves
    node[4] += saved
    node[5] = node[5] or ends


def _digest(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def peel(rows: list[tuple], whole: bool) -> Iterator[tuple]:
    """Nodes of a sorted chunk, from the deepest ones up.

    ``rows`` are parts of nodes: path, smallest member, members, children, leaves, saved words and
    digest of those that end there. Unless the chunk is the ``whole`` trie, what its first and
    last path start with may go on outside of it. Such nodes come back as parts, which hold
    their complete children and leave out the others. Complete nodes name their parent's
    smallest member if the parent is complete as well.
    """
    levels: dict[int, dict[bytes, list]] = {}
    for path, *part in rows:
        _merge(levels.setdefault(len(path), {}), path, part)
    edges = () if whole else (rows[0][0], rows[-1][0])
    children: dict[bytes, list[tuple]] = {}
    for size in range(max(levels), -1, -_STEP):
        below, children = children, {}
        for path, node in levels.pop(size, {}).items():
            is_open = any(edge.startswith(path) for edge in edges)
            for child in below.pop(path, ()):
                yield (*child, None if is_open else node[0])
            if is_open:
                yield (path, *node, None, None, None, None)
                continue
            node[3] = node[3] or 1
            node[4] += (node[1] - 1) * int.from_bytes(path[-8:])
            node[5] = node[5] or _NO_MEMBERS
            if not path:
                yield (None, *node, 0, _digest(path), None, None)
                continue
            parent = path[:-_STEP]
            _merge(levels.setdefault(len(parent), {}), parent, (node[0], node[1], 1, node[3], node[4], None))
            children.setdefault(parent, []).append((None, *node, size // _STEP, _digest(path), _digest(parent)))


def _peeled(chunk: int, whole: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def peeled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        chunks = ([*rows],) if whole else map(list, batched(rows, chunk))
        return _batches((node for some in chunks if some for node in peel(some, whole)), _NODES)
    return peeled


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, chunk: int = CHUNK) -> DataFrame:
    """One row for each node of the trie of all conversations.

    ``turns`` has columns conv_id, turn, role and text. Turns are taken in order of ``turn``, null
    first; those with equal numbers by role and a digest of both, repeated ones each for
    itself. Null roles and texts count as empty. Rows without a conversation id belong to none
    and are left out. ``members`` may list conversations (conv_id) that have no turns: they end
    at the root. Other columns play no part. Without any conversation there are no rows.

    A node is told by ``conv_id``, its smallest member, and ``depth``. Further columns:
    ``parent_conv_id`` (root: null); ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    nodes without children from it down; ``saved_tokens``, the words that storing every turn from
    it down only once saves; and ``ends_sha256``, a digest of the sorted ids, joined by commas,
    of the members that end there. A task peels ``chunk`` sequences at a time.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")
    bound_batches(spark)
    _paths(turns, members).write.parquet(f"{folder}/paths")  # sorting reads it twice
    (spark.read.parquet(f"{folder}/paths").select("path", "conv_id")
     .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_pieces, _PIECES)
     .repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_sequences, _PARTS)
     .write.parquet(f"{folder}/parts0"))
    parts = spark.read.parquet(f"{folder}/parts0")
    deepest = parts.agg(F.max(F.octet_length("path"))).first()[0] or 0
    # A chunk leaves at most two parts for each depth, so that every round has fewer.
    chunk, rounds, whole, left = max(chunk, 8 * (deepest // _STEP + 1)), 0, False, None
    while not whole:
        before, left = left, parts.count()
        whole = rounds > 0 and (left <= chunk or left == before)
        dealt = (parts.coalesce(1) if whole else parts.repartitionByRange("path") if not rounds
                 else parts.repartitionByRange(-(-left // chunk), "path"))
        rounds += 1
        (dealt.sortWithinPartitions("path").mapInArrow(_peeled(chunk, whole), _NODES)
         .write.parquet(f"{folder}/nodes{rounds}"))
        parts = spark.read.parquet(f"{folder}/nodes{rounds}").where("path is not null").select(*parts.columns)
    nodes = spark.read.parquet(*(f"{folder}/nodes{i + 1}" for i in range(rounds))).where("path is null")
    late = (spark.read.parquet(*(f"{folder}/nodes{i + 1}" for i in range(1, rounds))).where("path is null")
            .select(F.col("node").alias("parent"), F.col("conv_id").alias("late_conv_id")))
    return nodes.join(broadcast_if_small(late), "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "late_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
