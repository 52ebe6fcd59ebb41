"""Prefix trie of conversations: which conversations begin with the same turns.

Conversations are sorted by their turns, so those that share a prefix stand
next to each other.  The number of turns that neighbours share (LCP) then
tells how far a prefix reaches: its members end where a smaller value stands.
A sparse table answers the minimum of any range of these values, and every
prefix finds both of its ends by binary search in it, without regard to the
other prefixes.

Sorting spreads a common first turn over many tasks.  Each task works through
its sorted rows in blocks; what a prefix gains from every block adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.tables import store
from funnelforge.llm.words import mix, words
from funnelforge.sources.io import shared_dir

#: Turns that a task looks at together; a longer conversation makes a block of its own.
BLOCK_TURNS = 500_000
#: Bytes of the key of one turn.
KEY = 16
#: Conversations whose ids fall into one range of this width are listed together before hashing.
ID_RANGE = 4096

NODE_SCHEMA = (
    "depth long, k1 long, k2 long, p1 long, p2 long, conv_id long, n_convs long, n_leaves long, saved_tokens long, ends binary"
)


class SparseTable:
    """Minimum of any range of ``values``."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each range, both ends included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - 2**k + 1])
        return out

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values from ``start`` on are at least ``least``, without a smaller one between."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at + 2**k <= len(self.levels[0])
            fits[fits] = self.levels[k][at[fits]] >= least[fits]
            at[fits] += 2**k
        return at - start

    def reach_left(self, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values before ``end`` are at least ``least``, without a smaller one between."""
        at = end.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at >= 2**k
            fits[fits] = self.levels[k][at[fits] - 2**k] >= least[fits]
            at[fits] -= 2**k
        return end - at


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b)) // KEY
    differ = np.frombuffer(a, "<u8", 2 * n) != np.frombuffer(b, "<u8", 2 * n)
    return int(differ.argmax()) // 2 if differ.any() else n


def _ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, place) of every item of rows with these lengths."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def block_nodes(paths: list[bytes], n_words: list[np.ndarray], copies: np.ndarray, first: np.ndarray, before: int, after: int) -> dict[str, np.ndarray]:
    """What the sorted, distinct ``paths`` of a block add to each of their prefixes.

    ``copies`` and ``first`` are the number and smallest id of the
    conversations of each path; ``before`` and ``after`` are the turns shared
    with the paths next to the block, -1 where there is none.
    """
    n = len(paths)
    length = np.array([len(p) // KEY for p in paths])
    start = np.cumsum(length) - length
    keys = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)

    lcp = np.append(before, np.minimum(length[:-1], length[1:]))
    row, place = _ranges(lcp[1:])
    differ = np.flatnonzero((keys[start[row] + place] != keys[start[row + 1] + place]).any(axis=1))
    rows, at = np.unique(row[differ], return_index=True)
    lcp[rows + 1] = place[differ[at]]
    leaf = np.append(lcp[1:], after) < length

    # Sums over the turns of a path, from its first turn to any depth.
    told = np.append(0, np.cumsum(np.concatenate([np.empty(0, np.int64), *n_words])))
    upto = lambda path, depth: told[start[path] + depth] - told[start[path]]
    new = upto(np.arange(n), length) - upto(np.arange(n), np.maximum(lcp, 0))
    sums = np.zeros((4, n + 1), np.int64)
    np.cumsum([copies, leaf, copies * upto(np.arange(n), length), new], axis=1, out=sums[:, 1:])

    # Every prefix of every path looks for both ends of its members; the first member reports it.
    path, depth = _ranges(length + 1)
    table = SparseTable(lcp[1:])
    left = path - table.reach_left(path, depth)
    path, depth = path[left == path], depth[left == path]
    last = path + table.reach_right(path, depth)
    n_convs, n_leaves, told_in_all, newly = sums[:, last + 1] - sums[:, path]
    above = np.maximum(depth - 1, 0)
    # Texts of the first member that stand above the prefix are not part of its subtree.
    newly -= np.maximum(upto(path, above) - upto(path, np.maximum(lcp[path], 0)), 0)

    factors = mix(np.arange(int(length.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    turn_factors = factors[_ranges(length)[1]]
    hashes = np.zeros((2, len(keys) + 1), np.uint64)
    np.cumsum([mix(keys[:, 0]) * turn_factors, mix(keys[:, 1]) * turn_factors], axis=1, out=hashes[:, 1:])
    name = lambda upto_depth: (hashes[:, start[path] + upto_depth] - hashes[:, start[path]]).astype(np.int64)
    (k1, k2), (p1, p2) = name(depth), name(above)
    return {
        "depth": depth, "k1": k1, "k2": k2, "p1": p1, "p2": p2,
        "conv_id": SparseTable(first).minimum(path, last), "n_convs": n_convs, "n_leaves": n_leaves,
        "saved_tokens": told_in_all - n_convs * upto(path, above) - newly,
        "path": np.where(depth == length[path], path, -1),
    }


def _partial_nodes(paths: DataFrame, borders: dict[int, tuple[int, int]]) -> DataFrame:
    """The nodes of each block of the sorted ``paths``; a node may come from several blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = borders.get(TaskContext.get().partitionId(), (-1, -1))
        held: list[tuple] = []
        turns = 0

        def out(after: int) -> pa.RecordBatch:
            path, n_words, copies, first, ends = zip(*held, strict=True)
            nodes = block_nodes(list(path), list(n_words), np.array(copies), np.array(first), before, after)
            of = nodes.pop("path")
            named = pa.array([ends[i] if i >= 0 else None for i in of.tolist()], pa.binary())
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in nodes.values()), named], [*nodes, "ends"])

        for batch in batches:
            columns = (batch.column(c) for c in ("path", "n_words", "copies", "first", "ends"))
            for path, n_words, copies, first, ends in zip(*columns, strict=True):
                row = (path.as_py(), n_words.values.to_numpy(zero_copy_only=False), copies.as_py(), first.as_py(), ends.as_py())
                if turns >= BLOCK_TURNS:
                    border = shared_turns(held[-1][0], row[0])
                    yield out(border)
                    before, held, turns = border, [], 0
                held.append(row)
                turns += len(row[0]) // KEY + 1
        if held:
            yield out(after)

    return paths.select("path", "n_words", "copies", "first", "ends").mapInArrow(run, NODE_SCHEMA)


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that the first and last path of each partition share with the partition before and after it."""
    edges = paths.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    found: dict[int, tuple[int, int]] = {}
    last = None
    for row in edges.orderBy("part").toLocalIterator():
        shared = -1
        if last is not None:
            shared = shared_turns(last["high"], row["low"])
            found[last["part"]] = (found[last["part"]][0], shared)
        found[row["part"]] = (shared, -1)
        last = row
    return found


def _id_digests(chats: DataFrame) -> DataFrame:
    """``ends, ends_sha256``: SHA-256 of the ascending ids, joined by commas, of the conversations of each path.

    Ids are first written out by range, so that a path with very many copies
    reaches its task as a few long pieces, which are hashed one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("ends").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own != path:
                    if digest:
                        done.append((path, digest.hexdigest()))
                    path, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names)

    names = ["ends", "ends_sha256"]
    pieces = chats.groupBy("ends", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("ends", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("ends").sortWithinPartitions("ends", "range").select("ends", "ids").mapInArrow(run, "ends binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by
    ``turn``, null first, and equal ones by role and text; null roles and texts
    count as empty.  Conversations without turns are known only if
    ``conversations`` lists their ``conv_id``; they belong to the root.

    A node is the sequence of the first ``depth`` turns of its members:

    * ``conv_id``: smallest member; ``parent_conv_id``: that of the node one turn shorter, null for the root
    * ``n_convs``: members; ``n_children``: nodes one turn longer; ``n_leaves``: nodes below or equal to it without children
    * ``saved_tokens``: words that need not be computed again when members share their common turns, from this node down
    * ``ends_sha256``: digest of the ids of the members that have no further turn

    Rows without a ``conv_id`` are left out, other columns ignored; repeated
    rows are turns of their own.  No conversation gives an empty result.  The
    turn keys (16 bytes a turn) of one conversation must fit in a task.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.size(words(text)).cast("long").alias("n_words"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    chats = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.unhex(F.array_join(F.transform("said", lambda t: F.hex(t["key"])), ""))
    chats = chats.select("conv_id", path.alias("path"), F.col("said.n_words").alias("n_words"))
    chats = store(chats.withColumn("ends", F.unhex(F.md5("path"))), "chats")

    shared_dir(spark)  # names the checkpoint folder
    alike = chats.groupBy("path", "ends", "n_words").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("first"))
    # The checkpoint keeps rows in their partitions and in order, also when a task is run again.
    paths = alike.repartitionByRange("path").sortWithinPartitions("path").checkpoint()
    node = ["depth", "k1", "k2"]
    nodes = _partial_nodes(paths, _borders(paths)).groupBy(*node, "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")],
        F.max("ends").alias("ends"),
    )
    nodes = store(nodes, "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "p1", "p2"], "left").join(children, node, "left").join(_id_digests(chats), "ends", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
