"""The trie of conversation prefixes, with totals of every subtree.

Conversations that start with the same turns share the nodes of those turns,
as an inference cache would. Totals are found by time-forward processing:
nodes are sorted deepest first, and each passes its totals to its parent
through a priority queue that spills to disk.

Conversations are sorted by their turns and cut into shards of like size, so
that a very common beginning is spread over many shards. Only nodes at the
edges of a shard can have members elsewhere. They are merged afterwards, and
the same pass runs over them once more.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import NOT_SPACE, small_side, stored

#: Turns in a shard, about.
SHARD_TURNS = 500_000
#: Messages that a queue keeps in memory.
QUEUE_ROWS = 200_000
BATCH_ROWS = 10_000

#: Bytes of the digest of a turn, and of a node.
DIGEST = 16


class Node(NamedTuple):
    """A node of a shard. ``open`` ones may have members in other shards, too; they
    list the conversations that end there in ``ends``, the first in ``first_end``."""

    depth: int
    key: bytes
    parent: bytes | None
    open: bool
    conv_id: int
    n_convs: int
    words: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str | None
    ends: str | None
    first_end: int | None
    parent_conv_id: int | None


NODE_SCHEMA = (
    "depth long, key binary, parent binary, open boolean, conv_id long, n_convs long, words long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends string, first_end long, parent_conv_id long"
)
_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
_ARROW = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in NODE_SCHEMA.split(", ")])
RESULT = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
]


def _batches(nodes: Iterable[Node]) -> Iterator[pa.RecordBatch]:
    rows = []
    for node in nodes:
        rows.append(node)
        if len(rows) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


class _Prefix:
    """A node on the path from the root to the conversation at hand."""

    def __init__(self, words: int, edge: bool):
        self.words, self.edge = words, edge
        self.conv_id, self.n_convs, self.ends = None, 0, []


def _closed(way: list[_Prefix], path: bytes, last: bool) -> Node:
    """Takes the deepest node off ``way``, which leads along ``path``."""
    node = way.pop()
    depth = len(way)
    key = lambda d: hashlib.blake2b(path[: d * DIGEST], digest_size=DIGEST).digest()
    shared, ends = node.edge or last, ",".join(map(str, node.ends))
    return Node(
        depth, key(depth), key(depth - 1) if depth else None, shared, node.conv_id, node.n_convs, node.words, 0, 0, 0,
        None if shared else hashlib.sha256(ends.encode()).hexdigest(),
        ends if shared and ends else None, node.ends[0] if shared and ends else None, None,
    )


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations ``conv_id, path, words``; ``path`` joins the digests of the turns."""

    def nodes() -> Iterator[Node]:
        way: list[_Prefix] = []
        before = b""
        for conv_id, path, words in _rows(batches):
            first = not way
            if first:
                way.append(_Prefix(0, True))
            same, most = 0, min(len(path), len(before))
            while same < most and path[same : same + DIGEST] == before[same : same + DIGEST]:
                same += DIGEST
            while len(way) > same // DIGEST + 1:
                yield _closed(way, before, False)
            way.extend(_Prefix(n, first) for n in words[len(way) - 1 :])
            for node in way:
                node.n_convs += 1
                node.conv_id = conv_id if node.conv_id is None else min(conv_id, node.conv_id)
            way[-1].ends.append(conv_id)
            before = path
        while way:  # the last path may go on in the next shard
            yield _closed(way, before, True)

    return _batches(nodes())


class SpillingQueue:
    """A priority queue that keeps its smallest entries' order on disk beyond ``most`` entries."""

    def __init__(self, most: int = QUEUE_ROWS):
        self.most, self.near, self.far = most, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.near, entry)
        if len(self.near) > self.most:
            file = tempfile.TemporaryFile()
            for e in sorted(self.near):
                pickle.dump(e, file)
            file.seek(0)
            self.near = []
            self._refill(file)

    def _refill(self, file) -> None:
        try:
            heapq.heappush(self.far, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop(self, key: tuple) -> tuple | None:
        """The smallest entry, if it starts with ``key``."""
        spilled = bool(self.far) and (not self.near or self.far[0][0] < self.near[0])
        heap = self.far if spilled else self.near
        if not heap or (heap[0][0] if spilled else heap[0])[: len(key)] != key:
            return None
        if not spilled:
            return heapq.heappop(heap)
        entry, _, file = heapq.heappop(heap)
        self._refill(file)
        return entry


def passed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up subtree totals over nodes that come deepest first, then by key.

    A node waits in the queue until its parent comes, which takes its totals and
    gives it ``parent_conv_id``. Open nodes only gather; they pass nothing on.
    """

    def nodes() -> Iterator[Node]:
        queue = SpillingQueue()
        for row in _rows(batches):
            node = Node(*row)
            children, leaves, saved = node.n_children, node.n_leaves, node.saved_tokens
            while message := queue.pop((-node.depth, node.key)):
                child = Node(*message[3])
                children, leaves, saved = children + 1, leaves + child.n_leaves, saved + child.saved_tokens
                yield child if node.open else child._replace(parent_conv_id=node.conv_id)
            if not node.open:
                leaves, saved = leaves or 1, saved + (node.n_convs - 1) * node.words
            node = node._replace(n_children=children, n_leaves=leaves, saved_tokens=saved)
            if node.open or not node.depth:
                yield node
            else:
                queue.push((1 - node.depth, node.parent, node.key, tuple(node)))

    return _batches(nodes())


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ``ends`` of every key; rows come by key, in order."""

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([digest.hexdigest()])], ["key", "hashed"])

    at = digest = None
    for key, ends in _rows(batches):
        if key != at:
            if digest:
                yield done()
            at, digest = key, hashlib.sha256(ends.encode())
        else:
            digest.update(b"," + ends.encode())
    if digest:
        yield done()


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the digests of each conversation's turns, joined, and their numbers of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.char_length(role), role, text)).alias("digest")
    words = F.regexp_count(text, F.lit(f"{NOT_SPACE}+")).cast("long").alias("words")
    hashed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest, words).alias("turn"))
    if conv_ids is not None:
        turnless = conv_ids.where("conv_id is not null").select("conv_id", F.lit(None).cast(hashed.schema["turn"].dataType))
        hashed = hashed.union(turnless)
    ordered = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.col("turns.digest"), ""))
    return ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("turns.words").alias("words"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``,
    null first; equal numbers in a fixed order of their own. Null roles and texts
    count as empty, and rows without ``conv_id`` are left out. ``conv_ids`` may
    name further conversations, which have no turns. No conversations, no rows.

    Returns ``conv_id``, the smallest conversation that starts so; ``depth``, the
    number of turns; ``parent_conv_id``, that of the parent; ``n_convs``,
    ``n_children`` and ``n_leaves`` of its subtree; ``saved_tokens``, the words that
    sharing its subtree's nodes saves; and ``ends_sha256`` over the ids of the
    conversations that end there, ascending and joined by commas.

    A task holds the digests of one conversation at a time. SHA-256 can only be
    taken in order, so one task reads the ids of all equal conversations, but
    keeps none of them.
    """
    paths = stored(conversation_paths(turns, conv_ids), "conversation-paths")
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    order = ["path", "conv_id"]
    spread = paths.repartitionByRange(-(-size // shard_turns) or 1, *order).sortWithinPartitions(*order)
    deepest_first = [F.desc("depth"), "key"]
    nodes = spread.mapInArrow(shard_nodes, NODE_SCHEMA).sortWithinPartitions(*deepest_first)
    nodes = stored(nodes.mapInArrow(passed_up, NODE_SCHEMA), "trie-nodes")

    edges = nodes.where("open")
    parts = edges.where("ends is not null").select("key", "first_end", "ends")
    parts = parts.repartition("key").sortWithinPartitions("key", "first_end").drop("first_end")
    hashed = parts.mapInArrow(_hashed_ends, "key binary, hashed string")
    merged = edges.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.lit(False).alias("open"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
    )
    merged = merged.join(hashed, "key", "left").select(
        *(
            F.coalesce("hashed", F.sha2(F.lit(""), 256)).alias(c) if c == "ends_sha256"
            else F.col(c) if c in merged.columns
            else F.lit(None).cast(nodes.schema[c].dataType).alias(c)
            for c in nodes.columns
        )
    )
    # A shard has two edges, so these are few however many conversations there are.
    top = stored(merged.repartition(1).sortWithinPartitions(*deepest_first).mapInArrow(passed_up, NODE_SCHEMA), "trie-top")

    parents = small_side(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("shared_parent")))
    inner = nodes.where("not open").join(parents, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return inner.select(*RESULT).union(top.select(*RESULT))
