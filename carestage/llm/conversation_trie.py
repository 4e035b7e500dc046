"""Merge the common beginnings of conversations into a trie.

A node stands for one sequence of turns with which conversations begin.
Turns are numbered by a dictionary, and the distinct conversations are sorted
by these numbers and dealt to tasks in ranges.  Each task builds a ternary
search tree of its range.  Neighbouring ranges share the beginning that the
last conversation of one has in common with the first of the next; those
nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestage.session import keep

#: Turns of the distinct conversations in one range, about.
RANGE_TURNS = 200_000
#: Conversation ids that are joined into one text, at most.
IDS_PER_TEXT = 10_000

_NO_IDS = hashlib.sha256(b"").hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and its turns in order, as an array of (id, bytes of text).

    Equal turns (role and text, NULL as empty) have equal ids.  Turns are
    ordered by ``turn``, NULL first, those that tie by a digest of the turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    known = conversations.where("conv_id IS NOT NULL")
    turns = keep(known.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")), "turns")
    ids = keep(turns.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("id")), "turn-ids")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "digest", "id", "bytes")))  # NULL first
    found = turns.join(ids, "digest").groupBy("conv_id").agg(ordered.alias("turns"))
    return found.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.bytes").alias("sizes"))


def distinct_conversations(numbered: DataFrame) -> DataFrame:
    """Equal conversations of ``numbered`` as one: ids, sizes, n, the smallest conv_id, and the SHA-256 of all conv_ids.

    Conversation ids are first joined into texts, range by range of ids, so
    that no group of copies is ever held whole.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_TEXT)
    texts = numbered.groupBy("ids", "sizes", part.alias("part")).agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("text"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and last["ids"] == row["ids"]:
                    last["n"] += row["n"]
                    digest.update(b",")
                else:
                    if last:
                        done.append(last | {"ends": digest.hexdigest()})
                    last, digest = {c: row[c] for c in ("ids", "sizes", "n", "conv_id")}, hashlib.sha256()
                digest.update(row["text"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if last:
            yield pa.RecordBatch.from_pylist([last | {"ends": digest.hexdigest()}], schema)

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
    return texts.repartition("ids").sortWithinPartitions("ids", "part").mapInArrow(merge, "ids array<long>, sizes array<long>, n long, conv_id long, ends string")


class TernaryTree:
    """Conversations of one range, as a ternary search tree in flat lists.

    ``less``, ``more`` and ``next`` lead to turns with a smaller and a larger
    id in the same place, and to those that follow; 0 is none.  Node 0 is the
    beginning without turns.  A node comes after its parent in the lists.
    """

    def __init__(self) -> None:
        self.id, self.less, self.more, self.next = [-1], [0], [0], [0]
        self.parent, self.depth, self.bytes = [0], [0], [0]
        self.members, self.conv_id, self.ends = [0], [None], [None]
        self.children, self.leaves, self.saved = [0], [0], [0]

    def _add(self, parent: int, turn: int, size: int) -> int:
        for column, value in ((self.id, turn), (self.less, 0), (self.more, 0), (self.next, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.bytes, size)):
            column.append(value)
        for column, value in ((self.members, 0), (self.conv_id, None), (self.ends, None), (self.children, 0), (self.leaves, 0), (self.saved, 0)):
            column.append(value)
        return len(self.id) - 1

    def _join(self, node: int, n: int, conv_id: int) -> None:
        self.members[node] += n
        if self.conv_id[node] is None or conv_id < self.conv_id[node]:
            self.conv_id[node] = conv_id

    def insert(self, turns: list[int], sizes: list[int], n: int, conv_id: int, ends: str) -> list[int]:
        """Add n equal conversations; returns the nodes they pass."""
        path = [0]
        self._join(0, n, conv_id)
        for turn, size in zip(turns, sizes, strict=True):
            parent, links = path[-1], self.next
            at, node = parent, self.next[parent]
            while node and self.id[node] != turn:
                links = self.less if turn < self.id[node] else self.more
                at, node = node, links[node]
            if not node:
                node = links[at] = self._add(parent, turn, size)
            self._join(node, n, conv_id)
            path.append(node)
        self.ends[path[-1]] = ends
        return path

    def sum_up(self) -> None:
        """Count children and leaves, and add up savings, from the last node to the first."""
        for node in range(len(self.id) - 1, -1, -1):
            self.leaves[node] += not self.children[node]
            self.saved[node] += (self.members[node] - 1) * self.bytes[node]
            if node:
                parent = self.parent[node]
                self.children[parent] += 1
                self.leaves[parent] += self.leaves[node]
                self.saved[parent] += self.saved[node]


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    left = [(0, n)]
    while left:
        a, b = left.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            left += [(a, middle), (middle + 1, b)]


def _paths(turns: list[int]) -> list[bytes]:
    """A digest for each beginning of a conversation, the empty one included."""
    digest, found = hashlib.sha256(), []
    for turn in [None, *turns]:
        digest.update(b"" if turn is None else turn.to_bytes(8, "big"))
        found.append(digest.digest())
    return found


def _table(columns: list[list]) -> pa.Table:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in _NODES.split(", ")]
    return pa.table({name: pa.array(c, kinds[kind]) for c, (name, kind) in zip(columns, fields, strict=True)})


def _range_nodes(conversations: pa.Table) -> pa.Table:
    """The nodes of one range of distinct conversations.

    Nodes that a neighbouring range may share, those of the first and the last
    conversation, get a ``path``, and their children a ``parent_path``.
    """
    rows = sorted(conversations.to_pylist(), key=lambda r: r["ids"])
    tree, edges = TernaryTree(), {}
    for i in _medians(len(rows)):
        r = rows[i]
        nodes = tree.insert(r["ids"], r["sizes"], r["n"], r["conv_id"], r["ends"])
        if i in (0, len(rows) - 1):
            edges.update(zip(nodes, _paths(r["ids"]), strict=True))
    tree.sum_up()
    parents = [None, *tree.parent[1:]]
    local = [[edges.get(i) for i in range(len(parents))], [edges.get(p) for p in parents], tree.conv_id, tree.depth, [None if p is None else tree.conv_id[p] for p in parents]]
    return _table([*local, tree.members, tree.children, tree.leaves, tree.saved, tree.ends])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring ranges count twice, or save only once merged, for each node they share."""
    for batch in batches:
        for row in batch.to_pylist():
            last, sizes, first = row["last"]["ids"], row["last"]["sizes"], row["first"]
            shared = next((i for i, (a, b) in enumerate(zip(last, first, strict=False)) if a != b), min(len(last), len(first)))
            saved = [0]
            for size in reversed(sizes[:shared]):
                saved.append(saved[-1] + size)
            # a node's own turn is saved as well, but the first node has none
            saved = [saved[-1], *reversed(saved[1:])]
            n, none = shared + 1, [None] * (shared + 1)
            children = [-1] * shared + [0]
            yield from _table([_paths(last[:shared]), none, none, none, none, [0] * n, children, [-(shared == len(last))] * n, saved, none]).to_batches()


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each distinct sequence of turns with which ``conversations`` (conv_id, turn, role, text) begin.

    ``conv_ids`` may name conversations that count although they have no
    turns.  Two turns are equal when role and text are, NULL counting as
    empty; see :func:`numbered_turns` for their order.  Rows without a conv_id
    are left out.  Without any conversation there is no node.

    Returns conv_id (the smallest that begins so), depth (number of turns),
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of text
    that need not be repeated when common beginnings are stored once, over all
    nodes from here on) and ends_sha256 (of the comma-joined conv_ids of the
    conversations that end here).  The turn ids of one conversation must fit a
    task; equal conversations are held once.
    """
    numbered = numbered_turns(conversations)
    if conv_ids is not None:
        nothing = F.array().cast("array<long>")
        numbered = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct().join(numbered, "conv_id", "left").select("conv_id", F.coalesce("ids", nothing).alias("ids"), F.coalesce("sizes", nothing).alias("sizes"))
    rows = keep(distinct_conversations(numbered), "conversations")
    n_turns = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    ranges = keep(rows.repartitionByRange(n_turns // range_turns + 1, "ids").withColumn("part", F.spark_partition_id()), "ranges")
    nodes = keep(ranges.groupBy("part").applyInArrow(_range_nodes, _NODES), "nodes")

    # one row for each range
    ends = ranges.groupBy("part").agg(F.min("ids").alias("first"), F.max(F.struct("ids", "sizes")).alias("last"))
    neighbours = ends.select("last", F.lead("first").over(Window.orderBy("part")).alias("first")).where("first IS NOT NULL")
    edges = nodes.where("path IS NOT NULL").unionByName(neighbours.mapInArrow(_overlaps, _NODES))
    merged = edges.groupBy("path").agg(F.max("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in _COUNTS), F.max("ends_sha256").alias("ends_sha256"))
    merged = keep(merged, "merged")

    inner = nodes.where("path IS NULL")
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = merged.drop("path").unionByName(inner.where("parent_path IS NOT NULL").drop("path", "parent_conv_id")).join(parents, "parent_path", "left")
    found = below.drop("parent_path").unionByName(inner.where("parent_path IS NULL").drop("path", "parent_path"))
    return found.select("conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"))
