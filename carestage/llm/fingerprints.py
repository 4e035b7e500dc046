"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

All fingerprints form a binary trie.  It is joined with itself: pairs of nodes
are followed down together, the bits in which they differ are counted, and a
pair is given up once these exceed the allowed number.  Spark does this for
the top of the trie, where each row is a pair of nodes; nodes that hold few
enough fingerprints are finished by a task for each pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.words import texts_as_bytes
from carestage.operators.graph import connected
from carestage.session import keep
from carestage.sources.tables import read_table

#: Fingerprints of a node that one task takes whole.
BLOCK = 1 << 15
#: Bits by which the top of the trie is followed down at a time.
STEP = 2
#: Bytes of a text whose words are split at a time.
PIECE = 1 << 20
#: Pairs of nodes that a task looks at in one go.
FRONTIER = 1 << 18

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_digest = partial(xxhash.xxh64_digest, seed=42)
_PREFIX = np.array([((1 << d) - 1) << (64 - d) for d in range(65)], np.uint64)


def _pieces(text: bytes, k: int) -> Iterator[list[bytes]]:
    """Words of a text, piece by piece; each piece begins with the last k - 1 words of the one before."""
    last: list[bytes] = []
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + PIECE)
        to = blank.start() if blank else len(text)
        words = last + text[at:to].lower().split()
        yield words
        last, at = words[max(0, len(words) - k + 1) :], to


def fingerprint(text: bytes, k: int = 3) -> int:
    """SimHash of a text's k-word shingles, repeats included; 0 without words.

    A-Z count as a-z.  Fewer than k words are one shingle.  A bit is set if it
    is in more than half of the shingles' XXH64 hashes.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words in _pieces(text, k):
        hashes = b"".join(map(_digest, map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(bits)
    if not n and words:
        return int.from_bytes(_digest(b" ".join(words)), "big")
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, k: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of each row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, first = texts_as_bytes(batch["text"])
            found = np.array([fingerprint(data[a:b].tobytes(), k) for a, b in zip(first[:-1], first[1:], strict=True)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(hashed, "doc_id long, fingerprint long")


class Trie:
    """A binary trie over sorted, distinct 64-bit numbers, without nodes that have one child.

    The first n nodes are the numbers themselves.  Node n + i parts number i
    from number i + 1; ``depth`` is how many leading bits a node's numbers share.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.key = np.append(keys, keys[:-1])
        differs = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            differs = differs | (differs >> np.uint64(shift))
        self.depth = np.append(np.full(n, 64, np.uint8), 64 - np.bitwise_count(differs))
        self.left, self.right = np.zeros((2, 2 * n - 1), np.int32)
        first, last = np.tile(np.append(np.arange(n), np.zeros(n - 1, np.int64)), (2, 1))
        begins, ends = np.arange(n), np.arange(n)  # the topmost node so far from, and up to, each number
        order = np.argsort(self.depth[n:], kind="stable")[::-1]
        for gaps in np.split(order, np.flatnonzero(np.diff(self.depth[n:][order])) + 1):
            nodes, left, right = n + gaps, ends[gaps], begins[(gaps + 1) % n]
            if len(gaps):
                self.left[nodes], self.right[nodes] = left, right
                first[nodes], last[nodes] = first[left], last[right]
                begins[first[left]] = ends[last[right]] = nodes
        self.root = begins[0]


def close_pairs(one: Trie, two: Trie, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of numbers, one of each trie, that differ in at most ``bits`` bits.

    For a trie with itself: each pair once, and no number with itself.
    """
    left = [(np.array([one.root]), np.array([two.root]))]
    while left:
        a, b = left.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            left += [(a[:half], b[:half]), (a[half:], b[half:])]
            continue
        deep_a, deep_b = one.depth[a], two.depth[b]
        shared = _PREFIX[np.minimum(deep_a, deep_b)]
        near = np.bitwise_count((one.key[a] ^ two.key[b]) & shared) <= bits
        a, b, deep_a, deep_b = a[near], b[near], deep_a[near], deep_b[near]
        found = (deep_a == 64) & (deep_b == 64)
        same = (a == b) if one is two else np.zeros(len(a), bool)
        if (found & ~same).any():
            yield one.key[a[found & ~same]], two.key[b[found & ~same]]
        twin, down_a = same & ~found, (deep_a <= deep_b) & ~found & ~same
        down_b = ~found & ~same & ~down_a
        t, (x, y), (u, v) = a[twin], (a[down_a], b[down_a]), (a[down_b], b[down_b])
        a = np.concatenate([one.left[t], one.right[t], one.left[t], one.left[x], one.right[x], u, u])
        b = np.concatenate([one.left[t], one.right[t], one.right[t], y, y, two.left[v], two.right[v]])
        if len(a):
            left.append((a, b))


def _node(depth: int | Column) -> Column:
    """The first ``depth`` bits of a fingerprint, as a number."""
    return F.lit(0).cast("long") if depth == 0 else F.shiftrightunsigned("fingerprint", 64 - depth)


def _node_pairs(distinct: DataFrame, bits: int, block: int) -> DataFrame:
    """Pairs of trie nodes (depth, a, b) that hold all close pairs, each node with at most ``block`` fingerprints."""
    spark, depth, done = distinct.sparkSession, 0, None
    pairs = spark.createDataFrame([(0, 0, distinct.count())], "a long, b long, largest long")
    while True:
        small = pairs.where(F.lit(depth == 64) | (F.col("largest") <= block)).select(F.lit(depth).alias("depth"), "a", "b")
        done = small if done is None else done.unionByName(small)
        pairs = pairs.where(F.col("largest") > block)
        if depth == 64 or pairs.isEmpty():
            return done
        large = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        split = distinct.select(_node(depth).alias("node"), _node(depth + STEP).alias("child")).join(large, "node", "left_semi")
        split = keep(split.groupBy("node", "child").agg(F.count("*").alias("n")), "nodes")
        one, two = (split.select(F.col("node").alias(c), F.col("child").alias(f"child_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")
        once = (F.col("a") != F.col("b")) | (F.col("child_a") <= F.col("child_b"))
        close = (F.bit_count(F.col("child_a").bitwiseXOR(F.col("child_b"))) <= bits) & once
        found = pairs.select("a", "b").join(one, "a").join(two, "b").where(close)
        pairs = keep(found.select(F.col("child_a").alias("a"), F.col("child_b").alias("b"), F.greatest("n_a", "n_b").alias("largest")), "node-pairs")
        depth += STEP


def close_fingerprints(distinct: DataFrame, bits: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of the ``fingerprint`` values of ``distinct`` that differ in at most ``bits`` bits."""
    pairs = keep(_node_pairs(distinct, bits, block), "trie-pairs")
    nodes = pairs.select("depth", F.col("a").alias("node")).union(pairs.select("depth", "b")).distinct()
    members = None
    for (depth,) in nodes.select("depth").distinct().collect():  # 64 / STEP + 1 at most
        here = distinct.select(F.lit(depth).alias("depth"), _node(depth).alias("node"), "fingerprint")
        members = here if members is None else members.unionByName(here)
    held = members.join(nodes, ["depth", "node"], "left_semi").groupBy("depth", "node").agg(F.collect_list("fingerprint").alias("held"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tries = [Trie(np.sort(batch[c][i].values.to_numpy().view(np.uint64))) for c in ("held_a", "held_b")[: 1 if batch["same"][i].as_py() else 2]]
                for a, b in close_pairs(tries[0], tries[-1], bits):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    one, two = (held.select("depth", F.col("node").alias(c), F.col("held").alias(f"held_{c}")) for c in "ab")
    work = pairs.join(one, ["depth", "a"]).join(two, ["depth", "b"])
    same = F.col("a") == F.col("b")
    return work.select("held_a", F.when(~same, F.col("held_b")).alias("held_b"), same.alias("same")).mapInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, k: int = 3, bits: int = 2, block: int = BLOCK) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by SimHash fingerprints that differ in at most ``bits`` bits.

    Returns for every row doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that can be reached over links.  Texts
    without words, NULL included, have fingerprint zero and are linked like
    any others.  Rows that repeat a doc_id get a row each; a NULL doc_id names
    a group only if no row of it has another.
    """
    rows = keep(fingerprints(docs, k), "fingerprints")
    distinct = keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected(keep(close_fingerprints(distinct, bits, block), "links"))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    components = grouped.join(least, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_by_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of each document by its fingerprint of 3-word shingles, up to 2 bits apart."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
