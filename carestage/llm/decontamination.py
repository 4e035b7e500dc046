"""Find benchmark items, also slightly changed ones, inside training documents.

Every window of a document that is as long as an item, in words, is a possible
copy.  Windows that share too few runs of words with the benchmark to be within
the allowed edit distance are ruled out first.  The others are embedded by a
random walk that turns a small edit distance into a small Hamming distance,
and looked up by a few random positions of the embedding, many times over.
What is found is confirmed by the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.words import chunks, gram_hashes, hash_words, mix, numbers, ragged_ranges
from carestage.sources.tables import read_table

#: Share of an item's words that must stay, and of such copies that must be found.
SIMILARITY, RECALL = 0.8, 0.999
#: Items that are searched for in one pass; a larger benchmark takes more passes.
BLOCK = 10_000
#: Positions sampled from an embedding, and how often copies at the allowed
#: distance agree in one of them (measured; closer copies agree more often).
SAMPLED, AGREEMENT = 3, 0.45
#: Random walks; each serves an equal share of the lookups.
WALKS = 4
#: Runs of words by which windows are ruled out.
_GRAMS = (1, 2, 3)

_END = np.uint64(0)
_LEAK = "item_id:long, distance:int, at:int, n_words:int"


def embed(words: np.ndarray, walk: int) -> np.ndarray:
    """Embed rows of n words, which zeros may fill up: 3 n words each.

    At each step the current word is written down; a random bit that depends
    on the step and the word tells whether to move on to the next word.  After
    an insertion or deletion two walks soon meet again and then agree.
    """
    n_rows, n = words.shape
    padded = np.column_stack([words, np.full(n_rows, _END)]).ravel()
    base = np.arange(n_rows) * (n + 1)
    at, last = base.copy(), base + n
    out = np.empty((3 * n, n_rows), np.uint64)
    for step in range(3 * n):
        if step % 64 == 0:  # the bits of the next 64 steps
            bits = mix(padded ^ numbers(100 + walk, 1 + step // 64)[-1])
        np.take(padded, at, out=out[step])
        at += ((bits[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, last, out=at)
    return out.T


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``, and where that part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def _among(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur in a sorted, non-empty array."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


class Benchmark:
    """Items (id, text) prepared for lookup."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float):
        words = hash_words(pa.array([t for _, t in items], pa.string()), lower=True)
        self.ids = [i for i, _ in items]
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
        self.allowed = [int(len(w) * (1 - similarity) + 1e-9) for w in self.words]
        # runs of three words by the length of their items, and each item's own runs of words
        self.of_length = np.unique(np.concatenate([np.full(1, _END), *(mix(gram_hashes(w, 3) + np.uint64(len(w))) for w in self.words)]))
        self.own = {k: np.unique(np.concatenate([np.full(1, _END), *(mix(gram_hashes(w, k) + np.uint64(i)) for i, w in enumerate(self.words))])) for k in _GRAMS}
        self.grams = {k: np.unique(np.concatenate([np.full(1, _END), *(gram_hashes(w, k) for w in self.words)])) for k in _GRAMS}
        self.lookups = ceil(log(1 - recall) / log(1 - AGREEMENT**SAMPLED))
        # items of similar length are looked up together
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {int(n).bit_length() for n in self.lengths if n}:
            of = np.array([i for i, n in enumerate(self.lengths) if int(n).bit_length() == size])
            width = self.lengths[of].max()
            keys = self._keys(np.stack([np.pad(self.words[i], (0, width - len(self.words[i]))) for i in of]), self.lengths[of])
            order = np.argsort(keys.ravel(), kind="stable")
            self.tables[size] = keys.ravel()[order], np.repeat(of, keys.shape[1])[order]

    def _keys(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The lookup keys of windows of the given lengths."""
        rows = np.arange(len(windows))
        keys = mix(numbers(99, self.lookups) ^ lengths[:, None].astype(np.uint64))
        for walk in range(WALKS):
            embedded = embed(windows, walk)
            for t in range(walk, self.lookups, WALKS):
                for number in (numbers(200 + t, SAMPLED) >> np.uint64(33)).tolist():
                    keys[:, t] = mix(keys[:, t] ^ embedded[rows, number % (3 * lengths)]) + np.uint64(number)
        return keys

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The items that each text contains, with the distance and place of the closest copy."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words = hash_words(texts, lower=True)
        n_words, hashes = len(words.hashes), words.hashes
        if not n_words or not self.tables:
            return found
        ends = np.repeat(words.first[1:], np.diff(words.first))
        grams = {k: gram_hashes(hashes, k) for k in _GRAMS}
        shared = {k: np.append(0, np.cumsum(_among(known, grams[k]))) for k, known in self.grams.items()}

        def share(start: np.ndarray, n: int, allowed: int, k: int) -> np.ndarray:
            """Whether windows have enough runs of k words in common with the benchmark: an edit breaks k at most."""
            to = np.maximum(np.minimum(start + n, ends[start]) - k + 1, start)
            last = len(shared[k]) - 1
            return shared[k][np.minimum(to, last)] - shared[k][np.minimum(start, last)] >= n - k + 1 - k * allowed

        allowed = dict(zip(self.lengths.tolist(), self.allowed, strict=True))
        allowed.pop(0, None)
        longest, fewest = max(allowed), min(n - 1 - 2 * d for n, d in allowed.items())
        likely = np.arange(n_words)
        likely = likely[share(likely, longest, (longest - 1 - fewest) // 2 + 1, 2)]
        windows: dict[int, list[np.ndarray]] = {size: [] for size in self.tables}
        triples = np.flatnonzero(_among(self.grams[3], grams[3]))
        for n, d in allowed.items():
            # a text may end before the window does, by as many words as may be missing
            start = likely[likely + n - d <= ends[likely]]
            for k in reversed(_GRAMS):
                start = start[share(start, n, d, k)]
            if n - 2 - 3 * d > 0:  # the same again, with items of this length only
                own = triples[_among(self.of_length, mix(grams[3][triples] + np.uint64(n)))]
                start = start[np.searchsorted(own, start + n - 2) - np.searchsorted(own, start) >= n - 2 - 3 * d]
            windows[n.bit_length()].append(np.stack([start, np.full(len(start), n)]))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for size, found_here in windows.items():
            start, n = np.hstack(found_here)
            for i in range(0, len(start), 20_000):
                for item, place in self._look_up(size, start[i : i + 20_000], n[i : i + 20_000], hashes, ends, grams):
                    self._confirm(item, place, words, best)
        for (text, item), (distance, at) in sorted(best.items()):
            found[text].append({"item_id": self.ids[item], "distance": distance, "at": at, "n_words": len(self.words[item])})
        return found

    def _look_up(self, size: int, start: np.ndarray, n: np.ndarray, hashes: np.ndarray, ends: np.ndarray, grams: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        """Items that windows may be copies of, with a word near the window's start."""
        at = start[:, None] + np.arange(n.max())
        inside = (at < ends[start][:, None]) & (at < (start + n)[:, None])
        own = self._keys(np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], _END), n)
        keys, owners = self.tables[size]
        low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        hit = np.nonzero(high > low)
        count = (high - low)[hit]
        item, start = owners[ragged_ranges(low[hit], count)], np.repeat(start[hit[0]], count)
        n, allowed = self.lengths[item], np.array(self.allowed)[item]
        # one place stands for its neighbours
        item, place, n, allowed = np.unique(np.stack([item, start // (allowed + 1) * (allowed + 1), n, allowed]), axis=1)
        out = []
        # the neighbourhood must have enough runs of words in common with this very item
        for k in (1, 3):
            of = np.flatnonzero((n - 2 - 3 * allowed > 1) == (k == 3))
            if len(of) and len(grams[k]):
                around = place[of][:, None] - allowed[of][:, None] + np.arange((n + 3 * allowed)[of].max() + 1)
                around = grams[k][np.clip(around, 0, len(grams[k]) - 1)] + item[of][:, None].astype(np.uint64)
                near = _among(self.own[k], mix(around)).sum(axis=1) >= (n - k + 1 - k * allowed)[of]
                out += zip(item[of][near].tolist(), place[of][near].tolist(), strict=True)
        return out

    def _confirm(self, item: int, place: int, words, best: dict) -> None:
        allowed, n = self.allowed[item], len(self.words[item])
        # places are rounded down by up to ``allowed`` words, over the text's start too
        text = int(np.searchsorted(words.first, min(place + allowed, len(words.hashes) - 1), "right") - 1)
        for t in {text, int(np.searchsorted(words.first, place, "right") - 1)}:
            a, b = max(place - allowed, words.first[t]), min(place + n + 2 * allowed + 1, words.first[t + 1])
            distance, end = edit_distance(self.words[item], words.hashes[a:b])
            if distance <= allowed:
                best[t, item] = min(best.get((t, item), (n + 1, 0)), (distance, int(max(a + end - n, words.first[t]) - words.first[t])))


def _blocks(items: DataFrame, block: int) -> Iterator[list[tuple[int, str]]]:
    rows = []
    for r in items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        rows.append((r[0], r[1]))
        if len(rows) == block:
            yield rows
            rows = []
    if rows:
        yield rows


def _search(rows: list[tuple[int, str]], similarity: float, recall: float):
    """A function of the text column: the items of one block that it contains."""
    built: list[Benchmark] = []

    @F.arrow_udf(f"array<struct<{_LEAK}>>")
    def leaks(text: pa.Array) -> pa.Array:
        if not built:
            built.append(Benchmark(rows, similarity, recall))
        out = [found for a, b in chunks(text) for found in built[0].find(text.slice(a, b - a))]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("at", pa.int32()), ("n_words", pa.int32())])))

    return leaks


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Benchmark ``items`` (item_id, text) found in ``docs`` (doc_id, text).

    A copy may differ in up to 1 - ``similarity`` of the item's words; A-Z
    count as a-z.  At least ``recall`` of such copies are found.  Returns, for
    each row and item found in it, doc_id, item_id, distance (word edits of
    the closest copy), at (the word where it begins) and n_words (of the
    item).  Empty and NULL texts hold nothing, and no text holds an empty item.
    """
    found = docs.sparkSession.createDataFrame([], f"doc_id:long, {_LEAK}")
    for rows in _blocks(items, block):
        search = _search(rows, similarity, recall)
        leaks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(search(F.coalesce("text", F.lit("")))).alias("leak"))
        found = found.unionByName(leaks.select("doc_id", "leak.*"))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` that hold none of the benchmark ``items``."""
    for rows in _blocks(items, block):
        docs = docs.where(F.size(_search(rows, similarity, recall)(F.coalesce(docs["text"], F.lit("")))) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, with the document and the place."""
    return find_leaks(*(read_table(spark, sf_dir, t) for t in ("documents", "benchmark")))
