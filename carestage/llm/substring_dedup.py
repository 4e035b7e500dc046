"""Remove passages that already occur earlier in a corpus.

Repeated windows are found level by level: short windows first, and only where
those repeat are windows of twice the length looked at, up to the wanted
length.  Below that length one short window stands for each long one: the one
with the smallest hash inside it, which is the same wherever the long window
occurs.  So a long window can only repeat where its short one does, and far
fewer rows than words are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestage.llm.words import Words, chunks, gram_hashes, hash_words, mix, ragged_ranges
from carestage.sources.tables import read_table

#: Words in the passages that are removed, and in the first level's windows.
WINDOW, SHORTEST = 20, 10
#: Rows a task gathers before it settles repeats among them and passes on the rest.
GATHERED = 2_000_000

_KEYS = ["doc_id", "tag"]
#: A position holds, above this bit, how many windows after it are meant as well.
_RUN = 32
_LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROWS = "doc_id long, tag int, at long, hash long, more int, known boolean, alone boolean"


def sliding(op: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """op (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x = op(x[:-step], x[step:])
        size += step
    return x


def _grams(words: Words, k: int) -> np.ndarray:
    """Hash of the k words from each word on; the largest number where the text ends before."""
    out = np.full(len(words.hashes), _LARGEST)
    grams = gram_hashes(words.hashes, k)
    out[: len(grams)] = grams
    ends = np.repeat(words.first[1:], np.diff(words.first))
    out[np.arange(len(out)) + k > ends] = _LARGEST
    return out


def _marked(words: Words, positions: pa.Array, width: int = 1) -> np.ndarray:
    """Which words lie in windows of ``width`` words at a list of positions in each text."""
    counts = pa.compute.fill_null(pa.compute.list_value_length(positions), 0).to_numpy(zero_copy_only=False)
    at = pa.compute.list_flatten(positions).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.repeat(words.first[:-1], counts) + (at & (1 << _RUN) - 1)
    n = len(words.hashes) + 1
    return np.cumsum(np.bincount(start, minlength=n) - np.bincount(start + (at >> _RUN) + width, minlength=n))[: n - 1] > 0


def _open_windows(words: Words, window: int, length: int, repeated: np.ndarray | None) -> np.ndarray:
    """Starts of windows that may repeat: all of them, or those whose short window of ``length`` does."""
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    whole = np.arange(n) + window <= ends[:n]
    if repeated is None:
        return whole
    grams = _grams(words, length)
    width = window - length + 1
    return whole & (sliding(np.minimum, np.where(repeated, grams, _LARGEST), width)[:n] == sliding(np.minimum, grams, width)[:n])


def _short_windows(words: Words, window: int, length: int, open_: np.ndarray) -> np.ndarray:
    """Starts of the short windows that stand for the open windows."""
    if not len(open_):
        return np.zeros(0, np.int64)
    grams, width = _grams(words, length), window - length + 1
    smallest = np.where(open_, sliding(np.minimum, grams, width)[: len(open_)], np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    over = sliding(np.maximum, np.concatenate([edge, smallest, edge]), width)
    return np.flatnonzero(over == grams[: len(over)])


class _Gathered:
    """Rows of one task.  Repeats among them are settled here, so each flush
    sends one row for each different window, however often it occurs."""

    def __init__(self, later_only: bool):
        self.later_only, self.rows, self.n = later_only, [], 0

    def add(self, *columns: np.ndarray) -> None:
        self.rows.append(columns)
        self.n += len(columns[0])

    def flush(self) -> pa.RecordBatch:
        doc_id, has_id, tag, at, hashes, more = (np.concatenate(c) for c in zip(*self.rows, strict=True))
        self.rows, self.n = [], 0
        order = np.argsort(hashes, kind="stable")
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (more[order[1:]] == more[order[:-1]])
        later, repeated = np.zeros((2, len(order)), bool)
        later[order[1:]] = same
        if not self.later_only:
            repeated[order[:-1]] = same
        if self.later_only:  # neighbours that are settled travel as one row
            run = np.zeros(len(order) + 1, bool)
            run[1:-1] = later[1:] & later[:-1] & (at[1:] == at[:-1] + 1) & (doc_id[1:] == doc_id[:-1]) & (tag[1:] == tag[:-1])
            first = np.flatnonzero(~run[:-1])
            at = at[first] | (np.diff(np.append(first, len(order))) - 1 << _RUN)
            doc_id, has_id, tag, hashes, more, later, repeated = (c[first] for c in (doc_id, has_id, tag, hashes, more, later, repeated))
        # what is settled needs no company: spread it over the partitions
        hashes = np.where(later, mix(hashes + at.astype(np.uint64) + doc_id.view(np.uint64)), hashes)
        columns = [pa.array(doc_id, mask=~has_id), *map(pa.array, (tag, at, hashes.view(np.int64), more, later | repeated, later))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "tag", "at", "hash", "more", "known", "alone"])


def _level(docs: DataFrame, window: int, before: int | None, length: int) -> DataFrame:
    """Positions (doc_id, tag, ats) of windows of ``length`` words that repeat.

    Only places whose window of ``before`` words repeats (column ``ats``) are
    looked at.  At the full length, the earliest occurrence is left out.
    """
    last = length == window

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, previous = _Gathered(later_only=last), None
        for batch in batches:
            for a, b in chunks(batch["text"]):
                part = batch.slice(a, b - a)
                words = hash_words(part["text"])
                open_ = _open_windows(words, window, before, None if before is None else _marked(words, part["ats"]))
                at = np.flatnonzero(open_) if last else _short_windows(words, window, length, open_)
                text = np.searchsorted(words.first, at, "right") - 1
                ids, has_id, tag = part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_valid().to_numpy(zero_copy_only=False), part["tag"].to_numpy()
                if last:  # a row that repeats the one before it is the same document
                    key = np.column_stack([ids, has_id, tag])
                    new = np.append(previous is None or (key[0] != previous).any(), (key[1:] != key[:-1]).any(axis=1))
                    previous, at, text = key[-1], at[new[text]], text[new[text]]
                if not len(at):
                    continue
                hashes = gram_hashes(words.hashes, length)[at]
                more = gram_hashes(mix(words.hashes), length)[at].astype(np.uint32).view(np.int32) if last else np.zeros(len(at), np.int32)
                gathered.add(ids[text], has_id[text], tag[text], at - words.first[text], hashes, more)
                if gathered.n > GATHERED:
                    yield gathered.flush()
        if gathered.n:
            yield gathered.flush()

    same = Window.partitionBy("hash", "more", "alone").orderBy(*_KEYS, "at")
    repeated = F.col("known") | F.lag("at").over(same).isNotNull()
    if not last:
        repeated |= F.lead("at").over(same).isNotNull()
    found = docs.mapInArrow(windows, _ROWS).select(*_KEYS, "at", repeated.alias("repeated")).where("repeated")
    return found.groupBy(*_KEYS).agg(F.collect_list("at").alias("ats"))


def _copies(docs: DataFrame) -> DataFrame:
    """(doc_id, tag) of the documents whose whole text occurs earlier."""
    ids = docs.select(*_KEYS, F.unhex(F.md5("text")).alias("digest"))
    first = ids.groupBy("digest").agg(F.min(F.struct(*_KEYS)).alias("first"))
    return ids.join(first, "digest").where(~F.struct(*_KEYS).eqNullSafe(F.col("first"))).select(*_KEYS).distinct()


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.tag") == F.col(f"{b}.tag"))


def _with_positions(docs: DataFrame, level: DataFrame, how: str) -> DataFrame:
    """``docs`` in their order, each with its positions."""
    joined = docs.alias("ours").join(level.alias("found"), _same("ours", "found"), how)
    return joined.select("ours.*", *(f"found.{c}" for c in level.columns if c not in _KEYS)).sortWithinPartitions(*_KEYS)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """Remove each word that lies in a window whose words also occur earlier.

    A window is ``window`` consecutive words of one text.  Earlier means in a
    document with a smaller doc_id (NULL comes first) or earlier in the same
    document; documents that share a doc_id are ordered by a hash of their
    texts, and rows that repeat a document are that same document.  Windows
    are judged on the texts as given, not on what is left of them.  Texts
    shorter than a window, empty ones and NULL lose nothing.

    ``window`` is 2 or more; ``shortest``, at most half of it, is the length of
    the first level's windows.  Returns doc_id,
    n_words, n_removed and text (the words that stay, joined by one space).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("tag"), text.alias("text"))
    length = min(shortest, window // 2)
    level, before = _level(docs, window, None, length), length
    # a copy of a whole text is settled: its windows all occur earlier, and none of them is a first one
    copies = _copies(docs)
    level = level.alias("found").join(copies.alias("copies"), _same("found", "copies"), "left_anti")
    while before < window:
        length = min(2 * before, window)
        level, before = _level(_with_positions(docs, level, "inner"), window, before, length), length

    level = level.withColumn("copy", F.lit(False)).unionByName(copies.select(*_KEYS, F.array().cast("array<long>").alias("ats"), F.lit(True).alias("copy")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                part = batch.slice(a, b - a)
                words = hash_words(part["text"])
                n_words = np.diff(words.first)
                gone = part["copy"].fill_null(False).to_numpy(zero_copy_only=False) & (n_words >= window)
                stays = ~_marked(words, part["ats"], window) & ~np.repeat(gone, n_words)
                kept = np.append(0, np.cumsum(stays))[words.first]
                length = (words.end - words.start)[stays] + 1
                data = np.append(words.data, np.uint8(32))[ragged_ranges(words.start[stays], length)]
                data[np.cumsum(length) - 1] = 32
                ends = np.append(0, np.cumsum(length))[kept]
                texts = pa.array([data[i : max(i, j - 1)].tobytes() for i, j in zip(ends, ends[1:], strict=False)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_words - np.diff(kept), pa.int64()), texts], ["doc_id", "n_words", "n_removed", "text"])

    return _with_positions(docs, level, "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: its words, those in passages seen earlier, and the digest of the rest."""
    left = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
