"""Find hard negatives: vectors of other labels that score almost as well as an anchor's positives.

Scores are exact integer inner products.  Candidates are kept as bit planes,
where one byte holds one bit of eight components.  For each eight components
of an anchor, the sums of all 256 subsets are worked out once.  A candidate's
score is then one lookup for each byte, with the planes added up by shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestage.session import keep

#: Rows of a block of anchors, and of a block of candidates.
ANCHORS, CANDIDATES = 128, 8192
#: Scaled components are held within this distance of zero, so that scores fit 64 bits.
LARGEST = 1 << 22
#: Candidates scored at a time.
SLICE = 1024


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """id, label and integer components of the usable rows of ``vectors`` (vec_id, embedding, label).

    A component x becomes floor(scale * x).  Rows with a NULL id, label or
    vector, or with a component that is NULL or not finite, are left out.  Of
    rows that repeat a vec_id, the one with the largest label and vector counts.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(LARGEST)
    scaled = F.transform(parts, lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * scale))).cast("int"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    row = F.struct(F.col("label").cast("long").alias("label"), scaled.alias("parts"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.max(row).alias("row")).select("id", "row.*")


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists as rows, filled up with zeros to a multiple of eight columns."""
    lengths = np.diff(column.offsets.to_numpy())
    width = -(-max(1, int(lengths.max(initial=0))) // 8) * 8
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def bit_planes(parts: np.ndarray) -> np.ndarray:
    """Bytes (plane, eight components, row) of integers in two's complement."""
    n_planes = int(np.abs(parts).max(initial=0)).bit_length() + 1
    bits = (parts >> np.arange(n_planes)[:, None, None]) & 1
    return np.ascontiguousarray(np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1))


def subset_sums(parts: np.ndarray) -> np.ndarray:
    """Sums (eight components, subset, anchor) of all subsets of each eight components."""
    groups = parts.reshape(len(parts), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(parts)), np.int64)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, :, i].T[:, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``planes`` with each anchor of ``sums``."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for k in reversed(range(len(planes))):
        total <<= 1
        # the highest plane holds the signs
        add = np.subtract if k == len(planes) - 1 else np.add
        for subsets, rows in zip(sums, planes[k], strict=False):  # a shorter vector ends in zeros
            np.take(subsets, rows, axis=0, out=found, mode="clip")
            add(total, found, out=total)
    return total


class Search:
    """The n best candidates so far within the score limits of a block of anchors.

    ``low`` and ``high`` (slot, anchor) hold one or more pairs of limits for
    each anchor.  Higher scores come first, then smaller ids.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, n: int, same_label: bool):
        self.ids, self.labels, self.n, self.same_label = ids, labels, n, same_label
        self.floor, self.high = low.copy(), high
        self.at, self.score, self.other = np.zeros((3, 0), np.int64)  # at: position in low

    def take(self, total: np.ndarray, others: np.ndarray, labels: np.ndarray) -> None:
        fits = (labels[:, None] == self.labels) & (others[:, None] != self.ids) if self.same_label else labels[:, None] != self.labels
        new = []
        for slot, (low, high) in enumerate(zip(self.floor, self.high, strict=True)):
            row, col = np.nonzero(fits & (total >= low) & (total <= high))
            new.append((slot * len(self.ids) + col, total[row, col], others[row]))
        at, score, other = (np.concatenate(x) for x in zip((self.at, self.score, self.other), *new, strict=True))
        order = np.lexsort((other, -score, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        order = order[rank < self.n]
        self.at, self.score, self.other = at[rank < self.n], score[order], other[order]
        # from now on only what is no worse than the n-th best matters
        last = np.flatnonzero(rank[rank < self.n] == self.n - 1)
        self.floor.ravel()[self.at[last]] = self.score[last]

    def result(self) -> pa.RecordBatch:
        slot, anchor = np.divmod(self.at, len(self.ids))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[anchor], slot, self.other, self.score)], ["anchor", "slot", "other", "score"])


def _blocks(rows: DataFrame, size: int, anchors: bool) -> DataFrame:
    """``rows`` in blocks, their numbers as bytes: components of anchors as they are, of candidates as bit planes."""
    columns = ["anchor_ids", "anchor_labels", "parts", "low", "high"] if anchors else ["ids", "labels", "n_planes", "planes"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), size):
                part = batch.slice(begin, size)
                parts = _matrix(part["parts"])
                if anchors:
                    limits = [part[c].flatten().to_numpy().reshape(len(part), -1).T for c in ("low", "high")]
                    held = [parts, *limits]
                else:
                    planes = bit_planes(parts)
                    held = [np.array(len(planes)), planes]
                held = [part["id"].to_numpy(), part["label"].to_numpy(), *held]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in held], columns)

    return rows.mapInArrow(pack, ", ".join(f"{c} binary" for c in columns))


def best_within(anchors: DataFrame, candidates: DataFrame, n: int, same_label: bool) -> DataFrame:
    """The first ``n`` candidates within each of an anchor's score limits, of its own label or of others.

    ``anchors`` are :func:`integer_vectors` with arrays ``low`` and ``high``,
    as long for every row; ``candidates`` are blocks of bit planes.  Each
    block of anchors meets each block of candidates.  A task keeps its own
    ``n`` best, from which those of all tasks are chosen.  Returns anchor,
    slot (position of the limits), other, score and rank.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[bytes, Search] = {}
        for batch in batches:
            for row in range(len(batch)):
                get = {c: batch[c][row].as_py() for c in batch.schema.names}
                ids, labels, parts, low, high, others, other_labels, n_planes = (np.frombuffer(get[c], np.int64) for c in ("anchor_ids", "anchor_labels", "parts", "low", "high", "ids", "labels", "n_planes"))
                if get["anchor_ids"] not in searches:
                    searches[get["anchor_ids"]] = Search(ids, labels, low.reshape(-1, len(ids)), high.reshape(-1, len(ids)), n, same_label)
                parts = parts.reshape(len(ids), -1)
                planes = np.frombuffer(get["planes"], np.uint8).reshape(int(n_planes[0]), -1, len(others))
                sums = subset_sums(parts)
                if int(np.abs(parts).sum(axis=1).max()) << len(planes) < 1 << 31:
                    sums = sums.astype(np.int32)
                for at in range(0, len(others), SLICE):
                    part = slice(at, at + SLICE)
                    searches[get["anchor_ids"]].take(scores(sums, planes[:, :, part]), others[part], other_labels[part])
        for found in searches.values():
            yield found.result()

    blocks = _blocks(anchors.select("id", "label", "parts", "low", "high"), ANCHORS, anchors=True)
    found = blocks.crossJoin(candidates).mapInArrow(search, "anchor long, slot long, other long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor of ``vectors`` (vec_id, embedding, label) and each of its positives.

    Anchors are the usable rows whose vec_id is divisible by ``every``; their
    positives are the first ``positives`` other rows of the same label.  The
    negatives are the first ``negatives`` rows of other labels that score
    ``low`` to ``high`` percent of the positive's score.  All usable rows are
    candidates (see :func:`integer_vectors` for those left out); a vector that
    is shorter than others counts as filled up with zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    rows = keep(integer_vectors(vectors), "vectors")
    n_blocks = max(1, -(-rows.count() // CANDIDATES))
    candidates = keep(_blocks(rows.repartition(n_blocks, "id"), CANDIDATES, anchors=False), "bit-planes")
    anchors = rows.where(F.col("id") % every == 0)
    anything = [F.array(F.lit(x).cast("long")).alias(c) for c, x in (("low", -(1 << 62)), ("high", 1 << 62))]
    best = keep(best_within(anchors.select("*", *anything), candidates, positives, same_label=True), "positives")

    # limits in whole numbers; slots without a positive get some that nothing is within
    least, most = F.expr(f"(score * {low} + pmod(-score * {low}, 100)) div 100"), F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100")
    limits = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), most.alias("high")))).alias("limits"))
    filled = [F.concat(F.col(f"limits.{c}"), F.array_repeat(F.lit(x).cast("long"), positives - F.size("limits"))).alias(c) for c, x in (("low", 1), ("high", 0))]
    asked = anchors.join(limits.select(F.col("anchor").alias("id"), *filled), "id")
    found = best_within(asked, candidates, negatives, same_label=False)
    pairs = best.select("anchor", (F.col("rank") - 1).cast("long").alias("slot"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
