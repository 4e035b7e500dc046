"""Group documents whose word shingles are nearly the same.

Each document gets a fast similarity sketch, the sketch's bands put similar
documents into common buckets, and pairs from a bucket are confirmed on the
documents' full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.words import chunks, gram_hashes, hash_words, mix, numbers
from carestage.operators.graph import connected
from carestage.session import keep
from carestage.sources.tables import read_table

#: Bins of a sketch.
SKETCH_SIZE = 144
#: Pairs at the wanted similarity that may share no bucket, at most.
MISSED = 1e-4
#: Times that a bucket's members are compared with two chosen ones, before those of buckets with several groups are searched.
ROUNDS = 2


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed k-word shingles of each text, sorted, and where each text's begin.

    A-Z count as a-z.  A text with fewer than k words has its whole word
    sequence as the only shingle; a text without words has none.
    """
    words = hash_words(texts, lower=True)
    n_words = np.diff(words.first)
    grams = gram_hashes(words.hashes, k)
    n_grams = np.where(n_words >= k, n_words - k + 1, np.minimum(n_words, 1))
    first = np.append(0, np.cumsum(n_grams))
    found = np.empty(first[-1], np.uint64)
    new = np.ones(first[-1], bool)
    for i in np.flatnonzero(n_grams):
        own, at = found[first[i] : first[i + 1]], words.first[i]
        own[:] = grams[at : at + n_grams[i]] if n_words[i] >= k else gram_hashes(words.hashes[at : at + n_words[i]], int(n_words[i]))
        own.sort()
        new[first[i] + 1 : first[i + 1]] = own[1:] != own[:-1]
    return found[new], np.append(0, np.cumsum(new))[first]


def sketches(shingles: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of each set: ``size`` numbers, all of them filled.

    In round i each element is thrown into one of the bins and offers
    (i, hash) there; a bin keeps its smallest offer.  Sets whose bins are all
    full are done, most large ones after the first round.  From round ``size``
    on, round i fills bin i - size from every element, so no bin stays empty.
    Two sets agree in a bin with a probability equal to their similarity.
    """
    n_sets = len(first) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full(n_sets * size, empty)
    owner = np.repeat(np.arange(n_sets, dtype=np.int64), np.diff(first))
    for i, seed in enumerate(numbers(7, 2 * size)):
        if not len(shingles):
            break
        offer = mix(shingles ^ seed)
        bin_ = ((offer >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if i < size else i - size
        np.minimum.at(bins, owner * size + bin_, (offer & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32))
        full = (bins.reshape(n_sets, size) != empty).all(axis=1)
        left = ~full[owner]
        shingles, owner = shingles[left], owner[left]
    return bins.reshape(n_sets, size)


def rows_per_band(similarity: float, size: int = SKETCH_SIZE, missed: float = MISSED) -> int:
    """The longest bands that miss at most ``missed`` of the pairs at ``similarity``."""
    return max(r for r in range(1, size + 1) if r == 1 or (1 - similarity**r) ** (size // r) <= missed)


def _band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    n_bands = sketch.shape[1] // rows
    keys = np.tile(numbers(8, n_bands), (len(sketch), 1))
    for j in range(rows):
        keys = mix(keys ^ sketch[:, j : n_bands * rows : rows])
    return keys


def _set_digests(shingles: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128 bits that equal sets share; None for empty sets."""
    sums = []
    with np.errstate(over="ignore"):
        for seed in numbers(9, 2):
            total = np.append(np.uint64(0), np.cumsum(mix(shingles ^ seed)))
            sums.append(total[first[1:]] - total[first[:-1]])
    raw = np.column_stack(sums).tobytes()
    return [raw[16 * i : 16 * i + 16] if n else None for i, n in enumerate(np.diff(first))]


def sketch_documents(docs: DataFrame, k: int, similarity: float) -> DataFrame:
    """Per row of ``docs``: doc_id, tag (hash of its text), n_shingles, node (digest of its set) and its band keys."""
    rows = rows_per_band(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                shingles, first = shingle_sets(batch["text"].slice(a, b - a), k)
                keys = _band_keys(sketches(shingles, first, SKETCH_SIZE), rows).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), batch["tag"].slice(a, b - a), pa.array(np.diff(first), pa.int64()), pa.array(_set_digests(shingles, first), pa.binary()), lists],
                    ["doc_id", "tag", "n_shingles", "node", "bands"],
                )

    return _plain(docs).mapInArrow(sketch, "doc_id long, tag long, n_shingles long, node binary, bands array<long>")


def _plain(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("tag"), text.alias("text"))


def _texts_of(docs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """One text for each of ``nodes`` (node, id)."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                part = batch.slice(a, b - a)
                own = pa.array(_set_digests(*shingle_sets(part["text"], k)), pa.binary())
                # another text may share the doc_id
                yield part.select(["node", "text"]).filter(pa.compute.equal(own, part["node"]))

    found = _plain(docs).join(nodes, F.col("doc_id").eqNullSafe(F.col("id")))
    return found.select("node", "text").mapInArrow(digests, "node binary, text string").dropDuplicates(["node"])


def confirm(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` % of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in chunks(batch["text_a"]):
                part = batch.slice(at, to - at)
                (one, i), (two, j) = (shingle_sets(part[c], k) for c in ("text_a", "text_b"))
                linked = []
                for n in range(to - at):
                    x, y = one[i[n] : i[n + 1]], two[j[n] : j[n + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one, two = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def _prefixes(nodes: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The rarest shingles of each of ``nodes`` (node, root): node, root, n, at (rank in the set), shingle.

    Two sets with ``percent`` % of their union in common share one of these.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                shingles, first = shingle_sets(batch["text"].slice(a, b - a), k)
                owner = pa.array(np.repeat(np.arange(a, b), np.diff(first)))
                yield pa.RecordBatch.from_arrays([batch["node"].take(owner), pa.array(shingles.view(np.int64))], ["node", "shingle"])

    found = texts.join(nodes.select("node"), "node").select("node", "text").mapInArrow(explode, "node binary, shingle long")
    found = keep(found, "shingles")
    counted = found.join(found.groupBy("shingle").agg(F.count("*").alias("n_sets")), "shingle")
    ranked = counted.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n_sets", "shingle"))).alias("ranked")).withColumn("n", F.size("ranked"))
    rarest = F.slice("ranked", F.lit(1), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    entries = ranked.select("node", "n", F.posexplode(rarest).alias("at", "entry")).where("entry.n_sets > 1")
    return entries.join(nodes, "node").select("node", "root", "n", "at", "entry.shingle")


def _sharing(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets from different groups that may be similar enough, by their rarest shingles.

    Sets are ranked alike, so nothing before the first common shingle is
    shared, and what follows must suffice.  The smaller set's first common
    shingle is thus among its very rarest; a template's shingles rank behind
    them.  The largest group of a shingle is not paired with itself.
    """
    groups = entries.groupBy("shingle", "root").agg(F.count("*").alias("n_sets"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n_sets", "root")).alias("largest"), F.count("*").alias("n_groups")).where("n_groups > 1")
    entries = keep(entries.join(largest, "shingle").select(*entries.columns, (F.col("root") == F.col("largest.root")).alias("main")), "rarest")
    small = entries.where(f"at * {100 + percent} <= n * {100 - percent}")
    enough = f"x.root <> y.root AND x.n <= y.n AND least(x.n - x.at, y.n - y.at) * {100 + percent} >= (x.n + y.n) * {percent}"
    found = [x.alias("x").join(y.alias("y"), F.expr(f"x.shingle = y.shingle AND {enough}")) for x, y in ((small.where("NOT main"), entries), (small.where("main"), entries.where("NOT main")))]
    one, two = (f.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")) for f in found)
    return one.unionByName(two).distinct()


def _link(docs: DataFrame, nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """(node, root) for the different sets that links join.

    No bucket is searched pair by pair.  First each bucket's members are
    compared with its most central one (the one with most company in all its
    buckets, such as the original of many copies) and with a random one.
    Buckets that still hold more than one group then get other random members
    to compare with.  That joins most groups.  The members of buckets that
    hold several groups even then, such as documents made from one template,
    are searched for all remaining pairs by their rarest shingles.
    """
    members = nodes.select("node", "id", "n_shingles", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("company")).where("company > 1")
    members = keep(members.join(shared, "key"), "buckets")
    company = members.groupBy("node", "id").agg(F.sum("company").alias("company"))
    texts = keep(_texts_of(docs, company.select("node", "id"), k), "texts")
    members = keep(members.drop("company").join(company.drop("id"), "node"), "members")
    links = pairs = None
    roots = members.sparkSession.createDataFrame([], "node binary, root binary")
    for turn in range(ROUNDS):
        grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).withColumn("random", F.xxhash64("node", "key", F.lit(turn)))
        member = ("node", "n_shingles", "root")
        central = F.struct("random" if turn else "company", *member)
        chosen = grouped.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.max(central).alias("one"), F.min(F.struct("random", *member)).alias("two")).where("lo <> hi")
        chosen = keep(chosen, "chosen")
        met = grouped.join(chosen, "key")
        new = None
        for other in ("one", "two"):
            sizes = F.col("n_shingles"), F.col(f"{other}.n_shingles")
            found = met.where(f"root <> {other}.root").where(F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            found = found.select(F.least("node", f"{other}.node").alias("a"), F.greatest("node", f"{other}.node").alias("b"))
            new = found if new is None else new.unionByName(found)
        new = new.distinct()
        new = keep(new if pairs is None else new.join(pairs, ["a", "b"], "left_anti"), "pairs")
        found = keep(confirm(new, texts, k, percent), "links")
        if found.isEmpty():
            break
        pairs = new if pairs is None else pairs.unionByName(new)
        links = found if links is None else links.unionByName(found)
        roots = connected(links)
        members = members.join(chosen.select("key"), "key", "left_semi")
    grouped = members.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    left = keep(grouped.join(mixed, "key", "left_semi").select("node", "root").distinct(), "unsettled")
    if left.isEmpty():
        return roots
    new = _sharing(_prefixes(left, texts, k, percent), percent)
    new = keep(new if pairs is None else new.join(pairs, ["a", "b"], "left_anti"), "pairs")
    found = keep(confirm(new, texts, k, percent), "links")
    if found.isEmpty():
        return roots
    return connected(found if links is None else links.unionByName(found))


def _groups(docs: DataFrame, k: int, percent: int) -> DataFrame:
    rows = keep(sketch_documents(docs, k, percent / 100), "sketches")
    # equal sets are one node from here on
    nodes = keep(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "nodes")
    roots = _link(docs, nodes, k, percent)
    grouped = nodes.select("node", "id").join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("id").alias("component"))
    components = grouped.join(least, "root").select("node", "component")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return rows.join(components, "node", "left").select("doc_id", "tag", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal sets of k-word shingles.

    Documents are linked when their sets share at least ``percent`` % of their
    union; groups follow links.  Returns for every row doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (whether that is
    the row's own).  Texts without words, NULL included, are linked with
    nothing.  Rows that repeat a doc_id get a row each.
    """
    return _groups(docs, k, percent).drop("tag")


def one_of_each(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps; of rows that repeat one, a single one."""
    kept = _groups(docs, k, percent).where("kept").select(F.col("doc_id").alias("kept_id"), "tag").distinct().alias("kept")
    ours = F.struct(*(docs[c].alias(f"column_{i}") for i, c in enumerate(docs.columns)))
    rows = docs.select(ours.alias("row"), docs["doc_id"].cast("long").alias("id"), F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("own_tag"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("own_tag") == F.col("kept.tag")), "left_semi").dropDuplicates(["id", "own_tag"])
    return found.select(*(F.col(f"row.column_{i}").alias(c) for i, c in enumerate(docs.columns)))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of each document: 3-word shingles, 85 % in common."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), k=3, percent=85)
