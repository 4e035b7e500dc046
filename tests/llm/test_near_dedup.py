import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carestage.llm.near_dedup import near_copies, near_duplicates, one_of_each, rows_per_band, shingle_sets, sketches


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_rows(rows, k, percent):
    """Compares every pair."""
    sets = [shingles(t, k) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        least = min((r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None), default=None)
        out.append((doc_id, len(sets[i]), least, doc_id == least))
    return sorted(out, key=repr)


def varied(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, documents, k, percent):
    rng = random.Random(5)
    texts = []
    for _ in range(4):  # chains and clusters of copies, each with other changes
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        texts += [varied(rng, base, rng.randrange(9)) for _ in range(25)]
        for _ in range(8):
            base = varied(rng, base, 3).split()
            texts.append(" ".join(base))
    texts += ["", None, " \t", "one", "ONE", "one two", "a b c", "A  b\nc", "ä b c", "x " * 20_000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(0, texts[0]), (7, "a b c"), (7, "one two"), (None, "one")]
    got = near_duplicates(documents(rows), k, percent)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_rows(rows, k, percent)


def test_pairs_inside_a_template_family(spark, documents):
    """Documents of one template are too different to be linked, but for a few pairs among them."""
    rng = random.Random(3)
    template = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(400):
        words = list(template)
        for at in rng.sample(range(0, 300, 10), 8):
            words[at] = f"own{i}at{at}"
        texts.append(" ".join(words))
        if i % 10 == 0:
            for at in range(25, 300, 40):
                words[at] = f"other{i}at{at}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    want = expected_rows(rows, 3, 85)
    assert sum(not r[3] for r in want) == 40
    assert sorted((tuple(r) for r in near_duplicates(documents(rows), 3, 85).collect()), key=repr) == want


def test_one_row_of_each_group_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(4, text), (2, f"{text} more"), (2, f"{text} more"), (9, "other"), (2, "unlike"), (None, None), (None, None), (5, "")]
    docs = documents(rows).withColumn("tag", F.lit("x"))
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted([(2, f"{text} more"), (9, "other"), (2, "unlike"), (None, None), (5, "")], key=repr)


def test_empty_table(spark, documents):
    assert near_duplicates(documents([])).collect() == []


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for n, shared in ((30, 20), (4000, 3000)):
        common = rng.integers(0, 2**63, shared, np.uint64)
        agreed = []
        for _ in range(40):
            a, b = (np.concatenate([common, rng.integers(0, 2**63, n - shared, np.uint64)]) for _ in range(2))
            s = sketches(np.concatenate([a, b]), np.array([0, n, 2 * n]), 144)
            assert (s != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
            agreed.append((s[0] == s[1]).mean())
        assert abs(np.mean(agreed) - shared / (2 * n - shared)) < 0.04


def test_shingle_sets_of_short_texts():
    _, first = shingle_sets(pa.array(["", "a", "a b", "a b c", "a b c d", "a a a a"]), 3)
    assert np.diff(first).tolist() == [0, 1, 1, 1, 2, 1]


def test_bands_miss_few_pairs():
    assert rows_per_band(0.85) == 6 and rows_per_band(0.8) == 5


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in near_copies(spark, sf001).collect()), key=repr) == expected_rows(rows, 3, 85)
