import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carestage.llm import fingerprints
from carestage.llm.fingerprints import Trie, close_fingerprints, close_pairs, documents_by_fingerprint, fingerprint, similar_documents


def expected_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_rows(rows, bits=2):
    """Compares every pair of fingerprints."""
    prints = [expected_fingerprint(t) for _, t in rows]
    numbers = np.array(sorted(set(prints)), np.uint64)
    group = {int(n): int(n) for n in numbers}
    for n in numbers:
        for other in numbers[np.bitwise_count(numbers ^ n) <= bits]:
            old, new = group[int(other)], group[int(n)]
            if old != new:
                group = {k: new if g == old else g for k, g in group.items()}
    least = {}
    for (i, _), p in zip(rows, prints, strict=True):
        least[group[p]] = min((x for x in (i, least.get(group[p])) if x is not None), default=None)
    return sorted(((i, f"{p:016x}", least[group[p]]) for (i, _), p in zip(rows, prints, strict=True)), key=repr)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fingerprint_is_that_of_the_whole_text(monkeypatch):
    rng = random.Random(2)
    texts = ["", " \t", "One", "one two", "A b C", "ä b c d", "x " * 5000, "long" * 300 + " tail end", " ".join(f"W{rng.randrange(900)}" for _ in range(3000))]
    for piece in (1, 7, 1 << 20):
        monkeypatch.setattr(fingerprints, "PIECE", piece)
        assert [fingerprint(t.encode()) for t in texts] == [expected_fingerprint(t) for t in texts]


def close_numbers(rng, n):
    """Numbers in clusters, some of them with a long common beginning."""
    found = set()
    while len(found) < n:
        x = rng.getrandbits(64) if rng.random() < 0.5 else rng.getrandbits(20)
        for _ in range(rng.randrange(1, 12)):
            found.add(x)
            x ^= 1 << rng.randrange(64)
    return np.array(sorted(found), np.uint64)


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_trie_join_finds_all_close_pairs(monkeypatch, bits):
    monkeypatch.setattr(fingerprints, "FRONTIER", 50)
    numbers = close_numbers(random.Random(bits), 700)
    a, b = numbers[::2], numbers[1::2]

    def pairs(x, y):
        i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y) <= bits)
        return sorted(zip(x[i].tolist(), y[j].tolist(), strict=True))

    def found(one, two):
        return [p for x, y in close_pairs(one, two, bits) for p in zip(x.tolist(), y.tolist(), strict=True)]

    assert sorted(found(Trie(a), Trie(b))) == pairs(a, b)
    trie = Trie(a)
    assert sorted((min(p), max(p)) for p in found(trie, trie)) == [p for p in pairs(a, a) if p[0] < p[1]]


@pytest.mark.parametrize(("block", "step"), [(1, 16), (40, 4), (10_000, 2)])
def test_trie_cut_into_blocks(spark, monkeypatch, block, step):
    monkeypatch.setattr(fingerprints, "STEP", step)
    numbers = close_numbers(random.Random(9), 300)
    i, j = np.nonzero(np.bitwise_count(numbers[:, None] ^ numbers) <= 2)
    signed = numbers.view(np.int64)
    df = spark.createDataFrame([(int(x),) for x in signed], "fingerprint long")
    got = [tuple(sorted(r)) for r in close_fingerprints(df, 2, block).collect()]
    assert sorted(got) == sorted({tuple(sorted((int(signed[x]), int(signed[y])))) for x, y in zip(i, j, strict=True) if x != y})


def test_groups_equal_those_of_all_pairs(spark, documents):
    rng = random.Random(5)
    texts = ["", None, " ", "one", "ONE", "a b c", "A  b\nc"]
    for _ in range(6):
        words = [f"w{rng.randrange(4000)}" for _ in range(600)]
        for _ in range(30):
            words[rng.randrange(600)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(6, texts[0]), (6, "a b c"), (None, "one"), (None, "lone words here")]
    want = expected_rows(rows)
    assert len({r[2] for r in want}) < len(rows) - 60
    docs = documents(rows).withColumn("fingerprint", F.lit("x")).withColumn("least", F.lit(1))
    assert result(similar_documents(docs, block=20)) == want


def test_empty_table(spark, documents):
    assert similar_documents(documents([])).collect() == []


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(documents_by_fingerprint(spark, sf001)) == expected_rows(rows)
