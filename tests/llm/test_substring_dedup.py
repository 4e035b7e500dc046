import hashlib
import random
import re

import pytest

from carestage.llm import substring_dedup
from carestage.llm.substring_dedup import documents_without_repeats, remove_repeated_passages


def expected_rows(rows, window=20):
    """Looks every window up among all earlier ones."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for p in range(len(words) - window + 1):
            w = tuple(words[p : p + window])
            if w in seen:
                gone.update(range(p, p + window))
            seen.add(w)
        out[i, text] = (i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    return sorted((out[r] for r in rows), key=repr)


def corpus(seed):
    """Documents that share passages of 15 to 60 words, at odd places."""
    rng = random.Random(seed)
    some = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    passages = [some(rng.randrange(15, 60)) for _ in range(12)]
    texts = []
    for _ in range(120):
        words = some(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            words += p[rng.randrange(5) :] + some(rng.randrange(6))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("window", "shortest"), [(20, 10), (20, 5), (7, 7), (50, 10)])
def test_removes_what_a_full_comparison_removes(spark, documents, window, shortest):
    rows = [((i * 37) % 1000, t) for i, t in enumerate(corpus(window))]
    got = remove_repeated_passages(documents(rows).repartition(5), window, shortest)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_rows(rows, window)


def test_odd_rows(spark, documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GATHERED", 50)
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, passage), (1, passage), (2, f"x {passage}\ty"), (3, None), (4, ""), (5, " \n"), (None, "no id"), (6, "same " * 50), (7, "é " * 30_000), (8, passage.replace(" ", "\n")), (9, passage[:60])]
    got = remove_repeated_passages(documents(rows))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected_rows(rows)


def test_empty_table(spark, documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected_rows(rows)]
    assert sorted((tuple(r) for r in documents_without_repeats(spark, sf001).collect()), key=repr) == sorted(want, key=repr)
