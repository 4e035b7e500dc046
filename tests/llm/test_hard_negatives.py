import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestage.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected_rows(rows, every=50, positives=5, negatives=3):
    """Scores every anchor with every row in plain integers."""
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = max(usable.get(i, (-1,)), (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for a, (label, vector) in usable.items():
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, (other, v) in usable.items() if i != a)
            for p, i, _ in [s for s in scored if s[2] == label][:positives]:
                fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
                out += [(a, i, rank, n[1], -p, -n[0]) for rank, n in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("largest", [3, 300, 1 << 22])
def test_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 24)) for n in (7, 50))
    a[0], b[0], b[1] = largest, -largest, largest
    assert (hn.scores(hn.subset_sums(a), hn.bit_planes(b)) == b @ a.T).all()
    # eight more components of the candidates have no counterpart
    assert (hn.scores(hn.subset_sums(a[:, :16]), hn.bit_planes(b)) == b[:, :16] @ a[:, :16].T).all()


def test_all_rows_are_searched(spark, monkeypatch):
    monkeypatch.setattr(hn, "SLICE", 7)
    monkeypatch.setattr(hn, "ANCHORS", 3)
    monkeypatch.setattr(hn, "CANDIDATES", 40)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)], rng.randrange(3)) for i in range(500)]
    rows += [(1000 + i, rows[50][1], i % 3) for i in range(20)]  # ties
    rows += [(2000, [0.0] * 12, 1), (2050, [0.5, 0.5], 2), (2100, [], 1), (2150, [1.5] * 20, 7), (100, rows[3][1], 9), rows[150]]
    rows += [(2200, None, 1), (2250, [0.1], None), (2300, [None, 0.1], 1), (2350, [math.inf], 1), (2400, [math.nan, 1.0], 1), (None, [0.1], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("parts", F.lit(0)).repartition(3)
    assert result(hn.hard_negatives(df)) == expected_rows(rows)


def test_no_usable_row(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame([(50, None, 1)], SCHEMA)).collect() == []


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = expected_rows([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()])
    assert want and result(hn.hard_negatives(vectors)) == want
