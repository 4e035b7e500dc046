"""Operators on built rows: a hot group, ties, NULL keys and NULL values."""

import random
import statistics

from carestage.operators.latest import latest_per_key


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # one hot group holding most rows, with many repeated values
    rows += [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    rows += [("hot", None)] * 5
    for g in range(30):
        n = rnd.randint(1, 9)
        rows += [(f"g{g}", rnd.uniform(-5, 5)) for _ in range(n)]
    rows += [(None, 1.0), (None, 3.0), ("flat", 2.0), ("flat", 2.0), ("flat", 2.0), ("empty", None)]
    return rows


def test_latest_per_key_null_keys_and_ties(spark):
    rows = [
        ("k", "2024-01-01", "a", 1),
        ("k", "2024-01-02", "a", 2),
        ("k", "2024-01-02", "b", 3),
        (None, "2024-01-01", "c", 4),
        (None, "2024-01-01", "d", 5),
    ]
    df = spark.createDataFrame(rows, "k string, t string, id string, x long")
    got = {r.k: (r.id, r.x, r.n) for r in latest_per_key(df, ["k"], ["t", "id"], count_as="n").collect()}
    assert got == {"k": ("b", 3, 3), None: ("d", 5, 2)}
    early = {r.k: r.id for r in latest_per_key(df, ["k"], ["t", "id"], earliest=True).collect()}
    assert early == {"k": "a", None: "c"}
