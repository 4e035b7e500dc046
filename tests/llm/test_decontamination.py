import random

import numpy as np

from carestage.llm.decontamination import benchmark_leaks, edit_distance, find_leaks, without_leaks

ITEMS = "item_id long, text string"


def edited(rng, words, edits):
    """Copy with that many words replaced, left out or put in."""
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind != 2)] = [] if kind == 1 else [f"new{rng.randrange(999)}"]
    return words


def plain_distance(item, text):
    """Word edits from the item to the closest part of a text."""
    row = [0] * (len(text) + 1)
    for i, w in enumerate(item, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (w != t)))
        row = new
    return min(row)


def test_edit_distance_equals_the_plain_one():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(lo, 12))] for lo in (1, 0))
        assert edit_distance(np.array(item, np.uint64), np.array(text, np.uint64))[0] == plain_distance(item, text)


def test_finds_copies_at_the_allowed_distance_and_nothing_else(spark, documents):
    rng = random.Random(7)
    some = lambda n: [f"w{int(rng.paretovariate(0.7))}" for _ in range(n)]
    items = [(i, some(rng.randrange(8, 60))) for i in range(40)]
    rows, want = [], set()
    for d in range(600):
        words = some(rng.randrange(120))
        if d % 3 == 0:
            i, item = rng.choice(items)
            words += edited(rng, item, int(len(item) * 0.2)) + some(rng.randrange(60))
        rows.append((d, " ".join(words)))
        want |= {(d, i) for i, item in items if plain_distance(item, words) <= int(len(item) * 0.2)}
    table = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in items], ITEMS)
    for block in (7, 100):
        got = find_leaks(documents(rows), table, block=block).collect()
        found = {(r.doc_id, r.item_id) for r in got}
        assert len(got) == len(found) and found <= want and len(found) >= 0.99 * len(want) > 180
        assert all(r.distance == plain_distance(items[r.item_id][1], rows[r.doc_id][1].split()) for r in got[:40])
    clean = {r.doc_id for r in without_leaks(documents(rows), table).collect()}
    assert clean == {d for d, _ in rows} - {d for d, _ in found}


def test_odd_rows(spark, documents):
    items = spark.createDataFrame([(1, "one two three four five"), (1, "one two three four five"), (2, None), (3, ""), (4, "lone"), (None, "six seven eight")], ITEMS)
    rows = [(1, None), (2, ""), (3, "One two\nthree four five"), (4, "one two three four"), (5, "x " * 50_000 + "one two three four five"), (6, "alone"), (7, "a lone word"), (7, "a lone word"), (None, "six seven eight")]
    got = sorted(((r.doc_id, r.item_id, r.distance, r.at) for r in find_leaks(documents(rows), items).collect()), key=repr)
    assert got == sorted([(3, 1, 0, 0), (4, 1, 1, 0), (5, 1, 0, 50_000), (7, 4, 0, 1), (7, 4, 0, 1), (None, None, 0, 0)], key=repr)
    assert find_leaks(documents([]), items).count() == 0
    assert find_leaks(documents(rows), items.limit(0)).count() == 0
    assert without_leaks(documents(rows), items.limit(0)).count() == len(rows)


def test_whole_table(spark, sf001):
    """Finds every document that holds an item word for word."""
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    words = {r.item_id: " ".join(r.text.lower().split()) for r in items}
    want = {(d.doc_id, i) for d in docs for i, t in words.items() if f" {t} " in f" {' '.join(d.text.lower().split())} "}
    got = benchmark_leaks(spark, sf001).collect()
    assert want and {(r.doc_id, r.item_id) for r in got if r.distance == 0} == want
