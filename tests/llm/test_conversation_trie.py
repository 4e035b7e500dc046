import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carestage.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_rows(conversations):
    """``conversations``: the turns (role, text) of each conv_id."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {node: [n for n in members if n[: len(node)] == node] for node in members}
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n)
        leaves = sum(len(below[n]) == 1 for n in below[node])
        children = sum(len(n) == len(node) + 1 for n in below[node])
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up(rng, n):
    """Invented conversations that branch off each other; some are equal, some end where others go on."""
    found = {}
    for i in range(n):
        turns = list(rng.choice(list(found.values()))) if found and rng.random() < 0.8 else []
        turns = turns[: rng.randrange(len(turns) + 1)] if rng.random() < 0.6 else turns
        for _ in range(rng.randrange(4)):
            turns.append((rng.choice(["user", "assistant", ""]), rng.choice(["yes", "no", "é", ""])))
        found[i * 3] = turns
    return found


@pytest.mark.parametrize("range_turns", [5, 60, 10_000])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, range_turns):
    monkeypatch.setattr(ct, "IDS_PER_TEXT", 50)
    conversations = made_up(random.Random(range_turns), 150)
    rows = [(c, 2 * i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("ids", F.lit("x")).withColumn("digest", F.lit(0)).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert result(ct.conversation_trie(df, ids, range_turns)) == expected_rows(conversations)


def test_order_of_turns(spark):
    """NULL comes first, repeated rows are turns of their own, and rows of no conversation don't count."""
    rows = [(1, 5, "user", "c"), (1, None, "user", "a"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b"), (None, 1, "user", "z")]
    want = {1: [("user", x) for x in "abbc"], 2: [("user", x) for x in "ab"]}
    assert result(ct.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected_rows(want)


def test_many_copies_and_one_long_conversation(spark):
    turns = [("user", str(i)) for i in range(400)]
    conversations = {c: turns[:3] for c in range(400)} | {1000: turns}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    got = result(ct.conversation_trie(spark.createDataFrame(rows, SCHEMA), range_turns=100))
    assert got == expected_rows(conversations)


def test_empty_table(spark):
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
