import hashlib
import re

from carestage.llm.exact_dedup import digest_state, equal_documents, exact_duplicates, update_digest_state
from carestage.llm.shared import new_folder

SCHEMA = "doc_id long, text string, digest string"


def expected_rows(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for k, i in enumerate(sorted(ids, key=lambda i: (i is None, i))):
            out.append((i, first, len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def run(spark, rows, parts=2):
    folder = new_folder(spark, "input")
    spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(parts).write.parquet(folder)
    return sorted((tuple(r) for r in exact_duplicates(spark, folder, new_folder(spark, "state")).collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (4, None), (5, ""), (6, " "), (7, "é" * 50_000), (8, "é" * 50_000), (1, "a b"), (None, "a b"), (None, "lone")]
    assert run(spark, rows) == expected_rows(rows)


def test_hot_group(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(600)]
    assert run(spark, rows, 6) == expected_rows(rows)


def test_empty_table(spark):
    assert run(spark, [], 1) == []


def test_later_run_reads_only_new_files(spark):
    folder, state = new_folder(spark, "input"), new_folder(spark, "state")
    for rows in ([(5, "a", ""), (6, "b", "")], [(1, "a", ""), (7, "c", "")]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        update_digest_state(spark, folder, state)
    got = {(r.keep_id, r.group_size) for r in digest_state(spark, state).collect()}
    assert got == {(1, 2), (6, 1), (7, 1)}


def test_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in equal_documents(spark, sf0001).collect()), key=repr) == expected_rows(rows)
