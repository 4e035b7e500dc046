import numpy as np

from carestage.llm.quality import co_train, document_quality, good_documents


def test_held_out_documents(spark, data_root):
    """Trained without a fifth of the labels, it gets nearly all of those right."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = good_documents(docs, labels.where("doc_id % 5 <> 0")).select("doc_id", "text")
    held = labels.where("doc_id % 5 = 0")
    good, poor = (held.where(f"quality = {q}") for q in (1, 0))
    assert good.join(kept, "doc_id").count() >= 0.985 * good.count()
    assert poor.join(kept, "doc_id").count() <= 0.05 * poor.count()


def test_a_view_learns_from_the_other():
    """Few documents are labelled, but the metadata tells them all apart."""
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 3000)
    text, metadata = y[:, None] + rng.normal(0, 0.3, (3000, 1)), y[:, None] * 10.0
    known = np.zeros(3000, bool)
    known[:40] = True
    noise = rng.normal(0, 1, (3000, 1))
    found = [co_train(np.hstack([text, noise])[known], metadata[known], y[known], np.hstack([text, noise])[~known], metadata[~known], rounds) for rounds in (0, 3)]
    right = [((m.text.logits(np.hstack([text, noise])) > 0) == y).mean() for m in found]
    assert right[1] > right[0] + 0.05 and right[1] > 0.9


def test_odd_rows_and_clashing_columns(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "", "", -5), (-2, "x" * 300_000, "en", "a", 1), (-2, "x" * 300_000, "en", "a", 1)], docs.schema)
    both = docs.unionByName(odd).withColumns({"score": docs.doc_id, "y": docs.lang})
    kept = good_documents(both, labels)
    assert kept.columns == both.columns and 700 < kept.count() < 1004


def test_without_labels_or_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert good_documents(documents([(1, "a"), (2, None)]), labels).count() == 2
    assert good_documents(documents([]), labels).count() == 0


def test_whole_table(spark, sf0001):
    rows = document_quality(spark, sf0001).collect()
    assert len(rows) == 200 and all(0 <= r.score <= 1 and r.kept == (r.score >= 0.5) for r in rows)
