import random

import pytest

from carestage.llm.toxicity import score_toxicity, toxic_documents, train_toxicity


def made(seed, n):
    """Made-up documents; the toxic ones have a bad word in one sentence."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = [[f"w{rng.randrange(300)}" for _ in range(8)] for _ in range(rng.randrange(1, 12))]
        toxic = i % 5 == 0
        if toxic:
            rng.choice(text)[rng.randrange(8)] = rng.choice(["vile", "awful"]) + rng.choice(["", "ly", "ness,"])
        rows.append((i, ". ".join(map(" ".join, text)) + ".", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made(1, 600)
    return train_toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))


def test_finds_new_documents_and_the_sentence_to_blame(spark, documents, model):
    rows = made(2, 300)
    got = {r.doc_id: r for r in score_toxicity(documents([r[:2] for r in rows]), model).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows)
    for i, text, toxic in rows:
        bad = [s for s in text.split(". ") if "vile" in s or "awful" in s]
        assert [s.rstrip(".") for s in got[i].sentences] == [s.rstrip(".") for s in bad]


def test_odd_texts(spark, documents, model):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "w1 " * 50_000), (None, "so vile!"), (5, "...!!!\n?"), (5, "...!!!\n?")]
    got = score_toxicity(documents(rows), model).collect()
    assert sorted((r.doc_id is None, r.score >= 0.5) for r in got) == [(False, False)] * 6 + [(True, True)]
    assert all(0 <= r.score <= 1 for r in got)


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity(documents([(1, "a"), (2, "b")]), labels)
    assert [r.score < 1e-6 for r in score_toxicity(documents([(1, "a b. c"), (2, None)]), model).collect()] == [True, True]
    assert score_toxicity(documents([]), model).count() == 0


def test_held_out_documents(spark, data_root):
    """Some labelled documents hold no bad word at all, so not every one can be found."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == v] for v in (1, 0))
    assert len(toxic) > 80 and sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)
