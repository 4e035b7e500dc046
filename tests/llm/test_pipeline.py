import corpus_pipeline
from carestage.session import keep


def test_each_stage_works_on_what_the_last_one_left(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, seen = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = keep(stage(spark, docs, sf0001), name)
        seen.append(out.count())
        if name != "token_files":
            assert out.columns == documents.columns and out.exceptAll(docs.unionByName(docs)).count() == 0
        docs = out
    assert seen[0] > seen[1] > seen[2] > seen[3] > 100 and seen[4] == seen[5] > 80
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_odd_table(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).orderBy("start").collect()
    assert len(rows) > 500 and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
