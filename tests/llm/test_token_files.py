import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carestage.llm.token_files import Encoder, arrow_uri, document_tokens, tokenize_corpus, tokenizer_file

JSON = tokenizer_file()
PLAIN = Tokenizer.from_str(JSON)
ENCODER = Encoder(JSON)


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def expected_rows(rows):
    start, out = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*ids_of(text), 0]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@settings(max_examples=600, deadline=None)
@given(st.lists(st.text(alphabet="ab  é\n\t 　'!<|世1", max_size=25), min_size=1, max_size=6))
def test_word_by_word_ids_equal_those_of_whole_texts(texts):
    ids, length = ENCODER.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(length)[:-1])] == [ids_of(t) for t in texts]


def test_special_tokens_in_a_text():
    text = "a <|endoftext|> b<|endoftext|>"
    assert ENCODER.by_word and ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_files_hold_every_document_in_order(spark, documents):
    rows = [(5, "five words are in here"), (1, None), (3, ""), (4, "x " * 30_000), (2, "!!! two"), (2, "!!! two"), (None, "no id"), (9, "nine\n\n  lines ")]
    got = [tuple(r) for r in tokenize_corpus(documents(rows), JSON).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected_rows(rows)


def test_folders_are_named_for_arrow():
    named = {"file:///a/b": "/a/b", "file:/a:b": "/a:b", "file:/a/b": "/a/b", "/a/b": "/a/b", "dbfs:/a/b": "/dbfs/a/b", "s3a://bucket/a": "s3://bucket/a", "hdfs://host:8020/a": "hdfs://host:8020/a", "gs://bucket/a": "gs://bucket/a"}
    assert {folder: arrow_uri(folder) for folder in named} == named


def test_empty_table(spark, documents):
    assert tokenize_corpus(documents([]), JSON).count() == 0


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), reason="second tokenizer missing")
def test_other_tokenizers_get_whole_texts(spark):
    name = "word_bpe_49k.json"
    encoder, plain = Encoder(tokenizer_file(name)), Tokenizer.from_str(tokenizer_file(name))
    texts = ["Some  words here", "", "and more"]
    ids, length = encoder.encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert length.sum() == len(ids)


def test_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = [tuple(r) for r in document_tokens(spark, sf0001).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected_rows(rows)
