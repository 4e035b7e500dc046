import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from carestage.llm.words import chunks, gram_hashes, hash_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB é\n\t\x0b世", max_size=30)), max_size=12)


@given(TEXTS)
def test_words_are_the_runs_between_white_space(texts):
    column = pa.array(texts, pa.string())
    found = hash_words(column)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert np.diff(found.first).tolist() == [len(w) for w in expected]
    words = [w.encode() for ws in expected for w in ws]
    assert [found.data[a:b].tobytes() for a, b in zip(found.start, found.end, strict=True)] == words
    assert len(set(found.hashes.tolist())) == len(set(words))


def test_equal_words_have_equal_hashes_wherever_they_stand():
    found = hash_words(pa.array(["one two", "TWO one", "two"]), lower=True).hashes
    assert found[0] == found[3] and found[1] == found[2] == found[4] and found[0] != found[1]


def test_grams_depend_on_order():
    hashes = hash_words(pa.array(["a b c a b b a"])).hashes
    grams = gram_hashes(hashes, 2)
    assert grams[0] == grams[3] and len(set(grams.tolist())) == 5
    assert len(gram_hashes(hashes[:1], 2)) == 0


def test_chunks_cover_all_rows_once():
    column = pa.array(["x" * n for n in (5, 5, 50, 0, 1)] + [None])
    ranges = list(chunks(column, 10))
    assert ranges[0][0] == 0 and ranges[-1][1] == 6
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    assert list(chunks(column.slice(0, 0))) == []
