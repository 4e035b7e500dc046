"""Near-duplicate titles checked against an all-pairs brute force."""

import itertools
import re

import pytest

from carestage.plans import disease_codes
from carestage.plans.reference_sql import reference_sql
from tests.oracle import duck


def _words(title):
    return {w.lower() for w in re.findall(r"[^\W_]+", title)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).execute(
        "WITH s AS (" + reference_sql("stage_disease_codes") + ") "
        "SELECT icd_code, disease_title FROM s WHERE icd_code <> '' AND disease_title IS NOT NULL"
    ).fetchall()
    best = {}
    for (ca, ta), (cb, tb) in itertools.combinations(rows, 2):
        if ca == cb:
            continue
        a, b = _words(ta), _words(tb)
        u = a | b
        if not u:
            continue
        sim = len(a & b) / len(u)
        if sim >= 0.8:
            key = (min(ca, cb), max(ca, cb))
            best[key] = max(best.get(key, 0.0), sim)
    got = {(r.code_a, r.code_b): r.similarity for r in disease_codes.title_near_duplicates(spark, data_dir).collect()}
    for k, v in got.items():
        assert k in best and abs(best[k] - v) < 1e-12
    assert len(got) >= 0.95 * len(best)
