"""Inpatient parsing and outpatient estimates, checked with plain Python."""

import json
import math
import re

import pytest

from carestage.plans import outpatient
from tests.oracle import duck

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _num(v, kind):
    if v is None or isinstance(v, bool):
        return None
    text = json.dumps(v) if isinstance(v, (int, float)) else v if isinstance(v, str) else None
    if text is None or not NUMBER.fullmatch(text):
        return None
    if kind == "int":
        x = float(text)
        r = math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)
        return int(r)
    return float(text)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _expected_flat(lines):
    out = []
    for file_name, line_number, line in lines:
        if line.strip() == "":
            continue
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        ds = rec.get("discharges")
        if not isinstance(ds, list):
            continue
        prov = rec.get("provider") or {}
        for i, d in enumerate(ds, start=1):
            d = d or {}
            out.append(
                (
                    file_name,
                    line_number,
                    i,
                    _num(rec.get("year"), "int"),
                    _text(prov.get("id")),
                    _text(prov.get("name")),
                    _text(prov.get("state")),
                    _text(rec.get("referral_region")),
                    _text(d.get("drg_definition")),
                    _num(d.get("total_discharges"), "int"),
                    _num(d.get("average_covered_charges"), "double"),
                    _num(d.get("average_total_payments"), "double"),
                    _num(d.get("average_medicare_payments"), "double"),
                )
            )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).execute(
        "WITH d AS (SELECT DISTINCT * FROM (" + open("carestage/plans/combine_outpatient_years.sql").read() + ")) "
        "SELECT provider_state, apc, service_year, list(average_total_payments ORDER BY average_total_payments) "
        "FROM d WHERE average_total_payments IS NOT NULL GROUP BY ALL"
    ).fetchall()
    exact = {(s, a, y): v for s, a, y, v in rows}
    got = outpatient.outpatient_state_payment_quantiles(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r.provider_state, r.apc, r.service_year)]
        n = len(vals)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_model_scores_rows(spark, data_root, folder):
    out = outpatient.outpatient_payment_model(spark, f"{data_root}/{folder}")
    assert out.count() > 0
    assert out.where("expected_payment IS NULL").count() == 0
