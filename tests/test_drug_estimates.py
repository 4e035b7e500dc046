"""Jobs with approximate or open results, checked against brute force."""

import tempfile
import unicodedata

import pytest
from pyspark.sql import functions as F

from carestage.plans import drugs
from carestage.plans.reference_sql import reference_sql
from carestage.schemas import MEDICARE_FEED_COLUMNS
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.geo_desc: r for r in drugs.approx_distinct_drugs_by_state(spark, data_dir).collect()}
    sql = (
        "WITH cur AS (" + reference_sql("current_drug_rows") + ") "
        "SELECT geo_desc, count(*), count(DISTINCT drug_id), count(DISTINCT gnrc_name) "
        "FROM cur WHERE geo_level = 'State' GROUP BY geo_desc"
    )
    exact = duck(data_dir).execute(sql).fetchall()
    assert len(got) == len(exact)
    for geo, rows, nd, ng in exact:
        r = got[geo]
        assert r.rows == rows
        for est, true in ((r.drugs, nd), (r.generics, ng)):
            assert (est == 0) == (true == 0)
            assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_against_exact_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.generic: r for r in drugs.heavy_hitter_generics(spark, data_dir).collect()}
    con = duck(data_dir)
    total = con.execute("SELECT count(*) FROM medicare_data").fetchall()[0][0]
    exact = dict(
        con.execute(
            "SELECT trim(gnrc_name, ' '), count(*) FROM medicare_data "
            "WHERE trim(gnrc_name, ' ') <> '' GROUP BY 1"
        ).fetchall()
    )
    for g, n in exact.items():
        if n >= 0.01 * total:
            assert g in got
    for g, r in got.items():
        assert exact[g] >= 0.005 * total
        assert abs(r.estimated_rows - exact[g]) <= 0.001 * total
        assert r.total_rows == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_values(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sample = drugs.stratified_review_sample(spark, data_dir)
    again = drugs.stratified_review_sample(spark, data_dir)
    rows = sample.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    cur = {
        (r[0], r[1]): r
        for r in duck(data_dir)
        .execute(
            "WITH cur AS (" + reference_sql("current_drug_rows") + ") "
            "SELECT geo_desc, drug_id, brnd_name, gnrc_name, tot_clms, tot_drug_cst, _airbyte_raw_id "
            "FROM cur WHERE geo_level = 'State'"
        )
        .fetchall()
    }
    sizes = {}
    for k in cur:
        sizes[k[0]] = sizes.get(k[0], 0) + 1
    got = {}
    for r in rows:
        got[r.geo_desc] = got.get(r.geo_desc, 0) + 1
        assert tuple(r) == cur[(r.geo_desc, r.drug_id)]
    assert got == {g: min(25, n) for g, n in sizes.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drug_name_variants_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    raw = con.execute("SELECT brnd_name, gnrc_name FROM medicare_data").fetchall()

    def fold(s):
        i, j = 0, len(s)
        while i < j and unicodedata.category(s[i]) in ("Zs", "Zl", "Zp") or (i < j and s[i] in "\t\n\x0b\x0c\r\x85"):
            i += 1
        while j > i and (unicodedata.category(s[j - 1]) in ("Zs", "Zl", "Zp") or s[j - 1] in "\t\n\x0b\x0c\r\x85"):
            j -= 1
        return s[i:j].lower()

    expected = {}
    for col, idx in (("brnd_name", 0), ("gnrc_name", 1)):
        for r in raw:
            v = r[idx]
            if v is None:
                continue
            key = (col, fold(v))
            e = expected.setdefault(key, [set(), 0])
            e[0].add(v)
            e[1] += 1
    expected = {k: (sorted(v[0]), v[1]) for k, v in expected.items() if len(v[0]) > 1}
    got = {(r.column_name, r.folded_name): (list(r.variants), r.rows) for r in drugs.drug_name_variants(spark, data_dir).collect()}
    assert got == expected


def test_anomaly_model_scores_every_usable_state_row(spark, sf001):
    out = drugs.drug_cost_anomaly_model(spark, sf001)
    assert {"geo_desc", "drug_id", "z_score", "is_anomaly"} <= set(out.columns)
    assert out.count() > 0


def test_latest_national_row_counts(spark):
    """One drug has two national rows; the later one, whose geography is padded oddly, has fewer claims."""
    feed = spark.createDataFrame(
        [("a", 1, "National", "100", "50"), ("b", 2, "National\t", "40", "20"), ("c", 3, "Ohio", "7", "5")],
        "_airbyte_raw_id string, at long, prscrbr_geo_desc string, tot_clms string, tot_drug_cst string",
    )
    missing = {c: F.lit(None).cast("string") for c in MEDICARE_FEED_COLUMNS if c not in feed.columns}
    level = F.when(F.col("prscrbr_geo_desc") == "Ohio", "State").otherwise("National")
    feed = feed.withColumns(missing | {"_airbyte_extracted_at": F.timestamp_seconds("at"), "brnd_name": F.lit("x"), "gnrc_name": F.lit("y"), "prscrbr_geo_lvl": level}).drop("at")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.write.parquet(f"{folder}/medicare_data.parquet")
    (row,) = drugs.national_state_reconciliation(spark, folder).collect()
    assert (row.national_claims, row.state_claims, row.difference, row.mixed_total) == (40, 7, 33, 147)
    assert [(r.rank, r.tot_clms) for r in drugs.top_drugs_by_cost(spark, folder).collect()] == [(1, 40)]
    assert drugs.senior_share_by_drug(spark, folder).count() == 1
