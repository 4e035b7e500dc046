"""Hospital jobs without reference SQL: checked by brute force or by their laws."""

import re

import pytest

from carestage.operators.graph import connected_components
from carestage.plans import hospitals
from tests.oracle import duck

WS = r"^\s+|\s+$"


def _norm_id(pid):
    return pid.zfill(6) if re.fullmatch(r"[0-9]+", pid) and len(pid) < 6 else pid


def _brute_force_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for rid, pid, name, zipc in rows:
        keys = []
        if pid is not None and pid != "":
            keys.append(("id", _norm_id(pid)))
        n = re.sub(WS, "", name).upper() if name is not None else None
        z = re.sub(WS, "", zipc).upper()[:5] if zipc is not None else None
        if n and z:
            keys.append(("nz", n, z))
        for k in keys:
            if k in seen:
                union(rid, seen[k])
            else:
                seen[k] = rid
    comp = {rid: find(rid) for rid in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {rid: (c, sizes[c]) for rid, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_resolution_matches_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).execute(
        "SELECT _airbyte_raw_id, trim(PROVIDER_ID, ' '), trim(HOSPITAL_NAME, ' '), trim(ZIP_CODE, ' ') "
        "FROM hospital_general_info"
    ).fetchall()
    expected = _brute_force_clusters(rows)
    got = {r[0]: (r[1], r[2]) for r in hospitals.hospital_entity_resolution(spark, data_dir).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    # a chain a0 - a1 - ... - a19 linked through consecutive keys
    n = 20
    nodes = spark.createDataFrame([(f"a{i:02d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame(
        [(f"a{i:02d}", f"k{i}") for i in range(n - 1)] + [(f"a{i + 1:02d}", f"k{i}") for i in range(n - 1)],
        "node string, key string",
    )
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(out.values()) == {"a00"}


def test_predict_missing_ratings(spark, sf001):
    out_dir = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/rating-test"
    pred = hospitals.predict_missing_ratings(spark, sf001, out_dir=out_dir)
    rows = pred.collect()
    assert all(1 <= r.predicted_rating <= 5 for r in rows)
    d = hospitals.hospital_directory_current(spark, sf001)
    todo = d.where("hospital_overall_rating IS NULL OR hospital_overall_rating NOT BETWEEN 1 AND 5").count()
    assert len(rows) == todo
    m = spark.read.parquet(f"{out_dir}/metrics").first()
    assert m.holdout_accuracy >= m.majority_baseline - 0.02 or not m.model_used
    again = hospitals.predict_missing_ratings(spark, sf001, out_dir=out_dir + "-2").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peer_groups_cover_every_hospital(spark, data_root, folder):
    out = hospitals.hospital_peer_groups(spark, f"{data_root}/{folder}", k=3)
    d = hospitals.hospital_directory_current(spark, f"{data_root}/{folder}")
    assert out.count() == d.count()
    assert out.where("distance IS NULL OR distance < 0").count() == 0
