"""Table-level cleaning operators and data checks on built rows."""

from datetime import datetime

from carestage.operators import cleaning as op
from carestage.operators.quality import (
    ACCEPTED_RANGE,
    NOT_NULL,
    UNIQUE,
    Check,
    check_not_null,
    check_range,
    check_unique,
    quality_report,
    tag_failures,
)

AUDIT = "_airbyte_raw_id string, _airbyte_extracted_at timestamp"


def _df(spark):
    # made-up feed rows for the test: padded names, odd numbers and flag tokens
    t = datetime(2024, 1, 1)
    rows = [
        ("r1", t, " A ", "b", "12.0", "1.5", "Y", "Yes", "x"),
        ("r2", t, None, "b", "NA", "", "y", "yes", None),
        ("r3", t, "  ", None, " 3.5", "abc", "N", None, ""),
    ]
    schema = AUDIT + ", brand string, generic string, n string, d string, f string, e string, p string"
    return spark.createDataFrame(rows, schema)


def test_cleaning_operators_compose_into_one_projection(spark):
    df = _df(spark)
    out = op.project_with_audit(df, ["brand", "generic", "n", "d", "f", "e", "p"])
    out = op.trim_text(out, ["brand"])
    out = op.parse_integers(out, ["n"])
    out = op.parse_floats(out, ["d"])
    out = op.decode_flags(out, ["f"], "Y", "N")
    out = op.flag_equals(out, ["e"], "Yes")
    out = op.flag_present(out, ["p"])
    out = op.add_hash_key(out, "key", ["brand", "generic"])
    out = op.with_constants(op.rename_columns(out, {"brand": "brnd"}), {"geo": "NATIONAL"})
    rows = {r._airbyte_raw_id: r for r in out.collect()}
    assert out.columns[:2] == ["_airbyte_raw_id", "_airbyte_extracted_at"]
    assert rows["r1"].brnd == "A" and rows["r1"].n == 12 and rows["r1"].d == 1.5 and rows["r1"].f is True
    assert rows["r2"].n is None and rows["r2"].d is None and rows["r2"].f is None and rows["r2"].e is False
    assert rows["r3"].brnd == "" and rows["r3"].n == 4 and rows["r3"].d is None and rows["r3"].f is False
    assert rows["r2"].p is False and rows["r3"].p is True
    assert rows["r2"].key is None and rows["r3"].key is None and len(rows["r1"].key) == 32
    assert {r.geo for r in rows.values()} == {"NATIONAL"}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_checks_and_report_on_built_rows(spark):
    rows = [("a", "x", 1), ("b", "x", 0), ("c", None, 9), ("d", "", None), ("e", "", 5), ("f", None, 3)]
    df = spark.createDataFrame(rows, "_airbyte_raw_id string, v string, n long")
    assert check_not_null(df, "v").count() == 2
    assert sorted((r.value, r.row_count) for r in check_unique(df, "v").collect()) == [("", 2), ("x", 2)]
    assert sorted(r._airbyte_raw_id for r in check_range(df, "n", 1, 5).collect()) == ["b", "c"]
    checks = [Check("m", "v", NOT_NULL), Check("m", "v", UNIQUE), Check("m", "n", ACCEPTED_RANGE, 1, 5)]
    rep = {(r.column_name, r.check_name): (r.failures, r.passed) for r in quality_report({"m": df}, checks).collect()}
    assert rep == {("v", "not_null"): (2, False), ("v", "unique"): (2, False), ("n", "accepted_range"): (2, False)}
    tags = {r._airbyte_raw_id: list(r.failed_checks) for r in tag_failures(df, "m", checks).collect()}
    assert tags["a"] == ["v:unique"] and tags["b"] == ["n:accepted_range", "v:unique"]
    assert tags["c"] == ["n:accepted_range", "v:not_null"] and tags["f"] == ["v:not_null"]
    assert tags["d"] == ["v:unique"]


def test_id_fingerprint_tells_multisets_apart(spark):
    from carestage.plans.quality import _id_fingerprint

    a = spark.createDataFrame([("x",), ("x",), ("y",)], "_airbyte_raw_id string")
    b = spark.createDataFrame([("x",), ("y",), ("y",)], "_airbyte_raw_id string")
    c = spark.createDataFrame([("y",), ("x",), ("x",)], "_airbyte_raw_id string")
    fa, fb, fc = (tuple(df.agg(*_id_fingerprint(df)).first()) for df in (a, b, c))
    assert fa[0] == fb[0] and fa != fb and fa == fc
