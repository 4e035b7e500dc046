import pytest
from pyspark.sql import functions as F

from carestage.plans import staging

JOBS = {
    "stage_prescriptions": staging.stage_prescriptions,
    "stage_disease_codes": staging.stage_disease_codes,
    "stage_hospitals": staging.stage_hospitals,
}


def test_staging_schema_types(spark, sf001):
    df = staging.stage_prescriptions(spark, sf001)
    types = dict(df.dtypes)
    assert len(df.columns) == 24
    assert types["tot_clms"] == "bigint" and types["tot_drug_cst"] == "double"
    assert types["is_opioid_drug"] == "boolean"
    assert len(staging.stage_disease_codes(spark, sf001).columns) == 14
    assert len(staging.stage_hospitals(spark, sf001).columns) == 36


def test_value_rules_on_built_rows(spark):
    rows = [
        ("12.0", " 12", "3.5", "-2.5", "1e3", "NA", "1,204", "$12", "", None),
    ]
    df = spark.createDataFrame(rows, ",".join(f"c{i} string" for i in range(10)))
    from carestage.functions import parse_integer

    out = df.select([parse_integer(c).alias(c) for c in df.columns]).first()
    assert list(out) == [12, 12, 4, -3, 1000, None, None, None, None, None]


def test_blank_rules(spark):
    from carestage.functions import blank_to_null, decode_flag, flag_equals, flag_present, trim_spaces

    df = spark.createDataFrame([("  ",), ("",), (None,), (" a\t",), (" b ",)], "s string")
    got = df.select(
        blank_to_null("s").alias("b"),
        trim_spaces("s").alias("t"),
        decode_flag("s", "a", "x").alias("f"),
        flag_equals("s", "").alias("e"),
        flag_present("s").alias("p"),
    ).collect()
    assert [r.b for r in got] == ["", None, None, "a\t", " b"]
    assert [r.t for r in got] == ["", "", None, "a\t", " b"]
    assert [r.f for r in got] == [None, None, None, None, None]
    assert [r.e for r in got] == [False, True, False, False, False]
    assert [r.p for r in got] == [True, True, False, True, True]


def test_drug_key_is_null_when_a_name_is_null(spark):
    from carestage.functions import hash_key

    df = spark.createDataFrame([(" A ", "b"), (None, "b"), ("A", "b")], "x string, y string")
    keys = [r.k for r in df.select(hash_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[2] and keys[1] is None


def test_staging_plan_has_no_shuffle(spark, sf001):
    df = staging.stage_hospitals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
