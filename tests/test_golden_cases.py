"""Value rules pinned on single inputs, including the odd ones."""

import pytest
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.quality import check_not_null, check_range, check_unique


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {typ}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_trim_keeps_zeros_tabs_and_nbsp(spark):
    got = _one(spark, [" 010001 ", "", "  ", "\tx\t", " x "], cf.trim_spaces)
    assert got == ["010001", "", "", "\tx\t", " x "]


def test_blank_to_null(spark):
    assert _one(spark, [None, "", "  ", " a "], cf.blank_to_null) == [None, None, "", "a"]


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 12 ", 12), ("12.0", 12), ("12.4", 12), ("12.5", 13), ("-12.5", -13), ("1e3", 1000),
     ("3000000000", 3000000000), ("9223372036854775808", None), (None, None), ("", None), ("  ", None),
     ("Not Available", None), ("1,234", None), ("$5", None)],
)
def test_integer_rule(spark, text, value):
    assert _one(spark, [text], cf.parse_integer) == [value]


def test_double_rule(spark):
    got = _one(spark, ["123456789.12", None, "", "  ", "Not Available", "1,234", "$5"], cf.parse_double)
    assert got == [123456789.12, None, None, None, None, None, None]
    got = _one(spark, ["12d", "1.5F", "12. d", "0x1p3", "1e5", " 007 ", "-inf"], cf.parse_double)
    assert got == [None, None, None, None, 1e5, 7.0, float("-inf")]


def test_exactly_one_json_object(spark):
    # made-up damaged lines
    good = ['{}', ' {"a": {"b": [1, "}"]}} ', '{"end": 5}']
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1', '[{"a":1}]', '"text"', '1', '', None, '{"a":1},"end":1}']
    assert _one(spark, good + bad, cf.is_json_object) == [True] * len(good) + [False] * len(bad)


def test_flag_rules(spark):
    assert _one(spark, ["Y", "N", "y", " Y ", "*", "", None], lambda c: cf.decode_flag(c, "Y", "N")) == [
        True, False, None, None, None, None, None]
    assert _one(spark, ["Yes", "No", "yes", "", None], lambda c: cf.flag_equals(c, "Yes")) == [True, False, False, False, False]
    assert _one(spark, ["Y", "N", "", None], cf.flag_present) == [True, True, True, False]


def test_drug_key(spark):
    df = spark.createDataFrame([("A", "B"), (" A ", "B "), ("A", None)], "a string, b string")
    got = [r[0] for r in df.select(cf.hash_key("a", "b")).collect()]
    assert got == ["685d9b3124d3d6e4e6260e32506211d7", "685d9b3124d3d6e4e6260e32506211d7", None]


def test_check_semantics(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "v string")
    assert check_not_null(df, "v").count() == 1
    df = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", None, None]], "v string")
    assert [(r.value, r.row_count) for r in check_unique(df, "v").collect()] == [("a", 3)]
    df = spark.createDataFrame([(v,) for v in [0, 1, 5, 6, None]], "v long")
    assert sorted(r.v for r in check_range(df, "v", 1, 5).collect()) == [0, 6]
