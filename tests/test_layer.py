"""The lasting raw layer: versions, rows taken out, and what readers see."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carestage.sources.catalog import land_raw, scan_source
from carestage.sources.layer import RawLayer


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"


def numbers(df):
    return sorted(r.id for r in df.collect())


def test_tables_change_together_and_outlast_the_application(spark, folder):
    layer = RawLayer(spark, folder)
    assert layer.versions() == [] and layer.pieces() == {}
    assert layer.load({"a": spark.range(3), "b": spark.range(5)}) == 1
    later = RawLayer(spark.newSession(), folder)
    assert later.load({"b": spark.range(2)}, {"a": spark.range(10, 12)}) == 2
    assert numbers(layer.read("a")) == [0, 1, 2, 10, 11] and numbers(layer.read("b")) == [0, 1]
    assert numbers(layer.read("a", 1)) == [0, 1, 2] and numbers(layer.read("b", 1)) == [0, 1, 2, 3, 4]


def test_failed_load_changes_nothing(spark, folder):
    layer = RawLayer(spark, folder)
    layer.load({"a": spark.range(3), "b": spark.range(3)})
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        layer.load({"a": spark.range(9), "b": broken})
    assert layer.versions() == [1] and layer.read("a").count() == 3


@pytest.mark.parametrize("split", [False, True])
def test_rows_taken_out_and_put_back(spark, folder, split):
    layer = RawLayer(spark, folder)
    layer.load({"a": spark.range(20)}, split={"a": F.col("id") % 4} if split else None)
    before = layer.pieces()["a"]
    assert len(before) == (4 if split else 1)
    wanted = F.when(F.col("id") != 7, F.col("id") % 4 == 3)  # NULL for 7, which stays
    assert layer.take_out("a", wanted, "out") == 4
    assert numbers(layer.read("a")) == [i for i in range(20) if i % 4 != 3 or i == 7]
    assert numbers(layer.read("out")) == [3, 11, 15, 19]
    if split:
        assert len(set(before) & set(layer.pieces()["a"])) == 3  # other pieces are not rewritten
    assert layer.take_out("a", wanted, "out") == 0 and layer.versions() == [1, 2]
    assert layer.take_out("a", F.lit(True), "out") == 16 and layer.read("a").count() == 0
    layer.put_back("a", "out")
    assert numbers(layer.read("a")) == list(range(20)) and "out" not in layer.pieces()


def test_whole_pieces_leave_without_a_copy(spark, folder):
    layer = RawLayer(spark, folder)
    layer.load({"a": spark.range(20)}, split={"a": F.col("id") % 4})
    before = layer.pieces()["a"]
    layer.take_out("a", F.col("id") % 4 == 1, "out")
    now = layer.pieces()
    assert sorted(now["a"] + now["out"]) == sorted(before)


def test_empty_table_keeps_its_columns(spark, folder):
    layer = RawLayer(spark, folder)
    layer.load({"a": spark.range(0)}, split={"a": F.col("id")})
    assert layer.read("a").columns == ["id"] and layer.read("a").count() == 0


def test_published_tables(spark, folder):
    layer = RawLayer(spark, folder)
    land_raw(spark.range(1), "shown")
    layer.load({"shown": spark.range(3)}, {"shown": spark.range(2)})
    layer.publish()
    assert scan_source(spark, "shown").count() == 5
    land_raw(spark.range(4), "shown")
    assert scan_source(spark, "shown").count() == 4
