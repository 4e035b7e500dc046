"""Sources and incremental operators on rows the tests build."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestage.operators.incremental import rows_to_append
from carestage.sources.json_records import flatten_records, read_json_records
from carestage.sources.sheets import read_sheet, write_sheet
from carestage.streaming.files import sync_new_files

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())]))),
    ]
)


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_json_lines_and_array_layouts(spark):
    d = _folder()
    # made-up export records for the test
    recs = [{"id": "a", "items": [{"k": "x", "n": 1}, {"k": "y", "n": 2}]}, {"id": "b", "items": []}, {"id": "c"}]
    with open(os.path.join(d, "lines.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in recs) + "\n")
    arr = _folder()
    with open(os.path.join(arr, "array.json"), "w") as f:
        json.dump(recs, f)
    lines = read_json_records(spark, f"{d}/lines.json", SCHEMA, "lines")
    array = read_json_records(spark, f"{arr}/array.json", SCHEMA, "array")
    assert sorted(map(tuple, lines.select("id").collect())) == sorted(map(tuple, array.select("id").collect()))
    flat = flatten_records(lines, "items", index_col="pos").orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.k, r.n) for r in flat] == [("a", 1, "x", 1), ("a", 2, "y", 2)]
    with pytest.raises(ValueError):
        read_json_records(spark, d, SCHEMA, "auto")


def test_flatten_text_column(spark):
    df = spark.createDataFrame([("a", '[{"k":"x","n":3}]'), ("b", None)], "id string, items string")
    out = flatten_records(df, "items", "array<struct<k:string,n:bigint>>").collect()
    assert [(r.id, r.k, r.n) for r in out] == [("a", "x", 3)]


def test_sheet_round_trip_keeps_text(spark):
    d = _folder()
    # made-up sheet rows for the test: leading zeros, padding, quotes and blanks
    df = spark.createDataFrame([("010001", " Padded ", 'say "hi"', None), ("2", "", "x,y", "  ")], "A string, B string, C string, D string")
    write_sheet(df, d, single_file=True)
    back = read_sheet(spark, d, columns=["D", "C", "B", "A"]).collect()
    want = [(None, 'say "hi"', " Padded ", "010001"), ("  ", "x,y", None, "2")]
    assert sorted(map(tuple, back), key=repr) == sorted(want, key=repr)


def test_rows_to_append_with_cursor_and_null_keys(spark):
    target = spark.createDataFrame([("a", 1), (None, 2)], "k string, t long")
    source = spark.createDataFrame([("a", 3), (None, 3), ("b", 2), ("c", 1), ("d", None)], "k string, t long")
    got = sorted(r.k for r in rows_to_append(source, target, ["k"], cursor="t").collect())
    assert got == ["b"]
    assert sorted((r.k or "") for r in rows_to_append(source, target, ["k"]).collect()) == ["b", "c", "d"]


def test_sync_new_files_appends_once(spark):
    landing, target, ck = _folder(), _folder() + "/t", _folder()
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    with open(os.path.join(landing, "one.json"), "w") as f:
        f.write('{"id":1,"v":"a"}\n{"id":2,"v":"b"}\n')
    assert sync_new_files(spark, landing, schema, target, ck).count() == 2
    with open(os.path.join(landing, "two.json"), "w") as f:
        f.write('{"id":3,"v":"c"}\n')
    assert sync_new_files(spark, landing, schema, target, ck).count() == 3
    assert sync_new_files(spark, landing, schema, target, ck).count() == 3
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2, 3]
