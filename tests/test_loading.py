"""Changes to the landed raw layer: withdrawn deliveries and a new classification release."""

import tempfile

from pyspark.sql import functions as F

from carestage.plans import drugs, loading
from carestage.schemas import ICD_COLUMNS
from carestage.sources.json_records import read_lines
from carestage.sources.layer import RawLayer
from carestage.sources.tables import read_table


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)



def test_withdrawn_delivery_can_return(spark, sf001):
    raw_dir = new_folder()
    landed = read_table(spark, sf001, "medicare_data")
    before = rows(drugs.current_rows_of(landed))
    report = rows(loading.withdraw_feed_delivery(spark, sf001, raw_dir=raw_dir))
    layer = RawLayer(spark, raw_dir)
    march = landed.where("date_format(_airbyte_extracted_at, 'yyyy-MM') = '2024-03'")
    assert report and spark.table("stg_medicare_data").count() == landed.count() - march.count()
    assert rows(layer.read(loading.WITHDRAWN_FEED).select(*landed.columns)) == rows(march)
    versions = layer.versions()
    assert rows(loading.withdraw_feed_delivery(spark, sf001, raw_dir=raw_dir)) == report and layer.versions() == versions
    assert loading.withdraw_feed_delivery(spark, sf001, "1999-01", raw_dir).count() == 0
    layer.put_back("medicare_data", loading.WITHDRAWN_FEED)
    assert rows(drugs.current_rows_of(layer.read("medicare_data"))) == before


def test_release_keeps_the_one_before(spark, sf001):
    raw_dir = new_folder()
    assert loading.adopt_classification_release(spark, sf001, raw_dir).count() > 0
    layer, (old, new) = RawLayer(spark, raw_dir), (read_table(spark, sf001, t) for t in ("icd_11", "icd_11_release"))
    assert rows(layer.read("icd_11", 1)) == rows(old)
    assert spark.table("stg_icd_11_codes").count() == new.count()
    assert loading.release_changes(old, old).count() == 0
    # the release is adopted already
    assert loading.adopt_classification_release(spark, sf001, raw_dir).count() == 0


def test_successor_is_the_least_added_code_of_the_entity(spark):
    def sheet(codes):
        df = spark.createDataFrame(codes, "CODE string, TITLE string, FOUNDATION_URI string")
        return df.withColumns({c: F.lit(None).cast("string") for c in (*ICD_COLUMNS, "_airbyte_raw_id", "_airbyte_extracted_at") if c not in df.columns})

    old = sheet([("A", "a", "u1"), ("A", "a", "u2"), ("B", "b", ""), ("C", None, "u3"), ("D", "d", "u1"), ("", "x", "u1"), (None, "y", "u1")])
    new = sheet([("D", "d2", "u1"), ("Z", "a", "u1"), ("M", "a", "u2"), ("N", "n", "u2"), ("C", None, "u3"), ("E", "e", "")])
    got = {r.icd_code: (r.change, r.old_titles, r.new_titles, r.successor) for r in loading.release_changes(old, new).collect()}
    assert got == {
        "A": ("retired", ["a"], [], "M"), "B": ("retired", ["b"], [], None), "D": ("retitled", ["d"], ["d2"], None),
        "Z": ("added", [], ["a"], None), "M": ("added", [], ["a"], None), "N": ("added", [], ["n"], None), "E": ("added", [], ["e"], None),
    }


def test_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    spark.range(3000).select(F.format_string("%05d", "id").alias("value"), (F.col("id") % 2).cast("string").alias("file_name")).coalesce(1).sortWithinPartitions("value").write.partitionBy("file_name").text(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 5
        assert rows(lines) == sorted(((str(i % 2), i // 2 + 1, f"{i:05d}") for i in range(3000)), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
