"""Incremental sync and the paged feed reader."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from carestage.plans import feed, staging
from carestage.plans.reference_sql import reference_sql
from carestage.schemas import MEDICARE_FEED_COLUMNS
from carestage.sources.tables import read_table
from tests.oracle import duck

KEY = ("prscrbr_geo_lvl", "prscrbr_geo_desc", "brnd_name", "gnrc_name")


def _trim(v):
    return None if v is None else v.strip(" ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_appends_only_new_keys_once(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = feed.sync_drug_feed(spark, data_dir)
    landed = duck(data_dir).execute("SELECT count(*) FROM medicare_data").fetchall()[0][0]
    records = duck(data_dir).execute(reference_sql("feed_records")).fetchall()
    cols = ["page_offset", "record_index", "fetched_at", *MEDICARE_FEED_COLUMNS]
    recs = [dict(zip(cols, r)) for r in records]
    seen = {
        tuple(_trim(v) for v in r)
        for r in duck(data_dir).execute("SELECT " + ", ".join(KEY) + " FROM medicare_data").fetchall()
    }
    expected = {}
    for r in sorted(recs, key=lambda r: (r["page_offset"], r["record_index"])):
        k = tuple(_trim(r[c]) for c in KEY)
        if k not in seen and k not in expected:
            expected[k] = tuple(r[c] for c in MEDICARE_FEED_COLUMNS)
    rows = out.collect()
    assert len(rows) == landed + len(expected)
    appended = out.join(read_table(spark, data_dir, "medicare_data").select("_airbyte_raw_id"), "_airbyte_raw_id", "left_anti")
    got = sorted((tuple(r[c] for c in MEDICARE_FEED_COLUMNS) for r in appended.collect()), key=repr)
    assert got == sorted(expected.values(), key=repr)
    assert appended.where(F.col("_airbyte_raw_id").isNull()).count() == 0
    assert appended.select("_airbyte_raw_id").distinct().count() == len(expected)

    again = feed.sync_new_rows(spark, feed.feed_records(spark, data_dir))
    assert again.count() == 0
    assert spark.table("raw.medicare_data").count() == len(rows)


def made_up_responses(spark, pages):
    """Invented responses (page_offset, fetch_id, status, body), fetched a second apart."""
    rows = [(offset, i, status, body if isinstance(body, str) else json.dumps(body)) for offset, i, status, body in pages]
    df = spark.createDataFrame(rows, "page_offset long, fetch_id long, status_code int, body string")
    return df.withColumn("fetched_at", F.timestamp_seconds(F.col("fetch_id") + 0.25))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_same_when_keys_are_split_into_buckets(spark, data_root, folder):
    landed = read_table(spark, f"{data_root}/{folder}", "medicare_data")
    whole = feed.validity_history(landed)
    split = feed.validity_history(landed, rows_per_task=2, max_buckets=5)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_upsert_equals_full_merge_and_reruns_change_nothing(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    landed = read_table(spark, d, "medicare_data")
    records = feed.feed_records(spark, d)
    full = feed.current_versions(landed, records)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current"
    feed.upsert_versions(spark, table, feed._versions(landed, records.limit(0)))
    inc = feed.upsert_versions(spark, table, feed._versions(landed.limit(0), records))
    assert full.exceptAll(inc).count() == 0 and inc.exceptAll(full).count() == 0
    again = feed.upsert_versions(spark, table, feed._versions(landed.limit(0), records))
    assert again.exceptAll(inc).count() == 0 and inc.exceptAll(again).count() == 0


def test_second_month_equals_one_load_of_both(spark, sf001):
    """Month 1, then months 1 and 2 together: landed rows and pages of either month count once."""
    landed, pages = (read_table(spark, sf001, t) for t in ("medicare_data", "drug_api_pages"))
    out, one, both = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    landed.where("crc32(_airbyte_raw_id) % 2 = 0").write.parquet(f"{one}/medicare_data.parquet")
    pages.where("page_offset < 1000").write.parquet(f"{one}/drug_api_pages.parquet")
    landed.write.parquet(f"{both}/medicare_data.parquet")
    pages.write.parquet(f"{both}/drug_api_pages.parquet")
    first = feed.upsert_drug_feed(spark, one, out_dir=out).count()
    got = feed.upsert_drug_feed(spark, both, out_dir=out)
    want = feed.current_versions(landed, feed.feed_records(spark, sf001))
    assert first < want.count() == got.count()
    assert want.exceptAll(got).count() == 0


def test_upsert_job_rerun_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = feed.upsert_drug_feed(spark, sf001, out_dir=out).collect()
    second = feed.upsert_drug_feed(spark, sf001, out_dir=out).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    assert spark.read.parquet(f"{out}/current/_snapshots").count() == 1


def test_raw_table_outlasts_staging_and_reruns(spark, sf001):
    """Staging points the raw name at other files; the synced ones must stay."""
    raw = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = feed.sync_drug_feed(spark, sf001, raw_dir=raw).count()
    staging.stage_prescriptions(spark, sf001).count()
    assert spark.read.parquet(f"{raw}/medicare_data").count() == first > read_table(spark, sf001, "medicare_data").count()
    assert feed.sync_drug_feed(spark, sf001, raw_dir=raw).count() == first
