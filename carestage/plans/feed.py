"""Incremental loads of the prescription feed.

The feed is keyed by drug and geography: geography level, geography
description, brand and generic name, each trimmed of ASCII spaces, case
kept, NULL equal to NULL.  Three ways to bring a delivery in:

* :func:`sync_new_rows` appends records whose key is not landed yet; a
  rerun appends nothing.  Revised values of landed keys are not applied.
* :func:`current_versions` keeps the latest version of every key.
* :func:`validity_history` keeps every change as a dated version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.incremental import rows_to_append
from carestage.operators.latest import latest_per_key
from carestage.operators.ranking import join_on_keys
from carestage.schemas import DRUG_BUSINESS_KEY, DRUG_VALUE_COLUMNS, EXTRACTED_AT, MEDICARE_FEED_COLUMNS, RAW_ID
from carestage.session import ensure_checkpoint_dir, run_folder
from carestage.sources.api import parse_feed_pages
from carestage.sources.catalog import land_raw, open_raw, raw_name
from carestage.sources.tables import read_table

KEY_PREFIX = "__k_"


def with_business_key(df: DataFrame, key: Sequence[str] = DRUG_BUSINESS_KEY) -> DataFrame:
    """Add trimmed copies of the key columns as ``__k_<name>``."""
    return df.withColumns({f"{KEY_PREFIX}{c}": cf.trim_spaces(c) for c in key})


def _key_cols(key: Sequence[str] = DRUG_BUSINESS_KEY) -> list[str]:
    return [f"{KEY_PREFIX}{c}" for c in key]


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched feed delivery as raw records (see ``parse_feed_pages``)."""
    return parse_feed_pages(read_table(spark, data_dir, "drug_api_pages"))


def new_feed_rows(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Feed records to append: key not landed yet, first record per key.

    Appended rows keep the delivered text, take ``fetched_at`` as their
    extraction time and get a repeatable record id, so a retried or rerun
    sync computes the same rows.
    """
    keyed = with_business_key(records)
    fresh = rows_to_append(keyed, with_business_key(landed), _key_cols())
    first = latest_per_key(
        fresh.select(*_key_cols(), "page_offset", "record_index", "fetched_at", *MEDICARE_FEED_COLUMNS),
        _key_cols(),
        ["page_offset", "record_index"],
        earliest=True,
    )
    return first.select(
        cf.repeatable_uuid(F.lit("feed"), "page_offset", "record_index", "fetched_at").alias(RAW_ID),
        F.col("fetched_at").alias(EXTRACTED_AT),
        *MEDICARE_FEED_COLUMNS,
    )


def sync_new_rows(spark: SparkSession, records: DataFrame, table: str = "medicare_data") -> DataFrame:
    """Append to ``raw.<table>`` only the records whose key is not landed yet.

    The new rows are materialised before the append, so the anti-join never
    reads the table it is writing.  Views published over the table are
    refreshed.  Returns the rows appended.
    """
    ensure_checkpoint_dir(spark)
    landed = spark.table(raw_name(table))
    new = new_feed_rows(records, landed).checkpoint(eager=True)
    if new.limit(1).count():
        land_raw(new, table, mode="append")
    return new


def sync_drug_feed(spark: SparkSession, data_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Sync the fetched delivery into ``raw.medicare_data`` and return the table.

    The table lives in ``raw_dir``, which outlasts the application; only if it
    is not there yet is it loaded with the landed feed of ``data_dir``.  The
    sync appends the new records of ``drug_api_pages``; a second one appends
    nothing.  Without ``raw_dir`` the table is a new one.
    """
    if raw_dir is None or not open_raw(spark, "medicare_data", raw_dir):
        land_raw(read_table(spark, data_dir, "medicare_data"), "medicare_data", folder=raw_dir or run_folder(spark, "sync_drug_feed"))
    sync_new_rows(spark, feed_records(spark, data_dir))
    return spark.table(raw_name("medicare_data"))


def _versions(landed: DataFrame, records: DataFrame) -> DataFrame:
    """All versions of every key: landed rows and fetched feed records."""
    lv = with_business_key(landed).select(
        *_key_cols(),
        *DRUG_VALUE_COLUMNS,
        F.lit("landed").alias("source"),
        F.col(EXTRACTED_AT).alias("version_time"),
        F.lit(0).alias("__rank_src"),
        F.col(RAW_ID).alias("__tie"),
        F.lit(None).cast("bigint").alias("__off"),
        F.lit(None).cast("bigint").alias("__idx"),
    )
    fv = with_business_key(records).select(
        *_key_cols(),
        *DRUG_VALUE_COLUMNS,
        F.lit("feed").alias("source"),
        F.col("fetched_at").alias("version_time"),
        F.lit(1).alias("__rank_src"),
        F.lit(None).cast("string").alias("__tie"),
        F.col("page_offset").alias("__off"),
        F.col("record_index").alias("__idx"),
    )
    return lv.unionByName(fv)


_ORDER = ["version_time", "__rank_src", "__tie", "__off", "__idx"]


def _merge_versions(v: DataFrame) -> DataFrame:
    """Latest version per key over versions that carry a ``__count`` each."""
    return latest_per_key(v, _key_cols(), _ORDER, sum_as=("__count", "versions"))


def _public(cur: DataFrame) -> DataFrame:
    return cur.select(
        *[F.col(f"{KEY_PREFIX}{c}").alias(c) for c in DRUG_BUSINESS_KEY],
        *DRUG_VALUE_COLUMNS,
        "source",
        "version_time",
        F.col("versions").cast("bigint"),
    )


def current_versions(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Latest version per key over landed rows and feed records.

    Latest is the greatest time; ties between landed rows go to the larger
    record id, between feed records to the later (page, index), and between
    a landed row and a feed record to the feed record.
    """
    return _public(_merge_versions(_versions(landed, records).withColumn("__count", F.lit(1).cast("bigint"))))


def _snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the finished snapshots, in order (none for a new table)."""
    try:
        return sorted(r.snapshot for r in spark.read.parquet(f"{table_dir}/_snapshots").collect())
    except AnalysisException:
        return []


def upsert_versions(spark: SparkSession, table_dir: str, versions: DataFrame) -> DataFrame:
    """Merge ``versions`` (see :func:`_versions`) into the current table at ``table_dir``.

    The table is a series of snapshots (``snapshot=<n>``), each one row per
    key with its tie-break fields and version count.  The identities of the
    versions merged into each are kept beside it, so a delivery may be handed
    in again, alone or as part of a longer one: only versions not merged yet
    count.  Those are merged with the latest snapshot, never with the history,
    into the next one.  A snapshot counts once it is listed as finished, so
    nothing is half merged after a failure.  Returns the current rows.
    """
    done = _snapshots(spark, table_dir)
    identity = F.md5(F.to_json(F.struct("source", "version_time", "__tie", "__off", "__idx")))
    new = versions.withColumn("__id", identity)
    if done:
        merged = spark.read.parquet(*(f"{table_dir}/merged={n}" for n in done))
        new = new.join(merged, "__id", "left_anti")
    number = (done[-1] if done else 0) + 1
    pending = f"{table_dir}/pending={number}"
    new.write.mode("overwrite").parquet(pending)
    new = spark.read.schema(new.schema).parquet(pending)
    if not done or not new.isEmpty():
        rows = new.drop("__id").withColumn("__count", F.lit(1).cast("bigint"))
        if done:
            previous = spark.read.parquet(f"{table_dir}/snapshot={done[-1]}")
            rows = rows.unionByName(previous.withColumnRenamed("versions", "__count"))
        _merge_versions(rows).write.mode("overwrite").parquet(f"{table_dir}/snapshot={number}")
        new.select("__id").write.mode("overwrite").parquet(f"{table_dir}/merged={number}")
        spark.createDataFrame([(number,)], "snapshot bigint").write.mode("append").parquet(f"{table_dir}/_snapshots")
        done.append(number)
    return _public(spark.read.parquet(f"{table_dir}/snapshot={done[-1]}"))


def upsert_drug_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed feed and the fetched delivery into the current table.

    The current table lies under ``out_dir``.  Each month the job can be given
    all that has been landed and fetched so far, or only what is new: the
    result is the same, and a rerun changes nothing.
    """
    out_dir = out_dir or run_folder(spark, "upsert_drug_feed")
    versions = _versions(read_table(spark, data_dir, "medicare_data"), feed_records(spark, data_dir))
    return upsert_versions(spark, f"{out_dir}/current", versions)


def mark_changes(
    landed: DataFrame, rows_per_task: int = 1_000_000, max_buckets: int = 1024
) -> tuple[DataFrame, bool]:
    """Landed rows with ``__opens``: 1 when a row's values differ from the
    previous delivery of its key (or it is the key's first delivery).

    Also carries ``__first`` (first delivery of the key), the time bucket
    ``__b`` and the trimmed key columns.  The per-key row counts decide the
    plan: when no key holds more than ``rows_per_task`` rows, one window
    sorted per key does it; otherwise keys are cut into time buckets (see
    :func:`validity_history`).  Returns the rows and whether buckets were used.
    """
    keys = _key_cols()
    values = F.struct(*[F.col(c) for c in DRUG_VALUE_COLUMNS]).alias("__vals")
    k = with_business_key(landed).select(
        *keys, values, F.col(EXTRACTED_AT), F.col(RAW_ID), "tot_clms", "tot_drug_cst",
        F.unix_micros(EXTRACTED_AT).alias("__t"),
    )
    stats = k.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__lo"), F.max("__t").alias("__hi")
    )
    largest = stats.agg(F.max("__n")).first()[0] or 0
    if largest <= rows_per_task:
        w = Window.partitionBy(*keys).orderBy(EXTRACTED_AT, RAW_ID)
        prev = F.lag("__vals").over(w)
        flagged = k.withColumns(
            {
                "__b": F.lit(0).cast("bigint"),
                "__opens": (prev.isNull() | ~F.col("__vals").eqNullSafe(prev)).cast("bigint"),
                "__first": prev.isNull(),
            }
        )
        return flagged, False
    nb = F.least(F.lit(max_buckets), F.ceil(F.col("__n") / F.lit(rows_per_task)))
    bucket = F.when(nb <= 1, F.lit(0)).otherwise(
        F.least(nb - 1, F.floor((F.col("__t") - F.col("__lo")) * nb / (F.col("__hi") - F.col("__lo") + 1)))
    )
    rows = join_on_keys(k, stats, keys).withColumn("__b", bucket.cast("bigint"))

    # the last values of the previous non-empty bucket of the same key
    lasts = rows.groupBy(*keys, "__b").agg(F.max(F.struct(EXTRACTED_AT, RAW_ID, "__vals")).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy("__b")
    bounds = lasts.select(*keys, "__b", F.lag(F.col("__last.__vals")).over(wb).alias("__carry"))

    w = Window.partitionBy(*keys, "__b").orderBy(EXTRACTED_AT, RAW_ID)
    inside = rows.withColumn("__prev", F.lag("__vals").over(w)).withColumn("__rn", F.row_number().over(w))
    marked = join_on_keys(inside, bounds, keys + ["__b"])
    prev = F.when(F.col("__rn") == 1, F.col("__carry")).otherwise(F.col("__prev"))
    flagged = marked.withColumns(
        {
            "__opens": (prev.isNull() | ~F.col("__vals").eqNullSafe(prev)).cast("bigint"),
            "__first": prev.isNull(),
        }
    )
    return flagged, True


def validity_history(landed: DataFrame, rows_per_task: int = 1_000_000, max_buckets: int = 1024) -> DataFrame:
    """One row per version of each key, with its validity interval.

    Rows of a key are ordered by extraction time, then record id; a row
    whose 17 value columns differ from the previous row's opens a new
    version, otherwise it extends the current one.

    A key is cut into time buckets, about ``rows_per_task`` rows each, so a
    key delivered very often is ordered by many tasks: previous-row values
    and version counts are computed inside buckets, the last row of each
    bucket is carried to the next one through a small per-bucket table, and
    each version finds its successor by an equi-join on the version number.
    """
    keys = _key_cols()
    marked, bucketed = mark_changes(landed, rows_per_task, max_buckets)
    if not bucketed:
        return _history_of_small_keys(marked)
    w = Window.partitionBy(*keys, "__b").orderBy(EXTRACTED_AT, RAW_ID)
    wb = Window.partitionBy(*keys).orderBy("__b")
    running = marked.withColumn(
        "__run", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_bucket = marked.groupBy(*keys, "__b").agg(F.sum("__opens").alias("__opened"))
    offsets = per_bucket.select(
        *keys,
        "__b",
        F.coalesce(
            F.sum("__opened").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    numbered = join_on_keys(running, offsets, keys + ["__b"]).withColumn(
        "version_number", (F.col("__offset") + F.col("__run")).cast("bigint")
    )
    versions = numbered.groupBy(*keys, "version_number").agg(
        F.min(F.struct(EXTRACTED_AT, RAW_ID, "tot_clms", "tot_drug_cst")).alias("__first"),
        F.count(F.lit(1)).cast("bigint").alias("rows_in_version"),
    ).select(
        *keys,
        "version_number",
        "rows_in_version",
        F.col("__first.tot_clms").alias("tot_clms"),
        F.col("__first.tot_drug_cst").alias("tot_drug_cst"),
        F.col(f"__first.{EXTRACTED_AT}").alias("valid_from"),
    )
    successors = versions.select(
        *keys, (F.col("version_number") - 1).alias("version_number"), F.col("valid_from").alias("valid_to")
    )
    out = join_on_keys(versions, successors, keys + ["version_number"], "left")
    return out.select(
        *[F.col(f"{KEY_PREFIX}{c}").alias(c) for c in DRUG_BUSINESS_KEY],
        "tot_clms",
        "tot_drug_cst",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "rows_in_version",
        "version_number",
    )


def _history_of_small_keys(marked: DataFrame) -> DataFrame:
    """Versions when every key's deliveries fit one task: windows per key."""
    keys = _key_cols()
    w = Window.partitionBy(*keys).orderBy(EXTRACTED_AT, RAW_ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = marked.withColumn("version_number", F.sum("__opens").over(w).cast("bigint"))
    versions = numbered.groupBy(*keys, "version_number").agg(
        F.min(F.struct(EXTRACTED_AT, RAW_ID, "tot_clms", "tot_drug_cst")).alias("__v"),
        F.count(F.lit(1)).cast("bigint").alias("rows_in_version"),
    )
    wv = Window.partitionBy(*keys).orderBy("version_number")
    valid_from = F.col(f"__v.{EXTRACTED_AT}")
    out = versions.select(
        *[F.col(f"{KEY_PREFIX}{c}").alias(c) for c in DRUG_BUSINESS_KEY],
        F.col("__v.tot_clms").alias("tot_clms"),
        F.col("__v.tot_drug_cst").alias("tot_drug_cst"),
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(wv).alias("valid_to"),
        "rows_in_version",
        "version_number",
    )
    return out.select(
        *DRUG_BUSINESS_KEY,
        "tot_clms",
        "tot_drug_cst",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "rows_in_version",
        "version_number",
    )


def feed_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of extraction: rows delivered, new keys, revisions and resends.

    A row is a new key when it is the first delivery of its drug-geography
    record, a revision when its values differ from the previous delivery,
    and an unchanged resend otherwise.  Late backfills count in the month
    they were extracted.  Months follow the session time zone, which the
    jobs expect to be UTC.
    """
    m, _ = mark_changes(read_table(spark, data_dir, "medicare_data"))
    month = F.date_trunc("month", F.col(EXTRACTED_AT)).alias("delivery_month")
    return m.groupBy(month).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("__first")).cast("bigint").alias("new_keys"),
        F.count_if((F.col("__opens") == 1) & ~F.col("__first")).cast("bigint").alias("revisions"),
        F.count_if(F.col("__opens") == 0).cast("bigint").alias("unchanged"),
    )


def drug_record_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the validity history of every drug-geography record."""
    out_dir = out_dir or run_folder(spark, "drug_record_history")
    validity_history(read_table(spark, data_dir, "medicare_data")).write.mode("overwrite").parquet(
        f"{out_dir}/history"
    )
    return spark.read.parquet(f"{out_dir}/history")


def read_drug_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the fetched feed delivery, one per feed record."""
    return feed_records(spark, data_dir).drop("fetched_at")
