"""Jobs that run the declared data tests over the staging models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.operators.quality import (
    ACCEPTED_RANGE,
    NOT_NULL,
    UNIQUE,
    Check,
    null_violations,
    quality_report,
    range_violations,
    tag_failures,
    unique_violations,
)
from carestage.plans import staging
from carestage.schemas import RAW_ID
from carestage.session import run_folder
from carestage.sources.catalog import land_raw, register_raw
from carestage.sources.tables import read_table, table_path

P, D, H = staging.PRESCRIPTIONS_VIEW, staging.DISEASE_CODES_VIEW, staging.HOSPITALS_VIEW

# The ten declared tests of the staging models.
STAGING_CHECKS = (
    Check(P, "brnd_name", NOT_NULL),
    Check(P, "gnrc_name", NOT_NULL),
    Check(D, "icd_code", UNIQUE),
    Check(D, "disease_title", NOT_NULL),
    Check(D, "chapter_number", ACCEPTED_RANGE, 1, 26),
    Check(D, "hierarchy_depth", ACCEPTED_RANGE, 1, 8),
    Check(H, "provider_id", NOT_NULL),
    Check(H, "provider_id", UNIQUE),
    Check(H, "hospital_name", NOT_NULL),
    Check(H, "hospital_overall_rating", ACCEPTED_RANGE, 1, 5),
)


class StagingChecksFailed(RuntimeError):
    """Raised after the report is written when any data test failed."""


def staged_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three staging models over the tables of ``data_dir``."""
    return {
        P: staging.staged_prescriptions(spark, data_dir),
        D: staging.staged_disease_codes(spark, data_dir),
        H: staging.staged_hospitals(spark, data_dir),
    }


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten data tests: failures per test and whether it passed."""
    return quality_report(staged_models(spark, data_dir), STAGING_CHECKS)


def null_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row breaking a not-null test."""
    return null_violations(staged_models(spark, data_dir), STAGING_CHECKS)


def unique_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated value breaking a uniqueness test, with its row count."""
    return unique_violations(staged_models(spark, data_dir), STAGING_CHECKS)


def range_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row outside the accepted range of a range test."""
    return range_violations(staged_models(spark, data_dir), STAGING_CHECKS)


def quarantine_staged_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each model into a clean table and a quarantine table.

    Writes ``clean/<model>`` (passing staged rows) and ``quarantine``
    (model, row id, failed check tags) under ``out_dir`` and returns the
    quarantine table.
    """
    out_dir = out_dir or run_folder(spark, "quarantine_staged_rows")
    quarantined, cached = [], []
    for model, df in staged_models(spark, data_dir).items():
        tagged = tag_failures(df, model, STAGING_CHECKS).persist()
        tagged.where(F.size("failed_checks") == 0).drop("failed_checks").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/clean/{model}")
        quarantined.append(
            tagged.where(F.size("failed_checks") > 0).select(
                F.lit(model).alias("model"), F.col(RAW_ID), "failed_checks"
            )
        )
        cached.append(tagged)
    reduce(DataFrame.unionByName, quarantined).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    for df in cached:
        df.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables, publish the views, append, and count again.

    Shows that a published view stores no rows: after every raw row is
    appended a second time, each view returns twice as many rows.
    """
    counts = []
    for view, table in staging.MODEL_SOURCES.items():
        land_raw(read_table(spark, data_dir, table), table, mode="overwrite")
        before = staging.publish_model(spark, view).count()
        land_raw(read_table(spark, data_dir, table), table, mode="append")
        after = spark.table(view).count()
        counts.append((view, before, after))
    return spark.createDataFrame(counts, "view_name string, rows_before bigint, rows_after bigint")


def build_and_test_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Publish the three staging views, run the ten tests, write the report.

    The report is written in full before anything is judged.  With
    ``raise_on_failure`` a failing test raises :class:`StagingChecksFailed`
    afterwards (the command-line entry point turns that into an exit code).
    """
    out_dir = out_dir or run_folder(spark, "build_and_test_staging")
    views = {}
    for view, table in staging.MODEL_SOURCES.items():
        register_raw(spark, table, table_path(data_dir, table))
        views[view] = staging.publish_model(spark, view)
    quality_report(views, STAGING_CHECKS).write.mode("overwrite").parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    if raise_on_failure:
        failed = report.where(~F.col("passed")).select("model", "column_name", "check_name").collect()
        if failed:
            names = ", ".join(f"{r.model}.{r.column_name}:{r.check_name}" for r in failed)
            raise StagingChecksFailed(f"data tests failed: {names}")
    return report


def _id_fingerprint(df: DataFrame) -> list[F.Column]:
    """Row count and two salted hash sums of the record ids: a multiset fingerprint.

    Sums do not depend on row order, so the fingerprint is computed in one
    scan with map-side partial sums; two independent 64-bit hashes make a
    false match practically impossible (about 2^-128).
    """
    rid = F.col(RAW_ID)
    return [
        F.count(F.lit(1)).cast("bigint"),
        F.sum(F.xxhash64(F.lit("a"), rid).cast("decimal(38,0)")),
        F.sum(F.xxhash64(F.lit("b"), rid).cast("decimal(38,0)")),
    ]


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model keeps exactly one output row per raw row.

    Each side is reduced to a fingerprint of its record ids (row count and
    hash sums) in a single scan without a shuffle; the model's ids match the
    raw ids when the fingerprints are equal.
    """
    parts = []
    for view, table in staging.MODEL_SOURCES.items():
        raw = read_table(spark, data_dir, table)
        stg = staging.MODELS[view](raw)
        sides = raw.agg(*[c.alias(f"f{i}") for i, c in enumerate(_id_fingerprint(raw))]).withColumn(
            "side", F.lit("raw")
        ).unionByName(
            stg.agg(*[c.alias(f"f{i}") for i, c in enumerate(_id_fingerprint(stg))]).withColumn("side", F.lit("staged"))
        )
        pick = {
            (side, i): F.max(F.when(F.col("side") == side, F.col(f"f{i}")))
            for side in ("raw", "staged")
            for i in range(3)
        }
        ids_match = (
            (pick[("raw", 0)] == pick[("staged", 0)])
            & pick[("raw", 1)].eqNullSafe(pick[("staged", 1)])
            & pick[("raw", 2)].eqNullSafe(pick[("staged", 2)])
        )
        parts.append(
            sides.agg(
                pick[("raw", 0)].alias("raw_rows"),
                pick[("staged", 0)].alias("staged_rows"),
                ids_match.alias("audit_ids_matched"),
            ).select(F.lit(view).alias("model"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("matched", (F.col("raw_rows") == F.col("staged_rows")) & F.col("audit_ids_matched"))
