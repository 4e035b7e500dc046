"""Landing jobs: sheets, database tables and JSON exports into the raw layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.plans import staging
from carestage.plans.profiling import require_raw_schema
from carestage.schemas import AUDIT_COLUMNS, HOSPITAL_COLUMNS, ICD_COLUMNS, OUTPATIENT_COLUMNS
from carestage.sources.catalog import land_raw, raw_name, stamp_audit
from carestage.sources.sheets import read_sheet

# Header names of the disease code export -> raw column names.
ICD_HEADER_NAMES = {
    "PRIMARY TABULATION": "PRIMARY_TABULATION",
    "FOUNDATION URI": "FOUNDATION_URI",
    "LINEARIZATION URI": "LINEARIZATION_URI",
}


def ingest_sheet(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    columns: Sequence[str],
    extracted_at: datetime | str,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read a sheet export, stamp audit columns and land it as ``raw.<table>``."""
    sheet = read_sheet(spark, paths, columns=columns, rename=rename)
    stamped = stamp_audit(sheet, extracted_at)
    land_raw(stamped, table, mode="overwrite")
    return require_raw_schema(spark.table(raw_name(table)), table)


def _stage_business(spark: SparkSession, view: str) -> DataFrame:
    staged = staging.publish_model(spark, view)
    return staged.drop(*AUDIT_COLUMNS)


def ingest_hospital_sheet(
    spark: SparkSession, paths: str | Sequence[str], extracted_at: datetime | str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Land the hospital sheet export and return its staged business columns."""
    ingest_sheet(spark, paths, "hospital_general_info", HOSPITAL_COLUMNS, extracted_at)
    return _stage_business(spark, staging.HOSPITALS_VIEW)


def ingest_disease_code_sheet(
    spark: SparkSession, paths: str | Sequence[str], extracted_at: datetime | str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Land the disease code export (header names with spaces) and stage it."""
    ingest_sheet(spark, paths, "icd_11", ICD_COLUMNS, extracted_at, rename=ICD_HEADER_NAMES)
    return _stage_business(spark, staging.DISEASE_CODES_VIEW)


def replicate_tables(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    tables: Iterable[str],
    extracted_at: datetime | str | None = None,
    columns: Sequence[tuple[str, object]] = OUTPATIENT_COLUMNS,
) -> DataFrame:
    """Replicate source tables into the raw layer, replacing earlier loads.

    ``read(table)`` returns one source table (for a database,
    :func:`carestage.sources.database.read_database` split into ranges).
    Each table is stamped and landed as ``raw.<table>`` with ``overwrite``,
    so a rerun replaces rather than doubles.  Returns the landed business
    rows labelled with ``source_table``, typed as ``columns`` (name, type);
    a column a table lacks is NULL.
    """
    landed = []
    names = [n for n, _ in columns]
    for t in tables:
        src = read(t)
        land_raw(stamp_audit(src, extracted_at or F.current_timestamp()), t, mode="overwrite")
        back = spark.table(raw_name(t))
        typed = [
            (F.col(n) if n in back.columns else F.lit(None)).cast(typ).alias(n) for n, typ in columns
        ]
        landed.append(back.select(F.lit(t).alias("source_table"), *typed))
    return reduce(DataFrame.unionByName, landed).select("source_table", *names)
