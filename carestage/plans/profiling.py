"""Profiles of the landed raw tables: what cleaning has to deal with.

Plain counts of all columns of a table come from one aggregation without a
shuffle of rows.  For distinct values, cells are unpivoted into (column, hash)
rows, so that one shuffle serves every column.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestage import functions as cf
from carestage.plans.staging import DRUG_DOUBLE_MEASURES, DRUG_FLAGS, DRUG_INTEGER_MEASURES, HOSPITAL_FLAGS, ICD_FLAGS
from carestage.schemas import AUDIT_TYPES, EXTRACTED_AT, HOSPITAL_COUNT_COLUMNS, RAW_TABLES
from carestage.sources.tables import read_table

PROFILED_TABLES = (
    "medicare_data",
    "drug_api_pages",
    "icd_11",
    "hospital_general_info",
    "outpatient_charges_2011",
    "outpatient_charges_2012",
    "outpatient_charges_2013",
    "inpatient_files",
)
FRESHNESS_TABLES = ("medicare_data", "icd_11", "hospital_general_info")


class RawSchemaError(ValueError):
    """A landed table lacks a declared column or has it with another type."""


def _texts(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`").cast("string") for c in df.columns]


def _counts(df: DataFrame, first_id: int) -> DataFrame:
    """Rows, NULLs, blanks and longest text of each column of one table."""
    entries = [
        F.struct(
            F.lit(first_id + i).alias("column_id"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(value).alias("filled"),
            F.count_if(cf.is_blank_ascii(value)).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        )
        for i, value in enumerate(_texts(df))
    ]
    return df.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def _digests(df: DataFrame, first_id: int) -> DataFrame:
    """One row per filled cell: the column's id and 128 bits of hashes."""
    entries = [F.struct(F.lit(first_id + i).alias("column_id"), F.xxhash64(F.lit(1), v).alias("h1"), F.xxhash64(F.lit(2), v).alias("h2"), v.isNotNull().alias("filled")) for i, v in enumerate(_texts(df))]
    return df.select(F.inline(F.array(*entries))).where("filled").drop("filled")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest text per column.

    Only distinct values need a shuffle.  For these, cells become rows of a
    column number and two hashes, so long texts such as page bodies never
    travel; the columns' names are attached to the small result.
    """
    names, counts, digests = [], [], []
    for table, df in tables.items():
        counts.append(_counts(df, len(names)))
        digests.append(_digests(df, len(names)))
        names += [(table, f.name, isinstance(f.dataType, T.StringType)) for f in df.schema.fields]
    distinct = reduce(DataFrame.unionByName, digests).distinct().groupBy("column_id").agg(F.count("*").alias("distinct_count"))
    per_column = reduce(DataFrame.unionByName, counts).withColumn("null_count", F.col("row_count") - F.col("filled")).join(distinct, "column_id", "left")
    spark = next(iter(tables.values())).sparkSession
    catalog = spark.createDataFrame(
        [(i, t, c, s) for i, (t, c, s) in enumerate(names)],
        "column_id int, table_name string, column_name string, is_string boolean",
    )
    out = catalog.join(per_column, "column_id", "left")
    return out.select(
        "table_name",
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.when(F.col("is_string"), F.coalesce("blank_count", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(F.col("is_string"), F.col("max_length")).cast("bigint").alias("max_length"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every landed raw table."""
    return profile_columns({t: read_table(spark, data_dir, t) for t in PROFILED_TABLES})


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | str = "2025-02-01T00:00:00Z", stale_hours: int = 744
) -> DataFrame:
    """Last extraction per raw table and how stale it is at ``as_of`` (UTC)."""
    parts = []
    for t in FRESHNESS_TABLES:
        ts = read_table(spark, data_dir, t).select(F.col(EXTRACTED_AT).alias("ts"))
        # the latest extraction is one scalar; the second pass counts the last day
        last = ts.agg(F.max("ts")).first()[0]
        window_start = F.lit(last).cast("timestamp") - F.expr("INTERVAL 24 HOURS")
        in_last_day = (F.col("ts") >= window_start) & (F.col("ts") <= F.lit(last).cast("timestamp"))
        parts.append(
            ts.agg(
                F.min("ts").alias("first_extracted_at"),
                F.max("ts").alias("last_extracted_at"),
                F.count_if(in_last_day).alias("rows_last_day"),
            ).select(F.lit(t).alias("table_name"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    as_of_ts = F.lit(as_of).cast("timestamp")
    hours = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_extracted_at")) / F.lit(3_600_000_000))
    return out.select(
        "table_name",
        "first_extracted_at",
        "last_extracted_at",
        F.col("rows_last_day").cast("bigint"),
        hours.cast("bigint").alias("hours_stale"),
        (hours > stale_hours).alias("stale"),
    )


def _flag_specs():
    """(table, raw column, decoder) for every flag the staging models read."""
    specs = [("medicare_data", raw, lambda c: cf.decode_flag(c, "Y", "N")) for raw, _ in DRUG_FLAGS]
    specs += [("icd_11", raw, lambda c: cf.decode_flag(c, "TRUE", "FALSE")) for raw, _ in ICD_FLAGS]
    specs.append(("hospital_general_info", HOSPITAL_FLAGS[0][0], lambda c: cf.flag_equals(c, "Yes")))
    specs.append(("hospital_general_info", HOSPITAL_FLAGS[1][0], cf.flag_present))
    return specs


def flag_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw flag token, how often it occurs, and what staging decodes it to."""
    parts = []
    for table in ("medicare_data", "icd_11", "hospital_general_info"):
        specs = [s for s in _flag_specs() if s[0] == table]
        df = read_table(spark, data_dir, table)
        entries = [
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("token"), dec(F.col(col)).alias("decoded"))
            for _, col, dec in specs
        ]
        long = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))
        parts.append(
            long.groupBy("table_name", "column_name", "token").agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"), F.first("decoded").alias("decoded")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _numeric_specs():
    specs = [("medicare_data", c, cf.parse_integer) for c in DRUG_INTEGER_MEASURES]
    specs += [("medicare_data", c, cf.parse_double) for c in DRUG_DOUBLE_MEASURES]
    specs += [("icd_11", c, cf.parse_integer) for c in ("CHAPTERNO", "DEPTHINKIND")]
    specs.append(("hospital_general_info", "HOSPITAL_OVERALL_RATING", cf.parse_integer))
    specs += [("hospital_general_info", raw, cf.parse_integer) for raw, _ in HOSPITAL_COUNT_COLUMNS]
    return specs


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank numeric texts that staging turns into NULL, per column and token."""
    parts = []
    for table in ("medicare_data", "icd_11", "hospital_general_info"):
        specs = [s for s in _numeric_specs() if s[0] == table]
        df = read_table(spark, data_dir, table)
        entries = [
            F.struct(
                F.lit(col).alias("column_name"),
                F.col(col).alias("token"),
                (F.col(col).isNotNull() & ~cf.is_blank_ascii(col) & parse(F.col(col)).isNull()).alias("failed"),
            )
            for _, col, parse in specs
        ]
        long = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries))).where("failed")
        parts.append(
            long.groupBy("table_name", "column_name", "token").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        )
    return reduce(DataFrame.unionByName, parts)


def _declared(table: str) -> list[tuple[str, T.DataType]]:
    return [(n, t) for n, t in AUDIT_TYPES.items()] + [(c, T.StringType()) for c in RAW_TABLES[table]]


def schema_report(df: DataFrame, table: str) -> list[tuple[str, str, bool, bool | None, bool]]:
    """Rows of the schema check for one table (metadata only, no data read)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    declared = _declared(table)
    for name, typ in declared:
        present = name in actual
        rows.append((table, name, present, present and actual[name] == typ, True))
    names = {n for n, _ in declared}
    rows += [(table, n, True, None, False) for n in actual if n not in names]
    return rows


def require_raw_schema(df: DataFrame, table: str) -> DataFrame:
    """Raise :class:`RawSchemaError` unless every declared column is present and typed."""
    bad = [r[1] for r in schema_report(df, table) if r[4] and not r[3]]
    if bad:
        raise RawSchemaError(f"raw table {table}: missing or mistyped columns {bad}")
    return df


def raw_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and extra columns of each raw table: present, typed as declared."""
    rows = []
    for table in RAW_TABLES:
        rows += schema_report(read_table(spark, data_dir, table), table)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, type_ok boolean, declared boolean"
    )

