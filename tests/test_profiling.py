"""Raw schema checks: declared columns present and typed, extras reported."""

import pytest
from pyspark.sql import functions as F

from carestage.plans import profiling
from carestage.schemas import RAW_TABLES


def test_declared_columns_all_present(spark, sf001):
    rows = profiling.raw_schema_validation(spark, sf001).collect()
    declared = [r for r in rows if r.declared]
    assert len(declared) == sum(len(c) + 2 for c in RAW_TABLES.values())
    assert all(r.present and r.type_ok for r in declared)
    assert {(r.table_name, r.column_name) for r in rows if not r.declared} == set()


def test_missing_and_mistyped_columns_stop_staging(spark, sf001):
    from carestage.sources.tables import read_table

    df = read_table(spark, sf001, "icd_11").drop("TITLE").withColumn("ISLEAF", F.lit(1))
    report = {r[1]: r for r in profiling.schema_report(df.withColumn("EXTRA", F.lit("x")), "icd_11")}
    assert report["TITLE"][2] is False and report["ISLEAF"][3] is False
    assert report["EXTRA"][4] is False and report["EXTRA"][3] is None
    with pytest.raises(profiling.RawSchemaError):
        profiling.require_raw_schema(df, "icd_11")
