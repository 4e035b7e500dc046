"""Declared data tests over DataFrames.

Semantics: ``not_null`` fails on NULL only (``''`` passes); ``unique``
ignores NULLs and fails once per repeated value; ``accepted_range`` has
inclusive bounds and lets NULL pass.  A check passes with zero failures.

Row-wise checks of one model are fused into a single aggregation (one scan,
partial aggregation before the shuffle).  Uniqueness is a ``groupBy`` on
the checked column, so a value carried by a third of all rows is combined
map-side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestage.schemas import RAW_ID

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_RANGE = "accepted_range"


@dataclass(frozen=True)
class Check:
    """One declared test: ``check`` on ``column`` of ``model``."""

    model: str
    column: str
    check: str
    min_value: int | None = None
    max_value: int | None = None

    @property
    def tag(self) -> str:
        return f"{self.column}:{self.check}"

    def row_fails(self) -> Column:
        """Row-level failure condition for not-null and range checks."""
        c = F.col(self.column)
        if self.check == NOT_NULL:
            return c.isNull()
        if self.check == ACCEPTED_RANGE:
            return c.isNotNull() & ((c < F.lit(self.min_value)) | (c > F.lit(self.max_value)))
        raise ValueError(f"{self.check} is not a row-level check")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each repeated non-NULL value of ``col`` with its row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_range(df: DataFrame, col: str, min_value, max_value) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``[min_value, max_value]``."""
    return df.where(Check("", col, ACCEPTED_RANGE, min_value, max_value).row_fails())


def _report_schema_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.check).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed.

    Row-wise checks of a model share one scan and one aggregation; each
    uniqueness check is one more aggregation.  The report rows are the only
    data that ever leaves the executors.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    for model, df in tables.items():
        row_checks = [c for c in checks if c.model == model and c.check != UNIQUE]
        if row_checks:
            agg = df.agg(
                F.array(
                    *[_report_schema_row(c, F.count_if(c.row_fails())) for c in row_checks]
                ).alias("r")
            )
            parts.append(agg.select(F.inline("r")))
        for c in checks:
            if c.model == model and c.check == UNIQUE:
                dup = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("n"))
                parts.append(dup.select(F.inline(F.array(_report_schema_row(c, F.col("n"))))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def null_violations(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per (not-null check, failing row): model, column_name, row id."""
    parts = [
        tables[c.model]
        .where(c.row_fails())
        .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), F.col(RAW_ID))
        for c in checks
        if c.check == NOT_NULL
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_violations(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per (unique check, repeated value) with its row count."""
    parts = [
        check_unique(tables[c.model], c.column).select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("row_count").cast("bigint"),
        )
        for c in checks
        if c.check == UNIQUE
    ]
    return reduce(DataFrame.unionByName, parts)


def range_violations(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per (range check, failing row) with the out-of-range value."""
    parts = [
        tables[c.model]
        .where(c.row_fails())
        .select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column_name"),
            F.col(RAW_ID),
            F.col(c.column).cast("bigint").alias("value"),
        )
        for c in checks
        if c.check == ACCEPTED_RANGE
    ]
    return reduce(DataFrame.unionByName, parts)


def tag_failures(df: DataFrame, model: str, checks: Iterable[Check]) -> DataFrame:
    """Add ``failed_checks``: sorted ``column:check`` tags each row fails.

    A uniqueness failure marks every row carrying a repeated value: the
    repeated values are found by an aggregation and joined back, so no
    group of equal values is ever collected into one task.
    """
    checks = [c for c in checks if c.model == model]
    tagged = df
    tags: list[Column] = []
    for i, c in enumerate(checks):
        if c.check == UNIQUE:
            flag = f"__dup_{i}"
            dups = check_unique(df, c.column).select(
                F.col("value").alias(f"__v_{i}"), F.lit(True).alias(flag)
            )
            tagged = tagged.join(dups, tagged[c.column] == dups[f"__v_{i}"], "left").drop(f"__v_{i}")
            tags.append(F.when(F.col(flag), F.lit(c.tag)))
        else:
            tags.append(F.when(c.row_fails(), F.lit(c.tag)))
    failed = F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    out = tagged.withColumn("failed_checks", failed)
    return out.drop(*[c for c in out.columns if c.startswith("__dup_")])
