"""Spreadsheet exports (CSV with a header row)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheet(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV exports with a header row, every cell as text.

    Types are never inferred, so ``010001`` keeps its zero; cells keep
    their surrounding white space; an empty cell, quoted or not, is NULL.
    Columns are bound by header name (``rename`` maps header names such as
    ``PRIMARY TABULATION`` to raw column names), then ``columns`` are
    selected by name, so a reordered export still lands correctly.  Quoted
    cells may hold line breaks; without ``multiline`` they may not, and
    large files split across tasks.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if columns:
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    return df


def write_sheet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, every field quoted, white space kept."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
