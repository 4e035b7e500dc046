"""JSON exports: records under a declared schema, and nested arrays flattened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYOUTS = ("lines", "array")


def read_json_records(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str, layout: str
) -> DataFrame:
    """Read JSON files into typed columns under a user schema (never inferred).

    ``layout`` is required: ``lines`` for JSON Lines (one record per line,
    files split across tasks) or ``array`` for files holding one JSON array
    of records (each file is read by one task, so prefer many files).
    Reading an array file as lines would silently produce empty rows.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("multiLine", layout == "array")
    return reader.json(paths if isinstance(paths, str) else list(paths))


def flatten_records(df: DataFrame, col: str, schema: T.ArrayType | str | None = None, index_col: str | None = None) -> DataFrame:
    """One row per element of the array of records ``col``, one column per field.

    If ``col`` holds JSON text, ``schema`` (an array of structs) parses it
    first.  The other columns of ``df`` are kept; with ``index_col`` the
    1-based position of the element is added.  Rows whose array is NULL or
    empty produce no rows.
    """
    arr = F.from_json(F.col(col), schema) if schema is not None else F.col(col)
    keep = [c for c in df.columns if c != col]
    if index_col:
        exploded = df.select(*keep, F.posexplode(arr).alias("__pos", "__rec"))
        return exploded.select(*keep, (F.col("__pos") + 1).cast("bigint").alias(index_col), "__rec.*")
    return df.select(*keep, F.inline(arr))


def export_lines(text: DataFrame) -> DataFrame:
    """Lines read as ``value`` with the file, and the part of it, that they are in.

    An export may lie in several files of a folder ``file_name=<name>``.
    """
    folder = F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/[^/]*$", 1)
    name = F.when(folder != "", folder).otherwise(F.col("_metadata.file_name"))
    return text.select(name.alias("file_name"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_number (from 1) and line of :func:`export_lines`.

    A task numbers the lines of its part of a file.  Only how many lines each
    part has is gathered, from which the numbers in later parts follow.
    """
    rows = lines.withColumn("id", F.monotonically_increasing_id())
    parts = rows.groupBy("file_name", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(starts, "part").select("file_name", (F.col("id") + F.col("shift")).alias("line_number"), "line")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Numbered lines of text exports, large files split across tasks.

    Records are parsed from the lines afterwards, so that unreadable ones can
    be traced to their place.
    """
    return number_lines(export_lines(spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))))
