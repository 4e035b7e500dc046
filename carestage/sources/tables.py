"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A pattern that matches only ``path``, for streams over a table's files.

    A file stream takes a plain path for a folder and fails on a single file;
    a pattern may lead to either.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
