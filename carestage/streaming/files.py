"""Restartable file ingestion: new files in a folder appended to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestage.streaming.feed import run_until_done


def sync_new_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    file_format: str = "json",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Append the rows of files arriving in ``path`` to the Parquet table at ``target``.

    Files are read with the declared ``schema``; the checkpoint records which
    files were processed, and the file sink commits each batch exactly once,
    so running it again after new files arrive appends only those, and a
    run with no new files appends nothing.  Processes what is available,
    then stops.  Returns the target table.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    rows = reader.load(path)
    if transform is not None:
        rows = transform(rows)
    run_until_done(rows.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.parquet(target)
