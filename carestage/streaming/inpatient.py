"""Continuous ingest of inpatient export files.

Arriving files are split into lines, numbered by position, and parsed and
flattened with the same rules as the batch job; a large file is read by many
tasks.  Each micro-batch writes its flat rows and its quarantined lines into
its own ``batch=<id>`` folders, overwritten if the batch is replayed, so a
restart neither loses nor repeats a file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestage.plans.inpatient import FLAT_COLUMNS, flatten_lines, quarantine_lines
from carestage.sources.json_records import export_lines, number_lines
from carestage.streaming.feed import BATCH, run_until_done


def ingest_inpatient_stream(spark: SparkSession, landing: str, state_dir: str) -> None:
    """Parse, flatten and quarantine the export files in ``landing`` as they arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch)
        flatten_lines(lines).write.mode("overwrite").parquet(f"{state_dir}/flat/{BATCH}={batch_id}")
        quarantine_lines(lines).write.mode("overwrite").parquet(f"{state_dir}/quarantine/{BATCH}={batch_id}")

    text = spark.readStream.option("lineSep", "\n").text(landing)
    run_until_done(export_lines(text).writeStream.foreachBatch(write_batch), f"{state_dir}/_checkpoint")


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """All flat rows written so far."""
    return spark.read.parquet(f"{state_dir}/flat").select(*FLAT_COLUMNS)
