"""Folders for the files that corpus jobs write themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from carestage.session import run_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder, seen by all executors, for files that a job writes itself."""
    return f"{run_folder(spark, 'corpus')}/{name}-{uuid.uuid4().hex[:8]}"
