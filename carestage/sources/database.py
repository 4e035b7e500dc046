"""Relational tables read over JDBC in parallel ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of ``split_by``.

    The bounds come from one ``MIN``/``MAX`` query run in the database.
    Spark's range split puts values below the first bound and NULLs in the
    first range and values above the last bound in the last one, so no row
    is lost at the edges.  Credentials travel in ``properties`` and never
    appear in the plan.
    """
    props = dict(properties or {})
    if not split_by:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(
        url,
        table,
        column=split_by,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=props,
    )
