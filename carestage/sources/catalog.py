"""The raw namespace and the staging views.

Raw tables live in the catalog database ``raw``; staging models are views
named after the model (``stg_medicare_data`` ...).  A view stores no rows:
it is the staging plan over the raw table, evaluated on every read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.functions import repeatable_uuid
from carestage.schemas import EXTRACTED_AT, RAW_ID
from carestage.session import app_root, run_folder

RAW_DB = "raw"


def ensure_raw_namespace(spark: SparkSession) -> str:
    """Create the ``raw`` database (located under the checkpoint root)."""
    location = f"{app_root(spark)}/catalog/{RAW_DB}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RAW_DB} LOCATION '{location}'")
    return RAW_DB


def raw_name(table: str) -> str:
    return f"{RAW_DB}.{table}"


def stamp_audit(
    df: DataFrame,
    extracted_at: datetime | str,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add a record id and the extraction time as the first two columns.

    Without ``id_cols`` each record gets a random UUID.  With ``id_cols``
    the id is a UUID-shaped MD5 of those columns, so a rerun (or a retried
    task) stamps the same ids; the columns must identify a record.
    """
    if id_cols:
        rid = repeatable_uuid(*id_cols)
    else:
        rid = F.expr("uuid()")
    ts = F.lit(extracted_at).cast("timestamp")
    rest = [F.col(c) for c in df.columns if c not in (RAW_ID, EXTRACTED_AT)]
    return df.select(rid.alias(RAW_ID), ts.alias(EXTRACTED_AT), *rest)


def land_raw(df: DataFrame, table: str, mode: str = "overwrite", folder: str | None = None) -> str:
    """Write ``df`` as table ``raw.<table>`` (``overwrite`` or ``append``).

    An append to an existing table inserts by column name; an overwrite
    replaces the table's rows, so a rerun never doubles them.

    The files lie in ``folder``/``table``, where later applications find them
    (see :func:`open_raw`), or in a new folder of this application.  The
    catalog only points at them: registering other files under the name, or
    dropping it, deletes none.
    """
    spark = df.sparkSession
    ensure_raw_namespace(spark)
    name = raw_name(table)
    if mode == "append" and spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*target_cols).write.insertInto(name)
    else:
        path = f"{folder or run_folder(spark, 'raw')}/{table}"
        df.write.mode(mode).parquet(path)
        register_raw(spark, table, path)
    refresh_dependents(spark, table)
    return name


def open_raw(spark: SparkSession, table: str, folder: str) -> bool:
    """Register ``raw.<table>`` if it was landed in ``folder`` before; say whether it was."""
    path = f"{folder.rstrip('/')}/{table}"
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    register_raw(spark, table, path)
    return True


def register_raw(spark: SparkSession, table: str, path: str) -> str:
    """Register landed files at ``path`` as table ``raw.<table>``.

    The table is external: the catalog points at the files, nothing is
    copied, and dropping the registration never deletes them.
    """
    ensure_raw_namespace(spark)
    name = raw_name(table)
    if spark.catalog.tableExists(name) and _location(spark, name) == _qualified(spark, path):
        spark.catalog.refreshTable(name)
        return name
    _unregister(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def register_pieces(spark: SparkSession, table: str, folder: str, pieces: Sequence[str]) -> str:
    """Register the files in several subfolders of ``folder`` as ``raw.<table>``."""
    ensure_raw_namespace(spark)
    name = raw_name(table)
    _unregister(spark, name)
    spark.sql(f"CREATE VIEW {name} AS SELECT * FROM parquet.`{folder}/{{{','.join(pieces)}}}`")
    return name


def _unregister(spark: SparkSession, name: str) -> None:
    """Forget what ``name`` stands for; its files stay."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}")


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the catalog records it (with a scheme)."""
    return path.rstrip("/") if "://" in path or path.startswith("file:") else f"file:{path.rstrip('/')}"


def scan_source(spark: SparkSession, table: str) -> DataFrame:
    """Scan a raw table by its logical name."""
    return spark.table(raw_name(table))


_VIEWS_OVER: dict[str, set[str]] = {}


def publish_view(df: DataFrame, name: str, source_table: str | None = None) -> DataFrame:
    """Publish ``df`` as temporary view ``name`` and return a scan of it.

    When ``source_table`` names the raw table under the view, later loads
    through :func:`land_raw` refresh the view so it shows appended rows.
    """
    df.createOrReplaceTempView(name)
    if source_table:
        _VIEWS_OVER.setdefault(source_table, set()).add(name)
    return df.sparkSession.table(name)


def refresh_dependents(spark: SparkSession, table: str) -> None:
    """Refresh a raw table and every view published over it."""
    name = raw_name(table)
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    for view in _VIEWS_OVER.get(table, ()):
        if spark.catalog.tableExists(view):
            spark.catalog.refreshTable(view)
