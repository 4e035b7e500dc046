"""Find equal documents with a stream whose keyed state never expires.

The state, kept on disk by RocksDB and checkpointed to shared storage, holds
for each text digest the smallest doc_id seen, where that row's content lies
(file and row number) and how many rows carry the digest.  A later run with
the same state folder reads only files that are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.shared import new_folder
from carestage.session import keep
from carestage.sources.tables import stream_path, table_path

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """NULL becomes empty; every run of white space becomes one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _rows(documents: DataFrame) -> DataFrame:
    """doc_id, place in the files, normalised text and its digest of each row."""
    text = normalised(F.col("text"))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
        text.alias("content"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def update_digest_state(spark: SparkSession, path: str, state: str) -> None:
    """Fold the files at ``path`` that ``state`` has not seen into the keyed state."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # many small stores: don't reserve disk for each in advance
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(path).schema
    # NULL ids come last: a row that has an id stays rather than one without
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place"))
    (
        _rows(session.readStream.schema(schema).parquet(stream_path(path)))
        .groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("n"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .format("noop")
        .start()
        .awaitTermination()
    )


def digest_state(spark: SparkSession, state: str) -> DataFrame:
    """The keyed state as a table: digest, keep_id, keep_place, group_size."""
    rows = spark.read.format("statestore").load(state)
    first, n = (F.col("value")[f] for f in rows.schema["value"].dataType.names)
    return rows.select(F.col("key")["digest"].alias("digest"), first["doc_id"].alias("keep_id"), first["place"].alias("keep_place"), n.alias("group_size"))


def exact_duplicates(spark: SparkSession, path: str, state: str) -> DataFrame:
    """Say for each row of the Parquet table at ``path`` which equal row stays.

    Texts are equal when :func:`normalised` makes them identical; NULL counts
    as empty, and all empty texts are equal.  The row with the smallest doc_id
    stays, and of rows that repeat that doc_id the first in the files.  Where
    a digest was seen more than once, the whole text is compared with that of
    the row that stays; different texts under one digest end the job.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    """
    update_digest_state(spark, path, state)
    rows = _rows(spark.read.parquet(path))
    known = rows.join(digest_state(spark, state), "digest").withColumn("kept", F.col("place") == F.col("keep_place"))
    result = keep(known.select("doc_id", "keep_id", "group_size", "kept", "digest", F.when(F.col("group_size") > 1, F.col("content")).alias("content")), "digests")
    repeated = result.where("group_size > 1")
    stays = repeated.where("kept").select("digest", F.col("content").alias("kept_content"))
    same = F.when(F.col("content") == F.col("kept_content"), F.col("group_size")).otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")))
    checked = repeated.join(stays, "digest").withColumn("group_size", same)
    out = ("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
    return result.where("group_size = 1").select(*out).unionByName(checked.select(*out))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document: the equal document that stays, the number of copies and the digest."""
    return exact_duplicates(spark, table_path(sf_dir, "documents"), new_folder(spark, "digest-state"))
