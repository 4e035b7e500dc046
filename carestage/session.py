"""Session helpers: where jobs keep their own files, and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned around: adaptive execution re-plans joins
# (broadcast only after measuring a side), coalesces small shuffle partitions
# and splits skewed ones; partition sizes keep tasks within executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (per-key firsts, running totals) kept on local disk
    # and checkpointed, not in executor memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder_with_recommended(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.Builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, landed tables and sinks under this folder, so it
    must be storage that every executor sees (HDFS, S3, ABFS, ...).  The
    library never invents a machine-local folder; a session without the
    setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running carestage jobs"
        )
    return root.rstrip("/")


def app_root(spark: SparkSession) -> str:
    """A folder private to this Spark application under the checkpoint root."""
    return f"{checkpoint_root(spark)}/carestage-{spark.sparkContext.applicationId}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job (sinks, checkpoints, landing)."""
    return f"{app_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows does not repeat the work, and a lost
    executor takes nothing with it.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'kept')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
