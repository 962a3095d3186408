"""Session helpers: where jobs may write, and the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs assume on a cluster.  Adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides below the threshold), splits skewed join partitions and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Published tables, stream checkpoints and lineage checkpoints live below it, so every
    executor and a restarted driver see the same files.  The setting is read from the
    session; a job never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for published "
            "tables and checkpoints"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when only the conf names it."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/lineage")


def materialize(df, label: str):
    """Write ``df`` once as Parquet below the shared folder and return the written table.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once (an eager
    checkpoint of an unpersisted plan computes it twice) and survives executor loss,
    because the files live in the shared folder.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/scratch/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
