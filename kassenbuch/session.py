"""Session-level helpers: the shared work folder and materialised intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables and job outputs without an explicit path go below it, so they
    survive the loss of an executor and are visible to every node. A session on one machine
    may leave the setting out and gets a folder below its warehouse; a cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_kassenbuch_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the work root and read it back.

    Used for small per-file results that are joined back to the large record tables: the
    planner then sees their real size on disk and broadcasts them only when they fit
    under ``spark.sql.autoBroadcastJoinThreshold``, and the lineage is cut.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Settings suggested for large inputs. The jobs read whatever the session sets and never
# change it; these are what a deployment would pass to spark-submit.
SCALE_SETTINGS = {
    # Re-plan joins and partition counts from runtime sizes, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only small per-file verdict tables and rule-sized tables.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Scan splits of about the advisory partition size.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Enough shuffle partitions that one fits executor memory at the largest stage;
    # AQE coalesces them when stages are smaller.
    "spark.sql.shuffle.partitions": "4000",
}
