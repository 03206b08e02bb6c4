"""Session helpers: the checkpoint folder and scale-aware defaults."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, as configured by the cluster.

    ``spark.checkpoint.dir`` must name a shared folder on a cluster. Only a local
    session without one gets a fresh private scratch folder, so tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="dashcart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with skew splitting."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Splits a busy customer's orders even where the next join wants the same partitioning.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings (for tests and single-machine runs)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName("dashcart")
    for k, v in recommended_conf(shuffle_partitions).items():
        b = b.config(k, v)
    b = b.config("spark.driver.memory", "8g")
    return b.getOrCreate()


def deal_out(df, *keys):
    """Deal rows out by ``keys`` over all shuffle partitions of the session.

    Adaptive execution merges partitions until there is about one per core, so
    each task would hold ever more rows of a growing table. It leaves those alone
    whose number is given, also in joins and groupings that build on them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def reliable_checkpoint(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the session's checkpoint folder.

    The rows are persisted while the checkpoint is written, so the plan runs once
    instead of once for the action and again for the checkpoint files.
    """
    from pyspark import StorageLevel
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
