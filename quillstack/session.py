"""Session settings the archive's jobs expect, and lineage cutting."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every archive session should carry. Timestamps in the archive are
# UTC; the jobs never depend on the session zone for correctness, but reading
# and printing them is less surprising in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quillstack",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the archive's jobs.

    The number of shuffle partitions is the cluster's own unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage by writing tables there (``stored_copy``). The folder is taken from ``spark.checkpoint.dir``. Only a session on one machine
    may leave that unset; it uses a folder under its warehouse.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "quillstack-checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Only for local runs and tests: on a cluster the setting must already name
    a shared folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    spark.sparkContext.setCheckpointDir(target)
    return target


def stored_copy(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    Every reader of the copy sees the same rows in the same partitions' ids,
    whatever columns it needs and however often it runs.
    """
    spark = df.sparkSession
    folder = fresh_subdir(checkpoint_dir(spark), prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unused folder name under ``root`` (used for new store versions)."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")
