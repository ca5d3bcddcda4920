"""Reading the archive's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer splits than the cluster has cores.

    Parsing snapshot files and messages is CPU-bound per row. A large table
    arrives in many splits and is left alone; a small one stored as one or two
    splits is spread round-robin so every core parses.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot file records (``tab_snapshots``)."""
    return spread(read_table(spark, folder, "tab_snapshots").select("file_id", "path", "modified_at", "content"))


def mail_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched mail messages (``mail_messages``)."""
    return spread(read_table(spark, folder, "mail_messages"))


def store_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job persists its outputs when no folder is given.

    ``quillstack.store.root`` names the root; otherwise the session's warehouse
    folder is used. Each input folder and job gets its own stable subfolder,
    so re-running a job on the same inputs finds its earlier outputs.
    """
    import hashlib

    root = spark.conf.get("quillstack.store.root", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha256(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return os.path.join(root, "quillstack", job, tag)
