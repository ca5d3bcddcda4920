"""Landed snapshot files: listing, eligibility and arrival order.

A landed file is one record ``(file_id, path, modified_at, content)``. Records
come either from a table of landed files or from a landing folder read with
``spark.read.text(wholetext=True)``. A file is eligible when it sits directly
in the landing folder and its name matches ``tabs*.json`` (case-sensitive);
copies of a record (same ``file_id``) count once. Arrival order is
``(modified_at, path, file_id)`` in byte order, and ``seq`` is the 1-based rank
in that order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.operators.ranking import arrival_rank

DEFAULT_LANDING = "/landing/tabs/"
DEFAULT_NAME_GLOB = "tabs*.json"

ARRIVAL_ORDER = ("modified_at", "path", "file_id")


def _eligible_path_regex(landing: str) -> str:
    folder = landing if landing.endswith("/") else landing + "/"
    return "^" + re.escape(folder) + r"tabs[^/]*\.json$"


def file_name(path: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def eligible_files(files: DataFrame, landing: str = DEFAULT_LANDING) -> DataFrame:
    """Eligible landed files (copies not yet dropped, no rank yet)."""
    return (files.where(F.col("path").rlike(_eligible_path_regex(landing)))
                 .select("file_id", "path", "modified_at", "content"))


def scan_snapshot_files(files: DataFrame, landing: str = DEFAULT_LANDING) -> DataFrame:
    """Eligible files, once each, with ``file_name`` and their arrival rank ``seq``.

    Copies of a record are identical in every column, so they are dropped on
    the arrival-order columns inside the range shuffle that ranks the files.
    Columns: file_id, path, file_name, modified_at, content, seq.
    """
    eligible = eligible_files(files, landing)
    ranked = arrival_rank(eligible, ARRIVAL_ORDER, out="seq", drop_copies=True)
    return ranked.select("file_id", "path", file_name(F.col("path")).alias("file_name"),
                         "modified_at", "content", "seq")


def read_landing_folder(spark: SparkSession, folder: str,
                        name_glob: str = DEFAULT_NAME_GLOB) -> DataFrame:
    """Landed file records from a real folder, without recursion.

    Read with the ``binaryFile`` source, which keeps empty files (a whole-text
    read drops them). ``path`` is the file's full path, ``modified_at`` its
    modification time, and ``file_id`` a 64-bit hash of (path, modification
    time), so a file re-landed under a used name gets a new id.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", name_glob)
          .option("recursiveFileLookup", "false").load(folder))
    return landing_records(df).unionByName(_empty_files(spark, folder, name_glob))


def _empty_files(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """Zero-length files of the folder, which Spark's file scans skip, so that an empty landed file is still ingested.

    ``folder`` may be a pattern. The folders that it stands for are found on
    the driver, as Spark finds them; tasks list their files.
    """
    jvm = spark.sparkContext._jvm
    # All paths in one text, as each call from Python to the JVM takes longer than finding a folder.
    found = jvm.org.apache.spark.deploy.SparkHadoopUtil.get().globPath(jvm.org.apache.hadoop.fs.Path(folder))
    listed = found.mkString("\0")
    folders = spark.createDataFrame([(path,) for path in listed.split("\0") if path], "folder string")

    def empty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place in batch.column("folder").to_pylist():
                files, path = FileSystem.from_uri(place)
                rows += [(place, info.base_name, info.mtime_ns // 1_000_000) for info in files.get_file_info(FileSelector(path))
                         if info.type == FileType.File and info.size == 0]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["folder", "name", "millis"])

    wanted = jvm.org.apache.hadoop.fs.GlobPattern.compile(name_glob).pattern()
    empties = (folders.select(F.regexp_replace("folder", _LOCAL_SCHEME, "").alias("folder"))
               .mapInArrow(empty, "folder string, name string, millis long").where(F.col("name").rlike(f"^(?:{wanted})$")))
    path, modified = F.concat_ws("/", "folder", "name"), F.timestamp_millis(F.col("millis"))
    return empties.select(F.xxhash64(path, modified).alias("file_id"), path.alias("path"),
                        modified.alias("modified_at"), F.lit("").alias("content"))


#: How Hadoop begins the path of a local file.
_LOCAL_SCHEME = "^file:(//)?"


def landing_records(binary_df: DataFrame) -> DataFrame:
    """Turn a ``binaryFile`` read (batch or stream) into landed file records."""
    path = F.regexp_replace("path", _LOCAL_SCHEME, "")
    modified = F.col("modificationTime")
    return binary_df.select(
        F.xxhash64(path, modified).alias("file_id"),
        path.alias("path"),
        modified.alias("modified_at"),
        F.col("content").cast("string").alias("content"))
