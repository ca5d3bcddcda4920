"""Stored tables, written in batches and merged when read.

A store is a folder. Each batch has a folder of its own there, with the rows
that it adds to one or more tables::

    <store>/batches/<batch>/<table>/*.parquet
    <store>/commits/<batch>

Readers see a batch once its commit file exists, so they see its rows of all
tables or none, and a run that dies shows them nothing. Every stored row names
the file or message it comes from and its place in arrival order; ``read_store_table``
merges the rows of all batches by key. That makes writing a batch cost no more
than the batch, and its result the same whatever came before it.

A batch can hold many pages, each with its number in the column ``PAGE``. Its
pages are committed one after the other: the commit file is ``<batch>~<page>``,
and readers see the rows up to that page.

A batch can replace others for the tables that it holds: ``compact`` merges
all batches into one. Replaced batches stay on disk until the store's owner
removes them. Paths go through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstack.operators import groups as G
from quillstack.operators import mail as ML
from quillstack.operators import tabs as TB
from quillstack.schemas import STORED_ROWS, STORED_TABLES


#: Column with a row's page, from 1, in a batch whose pages are committed one by one.
PAGE = "batch_page"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (committed Parquet output has _SUCCESS)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder holds a committed batch write."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet (atomic per job through the output committer)."""
    df.write.mode(mode).parquet(path)


class Batch:
    """Rows for some tables of the store at ``root``, which readers see together after ``commit``.

    ``name`` identifies work that may be tried again, such as a micro-batch of
    a stream; see ``has_batch``. Every attempt gets a new folder.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "batch"):
        self.spark, self.root = spark, root
        self.id = f"{name}--{uuid.uuid4().hex}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the rows of one table, and return them as written."""
        folder = os.path.join(self.root, "batches", self.id, table)
        if table in STORED_ROWS:
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_ROWS[table]],
                               *[c for c in rows.columns if c == PAGE])
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def commit(self, replaces: Iterable[str] = ()) -> None:
        """Show the batch to readers; for its tables they no longer see the batches it replaces."""
        fs, commits = _fs_and_path(self.spark, os.path.join(self.root, "commits"))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs.mkdirs(commits)
        draft = path(commits, f".{self.id}")
        out = fs.create(draft, False)
        out.write(bytearray("\n".join(replaces), "utf-8"))
        out.close()
        if not fs.rename(draft, path(commits, self.id)):
            raise OSError(f"could not commit {self.id} in {self.root}")


    def commit_page(self, page: int) -> None:
        """Show the batch up to ``page`` to readers; pages are committed in order, from 1."""
        fs, commits = _fs_and_path(self.spark, os.path.join(self.root, "commits"))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        before = path(commits, f"{self.id}~{page - 1:09d}" if page > 1 else f".{self.id}")
        if page == 1:
            fs.mkdirs(commits)
            fs.create(before, False).close()
        if not fs.rename(before, path(commits, f"{self.id}~{page:09d}")):
            raise OSError(f"could not commit page {page} of {self.id} in {self.root}")


def _commits(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """Committed batches, each with those that it replaces."""
    fs, folder = _fs_and_path(spark, os.path.join(root, "commits"))
    if not fs.exists(folder):
        return {}
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    found = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.startswith("."):
            found[name] = set()
            if status.getLen():
                file = fs.open(status.getPath())
                found[name] = set(text(file, "UTF-8").split("\n"))
                file.close()
    return found


def has_batch(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a batch of this name is committed."""
    return any(batch.startswith(f"{name}--") for batch in _commits(spark, root))


def live_batches(spark: SparkSession, root: str, table: str) -> list[str]:
    """Committed batches with rows of ``table`` that no other such batch replaces."""
    commits = _commits(spark, root)
    fs, pattern = _fs_and_path(spark, os.path.join(root, "batches", "*", table))
    last = {name.partition("~")[0]: name for name in sorted(commits)}
    folders = {status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []}
    holders = {last[folder] for folder in folders & last.keys()}
    return sorted(holders.difference(*[commits[name] for name in holders]))


def read_rows(spark: SparkSession, root: str, table: str, batches: list[str] | None = None) -> DataFrame | None:
    """All rows of ``table`` in some batches (default: all live ones), not merged; None without a batch."""
    batches = live_batches(spark, root, table) if batches is None else batches
    if not batches:
        return None
    stored = STORED_ROWS.get(table)
    whole = [os.path.join(root, "batches", name, table) for name in batches if "~" not in name]
    parts = [(spark.read.schema(stored) if stored else spark.read).parquet(*whole)] if whole else []
    for batch, _, page in (name.partition("~") for name in batches if "~" in name):
        reader = spark.read.schema(T.StructType([*stored, T.StructField(PAGE, T.IntegerType())])) if stored else spark.read
        parts.append(reader.parquet(os.path.join(root, "batches", batch, table)).where(F.col(PAGE) <= int(page)).drop(PAGE))
    return reduce(DataFrame.unionByName, parts)


def merged_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row per key of a stored table, with its place in arrival order.

    The rows of a single batch are unique already, unless it has pages.
    """
    batches = live_batches(spark, root, table)
    rows = read_rows(spark, root, table, batches)
    if rows is None:
        return spark.createDataFrame([], STORED_ROWS[table])
    if len(batches) == 1 and "~" not in batches[0]:
        return rows
    if table == "tab":
        return TB.merged_tabs(rows)
    if table == "email":
        return ML.last_fetches(rows)
    if table == "tab_group":
        return G.merged_groups(rows)
    return G.merged_links(rows, read_rows(spark, root, "tab_group"))


def read_store_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The declared columns of one stored table; a table without batches is empty."""
    return merged_rows(spark, root, name).select(*STORED_TABLES[name].names)


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_store_table(spark, root, name) for name in STORED_TABLES}


def write_store(tables: dict[str, DataFrame], root: str) -> None:
    """Make ``tables``, given with their places in arrival order, the whole content of these stored tables."""
    spark = next(iter(tables.values())).sparkSession
    earlier = {name for table in tables for name in live_batches(spark, root, table)}
    batch = Batch(spark, root, "whole")
    for name, rows in tables.items():
        batch.write(name, rows)
    batch.commit(replaces=sorted(earlier))


#: Tables that list the files and messages a batch took in, and the column that identifies each.
SOURCES = {"snapshot_log": "file_id", "message_log": "fetch_seq"}


def compact(spark: SparkSession, root: str) -> None:
    """Merge all batches of the stored tables into one, with ``absorbed``, the list of the sources in it.

    Batches committed meanwhile stay live. The logs stay where they are.
    """
    earlier = {name for table in STORED_TABLES for name in live_batches(spark, root, table)}
    batch = Batch(spark, root, "base")
    for table, key in SOURCES.items():
        logged = [name for name in live_batches(spark, root, table) if name in earlier]
        if logged:
            rows = read_rows(spark, root, table, logged)
            batch.write(f"absorbed_{table}", rows.select(F.col(key).alias("source_id")).distinct())
    for table in STORED_TABLES:
        batch.write(table, merged_rows(spark, root, table))
    batch.commit(replaces=sorted(earlier))


def schema_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table_name, position, column_name, data_type.

    The listing describes table schemas (metadata), so it is built on the
    driver from the schemas, not from table rows.
    """
    rows = []
    for name, df in tables.items():
        for i, field in enumerate(df.schema.fields, 1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
