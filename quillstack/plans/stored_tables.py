"""Taking new files and messages into stored tables.

Each function writes what its rows add as one batch of a store (see
``sources.store_io``), whose tables readers see together or not at all.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.operators import mail as ML
from quillstack.operators.groups import group_rows, link_rows
from quillstack.operators.ranking import arrival_rank
from quillstack.operators.tabs import tab_rows
from quillstack.plans.inputs import store_root
from quillstack.plans.tab_store import TabStore
from quillstack.schemas import STORED_ROWS
from quillstack.session import fresh_subdir
from quillstack.sources.snapshot_files import ARRIVAL_ORDER, DEFAULT_LANDING, eligible_files
from quillstack.sources.snapshot_shapes import parse_snapshots
from quillstack.sources.store_io import PAGE, Batch, has_batch, merged_rows, read_rows, read_store_table

LOG_COLUMNS = ["file_id", "path", "modified_at", "ingest_ts", "shape", "reason", "saved_at", "groups", "env_tabs", "tabs"]


def new_store(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder of a new store for one run of ``job``."""
    return fresh_subdir(store_root(spark, tables_dir, job), "store")


def snapshot_tables(store: TabStore) -> dict[str, DataFrame]:
    """The rows of all three tab tables, as stored."""
    return {"tab": tab_rows(store.entries), "tab_group": group_rows(store.first_declarations),
            "tab_group_tab": link_rows(store.first_declarations)}


# --- snapshot files ---------------------------------------------------------------

def upsert_tabs(entries: DataFrame, root: str) -> DataFrame:
    """Merge a batch's tabs by URL into the ``tab`` table of the store at ``root``; returns the table."""
    batch = Batch(entries.sparkSession, root)
    batch.write("tab", tab_rows(entries))
    batch.commit()
    return read_store_table(entries.sparkSession, root, "tab")


def add_groups(first_decls: DataFrame, root: str) -> None:
    """Add a batch's groups with new fingerprints, and their links, to the store at ``root``."""
    batch = Batch(first_decls.sparkSession, root)
    batch.write("tab_group", group_rows(first_decls))
    batch.write("tab_group_tab", link_rows(first_decls))
    batch.commit()


def _new_files(records: DataFrame, root: str, landing: str) -> DataFrame:
    """Eligible files that the store at ``root`` has not taken in (by path and modification time), once each."""
    eligible = eligible_files(records, landing).dropDuplicates(list(ARRIVAL_ORDER))
    log = read_rows(records.sparkSession, root, "snapshot_log")
    if log is None:
        return eligible
    # Only keys are compared; the texts of the few new files are fetched after that.
    new = eligible.select(*ARRIVAL_ORDER).join(log.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    return eligible.join(new, list(ARRIVAL_ORDER), "left_semi")


def store_snapshots(files: DataFrame, root: str, name: str = "snapshots") -> None:
    """Parse landed files and store them as one batch: their log, their rejects and their rows of the three tables."""
    batch = Batch(files.sparkSession, root, name)
    counts = [F.when(F.col("reason").isNull() & F.col(c).isNotNull(), F.size(c)).otherwise(0) for c in ("tabs", "groups")]
    log = batch.write("snapshot_log", parse_snapshots(files).select(
        *LOG_COLUMNS, counts[0].alias("tab_count"), counts[1].alias("group_count")))
    batch.write("snapshot_rejects", log.where("reason is not null").select("file_id", "path", "reason"))
    # Within a batch, files are in arrival order by the columns that define it.
    for table, rows in snapshot_tables(TabStore(log.withColumn("seq", F.struct(*ARRIVAL_ORDER)))).items():
        batch.write(table, rows)
    batch.commit()


def ingest_snapshots(records: DataFrame, root: str, landing: str = DEFAULT_LANDING) -> None:
    """Store the eligible files among ``records`` that the store at ``root`` does not have yet."""
    new = _new_files(records, root, landing)
    if not new.isEmpty():
        store_snapshots(new, root)


def snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every file in the store at ``root``: its rank, status, reason, tabs and groups.

    Reads the log's counts and where each stored group was first declared.
    """
    log = read_rows(spark, root, "snapshot_log")
    columns = [*ARRIVAL_ORDER, "reason", "tab_count", "group_count"]
    files = arrival_rank(log.select(*columns), ARRIVAL_ORDER, out="seq", drop_copies=True)
    stored = merged_rows(spark, root, "tab_group").groupBy(F.col("first_seen.file_id").alias("file_id")).agg(
        F.count("*").alias("stored"))
    kept = F.coalesce("stored", F.lit(0)).cast("bigint")
    return files.join(stored, "file_id", "left").select(
        "file_id", "seq", F.when(F.col("reason").isNull(), "ingested").otherwise("rejected").alias("status"), "reason",
        F.col("tab_count").cast("bigint").alias("tabs"), kept.alias("groups_stored"),
        (F.col("group_count") - kept).alias("groups_duplicate"))


def merge_snapshots(files: TabStore, root: str) -> DataFrame:
    """Merge a batch of snapshot files into the tab tables of the store at ``root``, and count what changed.

    One row per table: rows before, inserted, updated and after. A stored tab
    counts as updated if the batch has its URL, whether or not its title changed.
    """
    spark, names = files.parsed.sparkSession, ("tab", "tab_group", "tab_group_tab")
    before = {name: read_store_table(spark, root, name) for name in names}
    batch = Batch(spark, root)
    added = {name: batch.write(name, rows) for name, rows in snapshot_tables(files).items()}
    batch.commit()

    def counted(name: str, what: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(what).alias("what"), "n")

    counts = [counted(name, "before", before[name]) for name in names]
    counts += [counted(name, "after", read_store_table(spark, root, name)) for name in names]
    counts.append(counted("tab", "updated", before["tab"].join(added["tab"].select("url"), "url", "left_semi")))
    old, updated, new = (F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0).cast("bigint"))
                         for what in ("before", "updated", "after"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        old.alias("rows_before"), (new - old).alias("inserted"), updated.alias("updated"), new.alias("rows_after"))


# --- messages ---------------------------------------------------------------------

def upsert_emails(fetches: DataFrame, root: str) -> DataFrame:
    """Merge readable fetches by message id into the ``email`` table of the store at ``root``; returns the table."""
    batch = Batch(fetches.sparkSession, root)
    batch.write("email", ML.last_fetches(fetches))
    batch.commit()
    return read_store_table(fetches.sparkSession, root, "email")


def _line_counts() -> list[Column]:
    """Counts of a message log: whole lines, broken lines and unreadable messages."""
    return [F.count_if(~F.col("reason").eqNullSafe(ML.BAD_LINE)).alias("fetches"),
            F.count_if(F.col("reason") == ML.BAD_LINE).alias("broken"),
            F.count_if(F.col("reason") != ML.BAD_LINE).alias("rejected")]


def store_fetches(raw: DataFrame, root: str, name: str = "mail", since: dt.date | None = None) -> None:
    """Store one page of fetched messages as one batch.

    It holds ``message_log``, every fetch with the reason if it is unreadable;
    ``email``, the rows that are new or newer than the stored ones; and
    ``email_counts``. Lines that are no messages have their text in the log.
    Fetches received before ``since`` change nothing but the log. The page is
    parsed once and kept on the executors while its tables are written.
    """
    spark = raw.sparkSession
    fetches = ML.with_reason(ML.parsed_messages(raw)).persist()
    try:
        batch = Batch(spark, root, name)
        log = batch.write("message_log", fetches.select("fetch_seq", "fetched_at", "message_id", "reason", "line"))
        taken = fetches.where("reason is null")
        last = ML.last_fetches(taken if since is None else ML.received_since(taken, ML.midnight(since)))
        stored = merged_rows(spark, root, "email").select("message_id", F.struct(*ML.MESSAGE_ARRIVAL).alias("stored"))
        compared = last.join(stored, "message_id", "left")
        newer = F.col("stored").isNull() | (F.struct(*ML.MESSAGE_ARRIVAL) > F.col("stored"))
        batch.write("email", compared.where(newer))
        upserts = compared.agg(F.count_if(F.col("stored").isNull()).alias("inserted"),
                               F.count_if(F.col("stored").isNotNull()).alias("updated"))
        lines = log.agg(*_line_counts())
        batch.write("email_counts", lines.crossJoin(upserts).select(F.lit(name).alias("page"), "*"))  # one row each
        batch.commit()
    finally:
        fetches.unpersist()


def store_pages(raw: DataFrame, names: list[str], root: str) -> None:
    """Store many pages of fetched messages, each committed before the next.

    ``raw`` has each fetch's place in ``names``, from 1, as ``PAGE``. All pages
    are parsed and written together, then shown to readers one by one, with the
    tables that ``store_fetches`` writes. A run stopped on the way keeps the
    pages committed by then.
    """
    spark = raw.sparkSession
    fetches = ML.with_reason(ML.parsed_messages(raw), PAGE).persist()
    try:
        batch = Batch(spark, root, "pages")
        log = batch.write("message_log", fetches.select(PAGE, "fetch_seq", "fetched_at", "message_id", "reason", "line"))
        earlier = read_rows(spark, root, "email")
        arrivals = spark.createDataFrame([], STORED_ROWS["email"]) if earlier is None else earlier
        stored = arrivals.groupBy("message_id").agg(F.max(F.struct(*ML.MESSAGE_ARRIVAL)).alias("stored"))
        newer = F.col("stored").isNull() | (F.struct(*ML.MESSAGE_ARRIVAL) > F.col("stored"))
        taken = fetches.where("reason is null")
        batch.write("email", ML.last_fetches(taken, PAGE).join(stored, "message_id", "left").where(newer))

        first = F.min(PAGE).over(Window.partitionBy("message_id"))  # one row per page that has the message
        ids = taken.select(PAGE, "message_id").distinct().join(stored, "message_id", "left")
        new = F.col("stored").isNull() & (F.col(PAGE) == F.col("first"))
        upserts = ids.withColumn("first", first).groupBy(PAGE).agg(
            F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"))
        lines = log.groupBy(PAGE).agg(*_line_counts())
        pages = spark.createDataFrame([*enumerate(names, 1)], f"{PAGE} int, page string")
        batch.write("email_counts", pages.join(lines, PAGE, "left").join(upserts, PAGE, "left").fillna(0))
        for page in range(1, len(names) + 1):
            batch.commit_page(page)
    finally:
        fetches.unpersist()


def email_counts(spark: SparkSession, root: str) -> DataFrame:
    """What each stored page held and changed: ``page``, ``fetches``, ``broken``, ``rejected``, ``inserted``, ``updated``."""
    return read_rows(spark, root, "email_counts")


def email_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every unreadable fetch in the store at ``root``, once, with its reason and, if it is no message, its text."""
    log = read_rows(spark, root, "message_log").where("reason is not null")
    return log.select("fetch_seq", "message_id", "reason", "line").distinct()


#: Fetches that ``ingest_fetches`` commits at once, about.
PAGE_FETCHES = 1_000_000


def ingest_fetches(raw: DataFrame, root: str, run: str, since: dt.date | None = None,
                   page_fetches: int = PAGE_FETCHES) -> None:
    """Store fetched messages page by page, in the order they were fetched.

    Each page is committed before the next. A run with the name of one that
    was stopped goes on after its last page.
    """
    pages = -(-raw.count() // page_fetches)
    shares = [i / pages for i in range(1, pages)]
    cuts = raw.agg(F.percentile_approx("fetched_at", shares)).first()[0] if shares else []
    bounds = [None, *sorted(set(cuts)), None]
    for page, (after, upto) in enumerate(zip(bounds, bounds[1:])):
        name = f"{run}-{page:06d}"
        if not has_batch(raw.sparkSession, root, name):
            part = raw if after is None else raw.where(F.col("fetched_at") > F.lit(after))
            store_fetches(part if upto is None else part.where(F.col("fetched_at") <= F.lit(upto)), root, name, since)
