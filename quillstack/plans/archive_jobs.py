"""Named jobs that persist, audit, change, measure and export the store.

Jobs that write take an output folder; without one they use a stable folder
under the session's store root (see ``plans.inputs.store_root``).
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.functions.fingerprint import register_group_hash
from quillstack.operators import integrity as I
from quillstack.operators import mail as ML
from quillstack.operators.edits import apply_edits
from quillstack.operators.size import table_size
from quillstack.operators.tags import combined_tags, url_combined_tags
from quillstack.operators.word_search import search_words
from quillstack.plans import mail_jobs
from quillstack.plans.inputs import read_table, snapshot_records, store_root
from quillstack.plans.open_groups import open_groups
from quillstack.plans.stored_tables import ingest_fetches, ingest_snapshots, new_store, snapshot_report, snapshot_tables
from quillstack.plans.tab_store import TabStore
from quillstack.sources import store_io
from quillstack.sources.export import export_envelopes, write_exports


def _tab_store(spark: SparkSession, tables_dir: str, shared: bool = False) -> TabStore:
    """The tab archive from ``tab_snapshots``; ``shared`` parses the files once
    for jobs that read several of its frames (``TabStore.materialized``)."""
    s = TabStore.from_records(snapshot_records(spark, tables_dir))
    return s.materialized() if shared else s


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four stored tables derived straight from the input tables."""
    s = _tab_store(spark, tables_dir, shared=True)
    tables = s.tables()
    tables["email"] = mail_jobs.email_table(spark, tables_dir)
    return tables


# --- ingest -------------------------------------------------------------------

def ingest_snapshots_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store every landed snapshot file that is new, and report each file's outcome."""
    root = os.path.join(store_dir or store_root(spark, tables_dir, "ingest_snapshots"), "tables")
    ingest_snapshots(snapshot_records(spark, tables_dir), root)
    return snapshot_report(spark, root)


def snapshot_changes_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write and return the stored rows that each snapshot file inserts or updates, for copies that follow the archive."""
    s = _tab_store(spark, tables_dir, shared=True)
    batch = store_io.Batch(spark, store_dir or new_store(spark, tables_dir, "snapshot_changes"))
    changes = batch.write("changes", I.snapshot_changes(s.entries, s.first_declarations))
    batch.commit()
    return changes.select("file_id", "seq", "table_name", "tab_id", "group_id", "change")


def daily_ingest_counts(parsed: DataFrame) -> DataFrame:
    """What an ingest run at the end of each day meets: new, already ingested and rejected files.

    ``parsed`` has one row per landed file. Files stay in the landing folder,
    so each run sees those of earlier days again. Runs are days on which a
    file was modified; the running totals go over one row per day.
    """
    days = parsed.groupBy(F.col("ingest_ts").cast("date").alias("run_date")).agg(
        F.count_if(F.col("reason").isNull()).alias("new_files"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("run_date", "new_files", (F.sum("new_files").over(so_far) - F.col("new_files")).alias("already_ingested"),
                       F.sum("bad").over(so_far).alias("rejected"))


def snapshot_ingest_counts_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write and return the counts of every day's ingest run."""
    batch = store_io.Batch(spark, store_dir or store_root(spark, tables_dir, "snapshot_ingest_counts"))
    counts = batch.write("ingest_counts", daily_ingest_counts(_tab_store(spark, tables_dir).parsed))
    batch.commit(replaces=store_io.live_batches(spark, batch.root, "ingest_counts"))
    return counts


# --- persistence ----------------------------------------------------------------

def persist_store_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the four typed tables, read them back, and list their columns."""
    root = store_dir or store_root(spark, tables_dir, "persist_store")
    tables = snapshot_tables(_tab_store(spark, tables_dir, shared=True))
    tables["email"] = ML.last_fetches(ML.normalized(mail_jobs.parsed(spark, tables_dir)))
    store_io.write_store(tables, root)
    return store_io.schema_listing(spark, store_io.read_store(spark, root))


def compact_archive_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take in new files and messages, merge all batches of the four tables into a new base, and count its rows.

    Readers merge later batches with the base, so a late source needs no new one.
    """
    root = store_dir or store_root(spark, tables_dir, "compact_archive")
    ingest_snapshots(snapshot_records(spark, tables_dir), root)
    raw, log = read_table(spark, tables_dir, "mail_messages"), store_io.read_rows(spark, root, "message_log")
    if log is not None:
        raw = raw.join(log.select("fetch_seq"), "fetch_seq", "left_anti").select(*raw.columns)
    ingest_fetches(raw, root, f"mail-{uuid.uuid4().hex[:12]}")
    store_io.compact(spark, root)
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in store_io.read_store(spark, root).items()]
    return reduce(DataFrame.unionByName, counts)


# --- audits and changes -----------------------------------------------------------

def surrogate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids of every stored tab, group and message."""
    s = _tab_store(spark, tables_dir, shared=True)
    return I.surrogate_ids(s.tab, s.tab_group, mail_jobs.email_table(spark, tables_dir))


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every NOT NULL, UNIQUE and foreign-key rule."""
    s = _tab_store(spark, tables_dir, shared=True)
    return I.constraint_violations(s.tab, s.tab_group, s.tab_group_tab, mail_jobs.email_table(spark, tables_dir))


def cascade_delete_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the delete requests; write the tables and return the remaining links."""
    root = store_dir or store_root(spark, tables_dir, "cascade_delete")
    s = _tab_store(spark, tables_dir, shared=True)
    tables = I.cascade_delete(*snapshot_tables(s).values(), s.first_declarations, read_table(spark, tables_dir, "archive_edits"))
    store_io.write_store(dict(zip(("tab", "tab_group", "tab_group_tab"), tables)), root)
    return store_io.read_store_table(spark, root, "tab_group_tab").select("tab_id", "group_id", "position")


def group_rehash_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the URL-list replacements in order; write the changed tables; report."""
    root = store_dir or store_root(spark, tables_dir, "group_rehash")
    s = _tab_store(spark, tables_dir, shared=True)
    stored = snapshot_tables(s)
    report, group, links = I.group_rehash(stored["tab_group"], stored["tab_group_tab"], s.first_declarations,
                                          read_table(spark, tables_dir, "archive_edits"))
    store_io.write_store({"tab_group": group, "tab_group_tab": links}, root)
    return report


def apply_archive_edits_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply all requests of ``archive_edits`` in order; write the changed tables; report every request's outcome."""
    root = store_dir or store_root(spark, tables_dir, "apply_archive_edits")
    s = _tab_store(spark, tables_dir, shared=True)
    done = apply_edits(*snapshot_tables(s).values(), s.first_declarations, read_table(spark, tables_dir, "archive_edits"))
    store_io.write_store({name: getattr(done, name) for name in ("tab", "tab_group", "tab_group_tab")}, root)
    return done.report


def table_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and payload size of each stored table."""
    sizes = [table_size(name, df) for name, df in stored_tables(spark, tables_dir).items()]
    return reduce(DataFrame.unionByName, sizes)


def export_snapshots_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every usable snapshot back out as an envelope file."""
    target = out_dir or os.path.join(store_root(spark, tables_dir, "export_snapshots"), "files")
    return write_exports(export_envelopes(_tab_store(spark, tables_dir).parsed), target)


def open_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every row of ``open_requests``."""
    s = _tab_store(spark, tables_dir, shared=True)
    return open_groups(read_table(spark, tables_dir, "open_requests"), s.first_declarations)


def search_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tabs and messages that have all the words of a row of ``mail_searches``."""
    tabs = _tab_store(spark, tables_dir).tab.select(
        F.lit("tab").alias("source"), F.col("url").alias("key"), F.concat_ws(" ", "title", "url").alias("text"))
    mail = mail_jobs.email_table(spark, tables_dir).select(
        F.lit("email").alias("source"), F.col("message_id").alias("key"), F.concat_ws(" ", "subject", "body").alias("text"))
    return search_words(tabs.unionByName(mail), read_table(spark, tables_dir, "mail_searches"))


def sender_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each sender domain's mail is unread, and how many of its pages are saved."""
    return ML.sender_usage(mail_jobs.email_table(spark, tables_dir), _tab_store(spark, tables_dir).tab)


# --- SQL ------------------------------------------------------------------------

def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the stored tables, the two tag views and ``calculate_group_hash``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    group_tags = tables["tab_group"].select("id", combined_tags(F.col("tags"), F.col("name")).alias("tags"))
    group_tags.createOrReplaceTempView("tab_group_with_combined_tags")
    links = tables["tab_group_tab"].join(tables["tab"].select(F.col("id").alias("tab_id"), "url"), "tab_id")
    url_combined_tags(tables["tab_group"], links).createOrReplaceTempView("combined_tags_per_url")
    register_group_hash(spark)


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run read-only Spark SQL over the stored tables, views and hash function.

    The text runs as a subquery, which only a query can be: statements that
    change data or settings are refused as syntax errors.
    """
    register_views(spark, tables)
    query = f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)"
    return spark.sql(query, args=args) if args else spark.sql(query)


# How a group name grew: its saved versions and their links by month, and the fingerprint of the month's tags.
GROUP_GROWTH_SQL = """
SELECT date_trunc('MONTH', version.created_at) AS month, count(DISTINCT version.id) AS versions,
       count(link.id) AS links, calculate_group_hash(array_distinct(flatten(collect_set(version.tags)))) AS tags_hash
FROM tab_group AS version LEFT JOIN tab_group_tab AS link ON link.group_id = version.id
WHERE version.name ILIKE :name
GROUP BY ALL
"""


def sql_query_job(spark: SparkSession, tables_dir: str, sql: str = GROUP_GROWTH_SQL,
                  args: dict | None = None) -> DataFrame:
    """A parameterised read over the stored tables (default: how a named group grew by month)."""
    return sql_query(spark, stored_tables(spark, tables_dir), sql, args or {"name": "reading list"})
