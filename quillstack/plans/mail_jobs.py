"""Named jobs over fetched mail and the stored email table.

Each job takes ``(spark, tables_dir)`` and reads ``mail_messages`` (and
``mail_searches`` where named) from that folder. The stored email table is
``email_upsert`` over every readable fetch.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import mail as M
from quillstack.functions.columns import computed_once
from quillstack.functions.time import utc_instant
from quillstack.operators import mail as ML
from quillstack.plans.inputs import mail_messages, read_table, store_root
from quillstack.plans.stored_tables import PAGE_FETCHES, ingest_fetches, new_store, upsert_emails
from quillstack.sources.store_io import read_store_table, write_table

BLACK_FRIDAY = ("black friday", 2024)
DEFAULT_SINCE = dt.date(2024, 11, 1)
UPSERT_CUTOFF_YEAR = 2025


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.parsed_messages(mail_messages(spark, tables_dir))


def email_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.email_upsert(ML.normalized(parsed(spark, tables_dir)))


def read_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched messages with their arrival rank and the service's receive time."""
    raw = mail_messages(spark, tables_dir)
    return ML.with_arrival_seq(raw).select(
        "fetch_seq", "seq", "fetched_at", F.col("id").alias("message_id"), "threadId", "labelIds",
        M.epoch_millis_text_to_instant(F.col("internalDate")).alias("internal_ts"), "payload")


# The header picks in DuckDB SQL over ``mail_messages``.
EMAIL_HEADERS_SQL = """
SELECT fetch_seq, id AS message_id,
       coalesce(list_filter(payload.headers, lambda h: h.name = 'Subject')[1].value, 'No Subject') AS subject,
       coalesce(list_filter(payload.headers, lambda h: h.name = 'From')[1].value, 'Unknown Sender') AS sender,
       list_filter(payload.headers, lambda h: h.name = 'To')[1].value AS to_header,
       list_filter(payload.headers, lambda h: h.name = 'Date')[1].value AS date_text
FROM mail_messages
"""


def email_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, sender, To and Date header of every fetch, with defaults."""
    return ML.headers(mail_messages(spark, tables_dir)).select(
        "fetch_seq", F.col("id").alias("message_id"), "subject", "sender", "to_header", "date_text")


# The recipient split in DuckDB SQL over ``mail_messages``.
EMAIL_RECIPIENTS_SQL = """
WITH h AS (
    SELECT fetch_seq, id AS message_id, list_filter(payload.headers, lambda x: x.name = 'To')[1].value AS to_header
    FROM mail_messages
)
SELECT fetch_seq, message_id,
       CASE WHEN to_header IS NULL OR to_header = '' THEN []::VARCHAR[]
            ELSE string_split(to_header, ', ') END AS recipient
FROM h
"""


def email_recipients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The To header of every fetch split into a recipient list."""
    picked = ML.headers(mail_messages(spark, tables_dir))
    return picked.select("fetch_seq", F.col("id").alias("message_id"), M.recipients(F.col("to_header")).alias("recipient"))


def email_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Date header of every fetch as an instant, with a readability flag."""
    date, date_ok = M.parse_rfc2822(F.col("date_text"))
    return computed_once(ML.headers(mail_messages(spark, tables_dir)).select(
        "fetch_seq", F.col("id").alias("message_id"), "date_text"), ["fetch_seq", "message_id"],
        [date.alias("date"), date_ok.alias("date_ok")])


def email_body_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded plain-text body of every fetch, with a readability flag."""
    return parsed(spark, tables_dir).select("fetch_seq", "message_id", "body", "body_ok")


def email_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat archive row per readable fetch, with its arrival rank among all fetches."""
    ranked = ML.with_arrival_seq(mail_messages(spark, tables_dir))
    return ML.normalized(ML.parsed_messages(ranked)).select("fetch_seq", "seq", "message_id", *ML.EMAIL_FIELDS)


def email_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unreadable fetches with their reason, written to the quarantine folder."""
    rejected = ML.rejects(parsed(spark, tables_dir))
    target = out_dir or os.path.join(store_root(spark, tables_dir, "email_rejects"), "quarantine")
    write_table(rejected, target)
    return spark.read.parquet(target)


def email_upsert_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every readable fetch into the email table under ``store_dir`` (default: a new store)."""
    return upsert_emails(ML.normalized(parsed(spark, tables_dir)),
                         store_dir or new_store(spark, tables_dir, "email_upsert"))


def email_upsert_counts_job(spark: SparkSession, tables_dir: str,
                            cutoff_year: int = UPSERT_CUTOFF_YEAR) -> DataFrame:
    """Inserted and updated ids when fetches from a cutoff on are upserted."""
    readable = ML.normalized(parsed(spark, tables_dir))
    cutoff = utc_instant(cutoff_year)
    existing = ML.email_upsert(readable.where(F.col("fetched_at") < cutoff))
    batch = readable.where(F.col("fetched_at") >= cutoff)
    return ML.upsert_counts(existing, batch)


def emails_since_job(spark: SparkSession, tables_dir: str, since: dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """Readable fetches received on or after a cutoff date (default: yesterday)."""
    since = since or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    readable = ML.normalized(parsed(spark, tables_dir))
    return ML.received_since(readable, utc_instant(since.year, since.month, since.day)) \
             .select("fetch_seq", "message_id", "received")


def ingest_emails_job(spark: SparkSession, tables_dir: str, since: dt.date | None = DEFAULT_SINCE,
                      store_dir: str | None = None, run: str | None = None,
                      page_fetches: int = PAGE_FETCHES) -> DataFrame:
    """Ingest fetches received since a cutoff into the stored email table, page by page.

    Unreadable fetches are quarantined with their reason; the readable ones
    are upserted by message id. Each page is committed before the next, and
    giving the name of a stopped run (``run``) goes on after its last page.
    Running it twice gives the same table.
    """
    since = since or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    root = store_dir or store_root(spark, tables_dir, "ingest_emails")
    ingest_fetches(mail_messages(spark, tables_dir), root, run or f"mail-{uuid.uuid4().hex[:12]}", since, page_fetches)
    return read_store_table(spark, root, "email")


def email_text_match_job(spark: SparkSession, tables_dir: str, term: str = BLACK_FRIDAY[0]) -> DataFrame:
    """Stored messages whose subject and body contain the term, any case."""
    return ML.text_match(email_table(spark, tables_dir), term).select("message_id")


def email_year_window_job(spark: SparkSession, tables_dir: str, year: int = BLACK_FRIDAY[1]) -> DataFrame:
    """Stored messages dated inside the archive's year window."""
    return ML.year_window(email_table(spark, tables_dir), year).select("message_id", "date")


def email_sender_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message with its inbox link and sender domain."""
    return ML.with_sender_domain(email_table(spark, tables_dir)).select(
        "message_id", "gmail_link", "sender_domain")


def email_search_job(spark: SparkSession, tables_dir: str, term: str = BLACK_FRIDAY[0],
                     year: int = BLACK_FRIDAY[1]) -> DataFrame:
    """Newest matching message of the year from each sender domain."""
    return ML.search(email_table(spark, tables_dir), term, year)


def black_friday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preset sale search: Black Friday messages of 2024."""
    return ML.search(email_table(spark, tables_dir), *BLACK_FRIDAY)


def email_search_clean_job(spark: SparkSession, tables_dir: str, term: str = BLACK_FRIDAY[0],
                           year: int = BLACK_FRIDAY[1]) -> DataFrame:
    """The search over a whole calendar year with cleaned, lower-cased domains."""
    found = ML.search(email_table(spark, tables_dir), term, year, full_year=True, clean_domain=True)
    return found.select("message_id", "date", "sender", "sender_domain")


def email_search_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search once for every (term, year) row of ``mail_searches``."""
    return ML.search_params(email_table(spark, tables_dir), read_table(spark, tables_dir, "mail_searches"))
