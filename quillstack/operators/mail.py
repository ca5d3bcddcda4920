"""Mail: normalising fetched messages, the email upsert, and search.

Normalisation is one projection over the nested message (no Python): header
picks, recipient split, RFC 2822 date parsing and base64url body decoding.
Fetches whose date or body cannot be read are quarantined with a reason.

The stored email table keeps one row per message id from its last readable
fetch in arrival order ``(fetched_at, fetch_seq)``; it is a partial aggregate
on ``message_id``. Search keeps the newest matching message per sender
domain, again as a partial aggregate, so a domain that sends a large share of
the mail is reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions import mail as M
from quillstack.functions.columns import computed_once
from quillstack.functions.fingerprint import content_id
from quillstack.functions.text import literal_runs, lower_case, pieces, telling_piece
from quillstack.functions.time import utc_instant, utc_wall_clock
from quillstack.functions.urls import parent_domains, web_domain
from quillstack.operators.ranking import arrival_rank

EMAIL_FIELDS = ["sender", "recipient", "subject", "body", "date", "labels"]
MESSAGE_ARRIVAL = ("fetched_at", "fetch_seq")

# Largest parameter table joined by broadcast.
MAX_BROADCAST_PARAMS = 10_000

# Most searches that are compared with every message of their year.
MAX_COMPARED_PARAMS = 1000


def _header_columns() -> dict[str, Column]:
    h = F.col("payload.headers")
    return {
        "subject": F.coalesce(M.header(h, "Subject"), F.lit(M.NO_SUBJECT)),
        "sender": F.coalesce(M.header(h, "From"), F.lit(M.UNKNOWN_SENDER)),
        "to_header": M.header(h, "To"),
        "date_text": M.header(h, "Date"),
    }


def headers(raw: DataFrame) -> DataFrame:
    """The archive's header picks, with defaults for missing headers."""
    return raw.select("*", *[c.alias(n) for n, c in _header_columns().items()])


def parsed_messages(raw: DataFrame) -> DataFrame:
    """Every fetch with all normalised fields and the two readability flags.

    All derived fields come out of one generator over the raw columns, so each
    is computed once per fetch however its consumers filter (see
    ``computed_once``).
    """
    hdr = _header_columns()
    date, _ = M.parse_rfc2822(hdr["date_text"])
    body, _ = M.body_of(F.col("payload"))
    fields = computed_once(raw, list(raw.columns), [
        *[c.alias(n) for n, c in hdr.items()],
        F.col("id").alias("message_id"),
        M.recipients(hdr["to_header"]).alias("recipient"),
        date.alias("date"), body.alias("body"),
        F.coalesce(F.col("labelIds"), F.array().cast("array<string>")).alias("labels"),
        M.epoch_millis_text_to_instant(F.col("internalDate")).alias("internal_ts"),
    ])
    # The flags follow from the fields, so nothing is read twice for them.
    no_date = F.col("date_text").isNull() | (F.col("date_text") == "")
    return fields.select("*", (no_date | F.col("date").isNotNull()).alias("date_ok"), F.col("body").isNotNull().alias("body_ok"))


def normalized(parsed: DataFrame) -> DataFrame:
    """Readable fetches only (date and body both read)."""
    return parsed.where(F.col("date_ok") & F.col("body_ok"))


def rejects(parsed: DataFrame) -> DataFrame:
    """Unreadable fetches with their reason: ``bad_date`` first, else ``bad_body``."""
    return (parsed.where(~(F.col("date_ok") & F.col("body_ok")))
            .select("fetch_seq", "message_id",
                    F.when(~F.col("date_ok"), F.lit("bad_date")).otherwise(F.lit("bad_body")).alias("reason")))


BAD_LINE = "bad_line"
#: Column in which a JSON reader leaves the text of a line that it cannot read.
UNREADABLE = "_corrupt_record"


def with_reason(parsed: DataFrame, *keep: str) -> DataFrame:
    """The fields of every fetch with ``reason``, why it cannot be stored, and ``line``, the text of a line that is no message.

    Reasons are ``bad_line``, ``no_id`` (a message without an id), ``bad_date``
    and ``bad_body``, the first that applies. Columns named in ``keep`` stay.
    """
    line = F.col(UNREADABLE) if UNREADABLE in parsed.columns else F.lit(None).cast("string")
    reason = (F.when(line.isNotNull(), BAD_LINE).when(F.col("message_id").isNull(), "no_id")
               .when(~F.col("date_ok"), "bad_date").when(~F.col("body_ok"), "bad_body"))
    return parsed.select("fetch_seq", "fetched_at", "message_id", *EMAIL_FIELDS, "internal_ts", reason.alias("reason"),
                         line.alias("line"), *keep)


def midnight(day: dt.date) -> Column:
    """The instant at which ``day`` begins in UTC."""
    return utc_instant(day.year, day.month, day.day)


def with_arrival_seq(df: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based rank of each fetch in arrival order."""
    return arrival_rank(df, MESSAGE_ARRIVAL, out="seq")


def last_fetches(normalized_fetches: DataFrame, *within: str) -> DataFrame:
    """Each message id from its last readable fetch, with that fetch's place in arrival order.

    The rows may be results of this function for any batches: an older fetch
    never replaces a newer one, whatever the order of the batches. Columns in
    ``within`` part the fetches: each part has its own last ones.
    """
    last = F.max(F.struct(*MESSAGE_ARRIVAL, *EMAIL_FIELDS))
    return (normalized_fetches.groupBy(*within, "message_id").agg(last.alias("e"))
            .select(*within, content_id(F.col("message_id")).alias("id"), "message_id", "e.*"))


def email_upsert(normalized_fetches: DataFrame) -> DataFrame:
    """The stored email table: each message id from its last readable fetch."""
    return last_fetches(normalized_fetches).drop(*MESSAGE_ARRIVAL)


def upsert_counts(existing: DataFrame, batch_fetches: DataFrame) -> DataFrame:
    """How many distinct batch message ids are new (inserted) or known (updated)."""
    ids = batch_fetches.select("message_id").distinct()
    known = existing.select("message_id", F.lit(True).alias("_known"))
    joined = ids.join(known, "message_id", "left")
    return joined.agg(F.count_if(F.col("_known").isNull()).cast("bigint").alias("inserted"),
                      F.count_if(F.col("_known").isNotNull()).cast("bigint").alias("updated"))


def received_since(normalized_fetches: DataFrame, since_midnight: Column) -> DataFrame:
    """Fetches received at or after a UTC instant; undated fetches are kept.

    The received time is the mail service's internal time when present, else
    the Date header.
    """
    received = F.coalesce(F.col("internal_ts"), F.col("date"))
    return (normalized_fetches.withColumn("received", received)
            .where(F.col("received").isNull() | (F.col("received") >= since_midnight)))


def text_match(email: DataFrame, term: str) -> DataFrame:
    """Stored messages whose subject and body together contain ``term``, any case."""
    return email.where(M.text_matches(F.col("subject"), F.col("body"), F.lit(term)))


def year_bounds(year: Column, full_year: bool) -> tuple[Column, Column, bool]:
    start = F.make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    if full_year:
        end = F.make_timestamp(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
        return start, end, False
    end = F.make_timestamp(year, F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return start, end, True


def in_year(date: Column, year: Column, full_year: bool = False) -> Column:
    """The archive's year window: 1 January to 31 December 00:00 inclusive.

    With ``full_year`` the window is the half-open calendar year instead.
    """
    start, end, inclusive = year_bounds(year, full_year)
    upper = (date <= end) if inclusive else (date < end)
    return date.isNotNull() & (date >= start) & upper


def year_window(email: DataFrame, year: int, full_year: bool = False) -> DataFrame:
    return email.where(in_year(F.col("date"), F.lit(year), full_year))


def with_sender_domain(email: DataFrame, clean: bool = False) -> DataFrame:
    """Add the inbox link and the sender domain."""
    domain = M.clean_sender_domain(F.col("sender")) if clean else M.sender_domain(F.col("sender"))
    return email.select(M.inbox_link(F.col("message_id")).alias("gmail_link"), "*",
                        domain.alias("sender_domain"))


def newest_per_domain(matches: DataFrame, group_keys: list[str]) -> DataFrame:
    """The newest message per group (latest date, then smallest message id).

    A partial aggregate of an ordering struct; NULL domains form one group.
    """
    payload = [c for c in matches.columns if c not in group_keys]
    best = F.min(F.struct((-F.unix_micros(F.col("date"))).alias("_neg"), "message_id",
                          *[c for c in payload if c != "message_id"]))
    return (matches.groupBy(*group_keys).agg(best.alias("m"))
            .select(*group_keys, *[F.col(f"m.{c}").alias(c) for c in payload]))


def search(email: DataFrame, term: str, year: int, full_year: bool = False,
           clean_domain: bool = False) -> DataFrame:
    """Newest matching message of a year from each sender domain.

    Columns: gmail_link, the email columns, sender_domain.
    """
    hits = email.where(M.text_matches(F.col("subject"), F.col("body"), F.lit(term))
                       & in_year(F.col("date"), F.lit(year), full_year))
    best = newest_per_domain(with_sender_domain(hits, clean_domain), ["sender_domain"])
    return best.select("gmail_link", *email.columns, "sender_domain")


def search_params(email: DataFrame, params: DataFrame) -> DataFrame:
    """Run the per-domain newest-match search for every (term, year) parameter row.

    Up to ``MAX_COMPARED_PARAMS`` searches are compared with every message of
    their year: first the longest stretch without wildcards, which is a plain
    search for a string. More of them go through ``_likely_messages``, whose
    cost doesn't grow with the number of searches. The parameter table is
    broadcast after a check of its size.
    """
    valid = params.where(F.col("term").isNotNull() & F.col("target_year").isNotNull()) \
                  .select("search_id", "term", "target_year")
    count = valid.count()
    year = F.year(utc_wall_clock(F.col("date")))
    dated = email.where(in_year(F.col("date"), year))
    if count <= MAX_COMPARED_PARAMS:
        longest = F.array_max(F.transform(literal_runs(F.col("term")), lambda run: F.struct(F.length(run), run.alias("run"))))
        searches = valid.select("*", F.coalesce(longest["run"], F.lit("")).alias("run"),
                                (~F.col("term").rlike(r"[%_\\\\]")).alias("plain"))
        texts = computed_once(dated, ["message_id", "date", "sender", "subject", "body"], [
            year.alias("target_year"), lower_case(F.concat_ws("", "subject", "body")).alias("text")])
        likely = texts.join(F.broadcast(searches), "target_year").where(F.contains("text", "run"))
    else:
        likely = _likely_messages(dated, year, F.broadcast(valid) if count <= MAX_BROADCAST_PARAMS else valid)
    hits = likely.where(F.col("plain") | M.text_matches(F.col("subject"), F.col("body"), F.col("term")))
    hits = hits.select("search_id", "target_year", "message_id", "date",
                       M.sender_domain(F.col("sender")).alias("sender_domain"))
    return (newest_per_domain(hits, ["search_id", "target_year", "sender_domain"])
            .select("search_id", "target_year", "sender_domain", "message_id", "date"))


def _likely_messages(dated: DataFrame, year: Column, searches: DataFrame) -> DataFrame:
    """Messages with the searches of their year that they may match.

    A message must have three neighbouring characters that the term calls for
    (``telling_piece``). Terms too short for that get all messages of their year.
    """
    held = F.array_append(F.array_distinct(pieces(F.concat_ws("", "subject", "body"))), F.lit(""))
    # Only ids travel with the pieces. The messages join back on the key that they are already partitioned by.
    likely = (dated.select("message_id", year.alias("target_year"), F.explode(held).alias("piece"))
              .join(searches.select("*", telling_piece(F.col("term")).alias("piece")), ["target_year", "piece"]).drop("piece"))
    return dated.join(likely, "message_id").withColumn("plain", F.lit(False))


def sender_usage(email: DataFrame, tab: DataFrame) -> DataFrame:
    """Each sender domain's messages, unread messages, latest date and saved tabs.

    Tabs count for the domains they belong to, above and below: pages of
    ``shop.example`` for ``mail.shop.example`` and the other way round. Both
    sides are counted per domain before they meet.
    """
    unread = F.coalesce(F.array_contains("labels", "UNREAD"), F.lit(False))
    senders = (email.groupBy(M.clean_sender_domain(F.col("sender")).alias("sender_domain"))
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(unread).alias("unread"), F.max("date").alias("last_date"))
               .where("sender_domain <> ''"))
    pages = (tab.groupBy(F.regexp_replace(web_domain(F.col("url")), r"^www\.", "").alias("domain"))
             .agg(F.count(F.lit(1)).alias("n")).where("domain is not null"))
    below = pages.select(F.explode(parent_domains(F.col("domain"))).alias("sender_domain"), "n")
    parents = senders.select("sender_domain", F.explode(parent_domains(F.col("sender_domain"))).alias("domain"))
    above = parents.where("domain <> sender_domain").join(pages, "domain").select("sender_domain", "n")
    saved = below.unionByName(above).groupBy("sender_domain").agg(F.sum("n").alias("saved_tabs"))
    return senders.join(saved, "sender_domain", "left").withColumn(
        "saved_tabs", F.coalesce("saved_tabs", F.lit(0).cast("bigint")))
