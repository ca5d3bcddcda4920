"""Column expressions that read fields out of a fetched mail message.

All of them run in the JVM over the nested ``payload`` struct; no message is
parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillstack.functions.columns import with_value
from quillstack.functions.text import ilike_contains

# Defaults the archive stores when a header is missing.
NO_SUBJECT = "No Subject"
UNKNOWN_SENDER = "Unknown Sender"
NO_BODY = "No body available"

# Link to a message in the web inbox: this prefix followed by the message id.
INBOX_LINK_PREFIX = "https://mail.google.com/mail/u/0/#inbox/"

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

# Named zones of RFC 2822 and their offsets from UTC in hours.
ZONE_HOURS = {
    "ut": 0, "utc": 0, "gmt": 0, "z": 0,
    "est": -5, "edt": -4, "cst": -6, "cdt": -5,
    "mst": -7, "mdt": -6, "pst": -8, "pdt": -7,
}

# [Day, ] D Mon YYYY HH:MM[:SS] [zone] [(comment)]
_DATE_RE = (r"^\s*(?:([A-Za-z]+)\s*,\s*)?"
            r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{2}|\d{4})\s+"
            r"(\d{1,2}):(\d{2})(?::(\d{2}))?"
            r"(?:\s+([+-]\d{4}|[A-Za-z]+))?"
            r"\s*(?:\([^()]*\))?\s*$")

_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def header(headers: Column, name: str) -> Column:
    """Value of the first header named exactly ``name`` (case-sensitive), or NULL."""
    return F.get(F.filter(headers, lambda h: h["name"] == F.lit(name)), 0)["value"]


def recipients(to_header: Column) -> Column:
    """Split a To header at every comma followed by one space; missing or empty gives []."""
    return (F.when(to_header.isNull() | (to_header == ""), F.array().cast("array<string>"))
             .otherwise(F.split(to_header, ", ", -1)))


def _month_number(abbrev: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(abbrev)).cast("int")


def _zone_offset(zone: Column) -> Column:
    """The zone as ``+HH:MM`` for make_timestamp; unknown or missing zones are UTC."""
    numeric = zone.rlike(r"^[+-]\d{4}$")
    sign = F.substring(zone, 1, 1)
    named = F.lower(zone)
    case = F.when(numeric, F.concat(sign, F.substring(zone, 2, 2), F.lit(":"), F.substring(zone, 4, 2)))
    for name, hours in ZONE_HOURS.items():
        case = case.when(named == F.lit(name), F.lit(f"{'-' if hours < 0 else '+'}{abs(hours):02d}:00"))
    return case.otherwise(F.lit("+00:00"))


def parse_rfc2822(date_text: Column) -> tuple[Column, Column]:
    """Parse an RFC 2822 date into (instant, ok).

    Accepts ``[Day, ] D Mon YYYY HH:MM[:SS] [zone] [(comment)]`` with English
    month abbreviations in any case, a two-digit year above 68 meaning 19xx
    and otherwise 20xx, numeric or named zones (``-0000``, unknown or missing
    zones mean UTC). A missing or empty text gives (NULL, true); anything
    else that does not parse, or an impossible calendar time, (NULL, false).
    """
    def instant(fields: Column) -> Column:
        weekday, day_text, month_name, year_text, *clock, zone = (F.get(fields, i) for i in range(8))
        year_raw = year_text.cast("int")
        year = (F.when(F.length(year_text) == 2,
                       F.when(year_raw > 68, year_raw + 1900).otherwise(year_raw + 2000))
                 .otherwise(year_raw))
        month = _month_number(month_name)
        hour, minute = clock[0].cast("int"), clock[1].cast("int")
        second = F.when(clock[2] == "", F.lit(0)).otherwise(clock[2].cast("int"))
        weekday_ok = (weekday == "") | F.lower(weekday).isin(*_WEEKDAYS)
        in_range = (month > 0) & (hour < 24) & (minute < 60) & (second < 60)
        return F.when(weekday_ok & in_range, F.try_make_timestamp(
            year, month, day_text.cast("int"), hour, minute, second, _zone_offset(zone)))

    # No field can hold a comma.
    fields = lambda text: F.split(F.regexp_replace(text, _DATE_RE, "$1,$2,$3,$4,$5,$6,$7,$8"), ",", -1)
    value = with_value(date_text, lambda text: F.when(text.rlike(_DATE_RE), with_value(fields(text), instant)))
    ok = date_text.isNull() | (date_text == "") | value.isNotNull()
    return value, ok


def decode_base64url(data: Column) -> Column:
    """Decode base64url text (padding optional) as strict UTF-8; NULL when invalid."""
    raw = F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))
    return with_value(raw.cast("string"), lambda text: F.when(F.is_valid_utf8(text), text))


def body_of(payload: Column) -> tuple[Column, Column]:
    """The message body and whether it decoded, by the archive's part rules.

    With ``parts``: the last top-level ``text/plain`` part that has data; every
    such part must decode. Without ``parts``: ``body.data`` of any MIME type.
    Otherwise the no-body text. Nested parts never count.
    """
    parts = payload["parts"]
    qualifying = F.filter(parts, lambda p: (p["mimeType"] == F.lit("text/plain"))
                          & p["body"]["data"].isNotNull())
    decoded_parts = F.transform(qualifying, lambda p: decode_base64url(p["body"]["data"]))
    parts_ok = F.forall(decoded_parts, lambda d: d.isNotNull())
    from_parts = F.when(F.size(qualifying) == 0, F.lit(NO_BODY)).otherwise(
        F.try_element_at(decoded_parts, F.lit(-1)))
    single = payload["body"]["data"]
    from_single = F.when(single.isNull(), F.lit(NO_BODY)).otherwise(decode_base64url(single))
    single_ok = single.isNull() | from_single.isNotNull()
    has_parts = parts.isNotNull()
    ok = F.when(has_parts, parts_ok).otherwise(single_ok)
    body = F.when(~ok, F.lit(None).cast("string")).when(has_parts, from_parts).otherwise(from_single)
    return body, ok


def sender_domain(sender: Column) -> Column:
    """Everything after the first ``@`` of the sender, case kept; NULL without ``@``."""
    return F.when(sender.contains("@"), F.regexp_extract(sender, r"(?s)^[^@]*@(.*)$", 1))


def clean_sender_domain(sender: Column) -> Column:
    """The text after the first ``@`` up to the first ``>`` or white space, lower-cased."""
    return F.when(sender.contains("@"),
                  F.lower(F.regexp_extract(sender, r"(?s)^[^@]*@([^>\s]*)", 1)))


def inbox_link(message_id: Column) -> Column:
    """Web inbox link of a message."""
    return F.concat(F.lit(INBOX_LINK_PREFIX), message_id)


def text_matches(subject: Column, body: Column, term: Column) -> Column:
    """Subject and body joined with no separator (NULL as empty) contain ``term``, any case."""
    return ilike_contains(F.concat_ws("", subject, body), term)


def epoch_millis_text_to_instant(text: Column) -> Column:
    """An epoch-milliseconds string as an instant; NULL when missing or not a number."""
    millis = text.try_cast("bigint")
    return F.when(millis.isNotNull(), F.timestamp_millis(millis))
