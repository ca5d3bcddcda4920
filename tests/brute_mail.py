"""A brute-force model of mail normalisation and search, built on the Python
standard library (``email.utils``, ``base64``) for differential tests."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import re
from email.utils import _parsedate_tz

ZONES = {"UT": 0, "UTC": 0, "GMT": 0, "Z": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
         "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}
FORM = re.compile(r"^\s*(?:([A-Za-z]+)\s*,\s*)?\d{1,2}\s+[A-Za-z]{3}\s+(\d{2}|\d{4})\s+\d{1,2}:\d{2}(?::\d{2})?"
                  r"(?:\s+([+-]\d{4}|[A-Za-z]+))?\s*(?:\([^()]*\))?\s*$")
DAYS = {"mon", "tue", "wed", "thu", "fri", "sat", "sun"}


def first_header(headers, name):
    for h in headers or []:
        if h["name"] == name:
            return h["value"]
    return None


def parse_date(text):
    """(instant, ok) by the archive's RFC 2822 rules."""
    if text is None or text == "":
        return None, True
    m = FORM.match(text)
    if not m or (m.group(1) and m.group(1)[:3].lower() not in DAYS):
        return None, False
    cleaned = re.sub(r"\([^()]*\)\s*$", "", text).strip()
    parts = _parsedate_tz(cleaned)
    if parts is None:
        return None, False
    y, mo, d, hh, mi, ss = parts[:6]
    if len(m.group(2)) == 2:
        y = int(m.group(2))
        y = y + 1900 if y > 68 else y + 2000
    zone = m.group(3)
    if zone is None:
        offset = 0
    elif zone[0] in "+-":
        sign = -1 if zone[0] == "-" else 1
        offset = sign * (int(zone[1:3]) * 60 + int(zone[3:5]))
    else:
        offset = ZONES.get(zone.upper(), 0) * 60
    try:
        local = dt.datetime(y, mo, d, hh, mi, ss)
    except ValueError:
        return None, False
    return local - dt.timedelta(minutes=offset), True


def decode(data):
    try:
        padded = data + "=" * (-len(data) % 4)
        if not re.fullmatch(r"[A-Za-z0-9\-_]*={0,2}", padded) or len(data.rstrip("=")) % 4 == 1:
            return None
        raw = base64.urlsafe_b64decode(padded)
        return raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None


def body_of(payload):
    parts = payload.get("parts")
    if parts is not None:
        body, ok = "No body available", True
        for p in parts:
            if p.get("mimeType") == "text/plain" and (p.get("body") or {}).get("data") is not None:
                text = decode(p["body"]["data"])
                if text is None:
                    ok = False
                body = text
        return (body, True) if ok else (None, False)
    data = (payload.get("body") or {}).get("data")
    if data is None:
        return "No body available", True
    text = decode(data)
    return (text, True) if text is not None else (None, False)


def normalise(row):
    p = row["payload"] or {}
    headers = p.get("headers")
    subject = first_header(headers, "Subject")
    sender = first_header(headers, "From")
    to = first_header(headers, "To")
    date_text = first_header(headers, "Date")
    date, date_ok = parse_date(date_text)
    body, body_ok = body_of(p)
    millis = row.get("internalDate")
    internal = None
    if millis is not None and re.fullmatch(r"-?\d+", millis.strip()):
        internal = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(millis))
    fetched = row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dict(fetch_seq=row["fetch_seq"], fetched_at=fetched, message_id=row["id"],
                subject="No Subject" if subject is None else subject,
                sender="Unknown Sender" if sender is None else sender,
                to_header=to, date_text=date_text,
                recipient=to.split(", ") if to else [],
                date=date, date_ok=date_ok, body=body, body_ok=body_ok,
                labels=row["labelIds"] if row["labelIds"] is not None else [],
                internal_ts=internal)


def upsert(fetches):
    last = {}
    for f in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_seq"])):
        last[f["message_id"]] = f
    return {k: dict(id=hashlib.sha256(k.encode()).hexdigest(), message_id=k,
                    **{c: v[c] for c in ["sender", "recipient", "subject", "body", "date", "labels"]})
            for k, v in last.items()}


def like_to_regex(term):
    out, i = [], 0
    while i < len(term):
        c = term[i]
        if c == "\\" and i + 1 < len(term):
            out.append(re.escape(term[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.compile("(?s).*" + "".join(out) + ".*")


def matches(email, term):
    text = (email["subject"] or "") + (email["body"] or "")
    return like_to_regex(term.lower()).fullmatch(text.lower()) is not None


def domain(sender, clean=False):
    if sender is None or "@" not in sender:
        return None
    rest = sender.split("@", 1)[1]
    if clean:
        return re.match(r"[^>\s]*", rest).group(0).lower()
    return rest


def in_year(date, year, full=False):
    if date is None:
        return False
    start = dt.datetime(year, 1, 1)
    return start <= date < dt.datetime(year + 1, 1, 1) if full else start <= date <= dt.datetime(year, 12, 31)


def search(table, term, year, full=False, clean=False):
    best = {}
    for e in table.values():
        if matches(e, term) and in_year(e["date"], year, full):
            k = domain(e["sender"], clean)
            key = (-e["date"].timestamp(), e["message_id"])
            if k not in best or key < best[k][0]:
                best[k] = (key, e)
    return {k: v[1] for k, v in best.items()}
