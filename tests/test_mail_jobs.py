"""Mail jobs against the standard-library model."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import brute_mail as B
from helpers import assert_same, dicts_as_rows, rows_of
from quillstack.operators import mail as ML
from quillstack.plans import mail_jobs as J


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = pq.read_table(os.path.join(folder, "mail_messages.parquet")).to_pylist()
    fetches = [B.normalise(r) for r in rows]
    readable = [f for f in fetches if f["date_ok"] and f["body_ok"]]
    return folder, fetches, readable, B.upsert(readable)


def test_headers_and_recipients(spark, case):
    folder, fetches, _, _ = case
    cols = ["fetch_seq", "message_id", "subject", "sender", "to_header", "date_text"]
    assert_same(rows_of(J.email_headers_job(spark, folder), cols), dicts_as_rows(fetches, cols))
    cols = ["fetch_seq", "message_id", "recipient"]
    assert_same(rows_of(J.email_recipients_job(spark, folder), cols), dicts_as_rows(fetches, cols))


def test_dates_and_bodies(spark, case):
    folder, fetches, _, _ = case
    cols = ["fetch_seq", "message_id", "date", "date_ok"]
    assert_same(rows_of(J.email_dates_job(spark, folder), cols), dicts_as_rows(fetches, cols))
    cols = ["fetch_seq", "message_id", "body", "body_ok"]
    assert_same(rows_of(J.email_body_job(spark, folder), cols), dicts_as_rows(fetches, cols))


def test_normalize_rejects_upsert(spark, case):
    folder, fetches, readable, table = case
    cols = ["fetch_seq", "message_id", "sender", "recipient", "subject", "body", "date", "labels"]
    assert_same(rows_of(J.email_normalize_job(spark, folder), cols), dicts_as_rows(readable, cols))
    seqs = J.email_normalize_job(spark, folder).select("fetch_seq", "seq").collect()
    order = [f for f in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_seq"]))]
    readable_ids = {f["fetch_seq"] for f in readable}
    assert {r["fetch_seq"]: r["seq"] for r in seqs} == {
        f["fetch_seq"]: i + 1 for i, f in enumerate(order) if f["fetch_seq"] in readable_ids}
    rejected = [dict(fetch_seq=f["fetch_seq"], message_id=f["message_id"],
                     reason="bad_date" if not f["date_ok"] else "bad_body")
                for f in fetches if not (f["date_ok"] and f["body_ok"])]
    cols = ["fetch_seq", "message_id", "reason"]
    assert_same(rows_of(J.email_rejects_job(spark, folder), cols), dicts_as_rows(rejected, cols))
    cols = ["id", "message_id", "sender", "recipient", "subject", "body", "date", "labels"]
    assert_same(rows_of(J.email_upsert_job(spark, folder), cols), dicts_as_rows(table.values(), cols))


def test_counts_and_since(spark, case):
    folder, _, readable, _ = case
    cutoff = dt.datetime(2025, 1, 1)
    existing = B.upsert([f for f in readable if f["fetched_at"] < cutoff])
    batch = {f["message_id"] for f in readable if f["fetched_at"] >= cutoff}
    expected = dict(inserted=len(batch - existing.keys()), updated=len(batch & existing.keys()))
    row = J.email_upsert_counts_job(spark, folder).collect()[0]
    assert row.asDict() == expected
    since = dt.datetime(2024, 11, 1)
    kept = []
    for f in readable:
        received = f["internal_ts"] if f["internal_ts"] is not None else f["date"]
        if received is None or received >= since:
            kept.append(dict(fetch_seq=f["fetch_seq"], message_id=f["message_id"], received=received))
    cols = ["fetch_seq", "message_id", "received"]
    assert_same(rows_of(J.emails_since_job(spark, folder), cols), dicts_as_rows(kept, cols))


def test_search_family(spark, case):
    folder, _, _, table = case
    matched = [dict(message_id=k) for k, e in table.items() if B.matches(e, "black friday")]
    assert_same(rows_of(J.email_text_match_job(spark, folder), ["message_id"]),
                dicts_as_rows(matched, ["message_id"]))
    window = [dict(message_id=k, date=e["date"]) for k, e in table.items() if B.in_year(e["date"], 2024)]
    assert_same(rows_of(J.email_year_window_job(spark, folder), ["message_id", "date"]),
                dicts_as_rows(window, ["message_id", "date"]))
    found = B.search(table, "black friday", 2024)
    expected = [dict(sender_domain=d, message_id=e["message_id"], date=e["date"]) for d, e in found.items()]
    cols = ["sender_domain", "message_id", "date"]
    assert_same(rows_of(J.black_friday_job(spark, folder), cols), dicts_as_rows(expected, cols))
    found = B.search(table, "black friday", 2024, full=True, clean=True)
    expected = [dict(sender_domain=d, message_id=e["message_id"], date=e["date"], sender=e["sender"])
                for d, e in found.items()]
    cols = ["message_id", "date", "sender", "sender_domain"]
    assert_same(rows_of(J.email_search_clean_job(spark, folder), cols), dicts_as_rows(expected, cols))


def test_search_params(spark, case):
    folder, _, _, table = case
    params = pq.read_table(os.path.join(folder, "mail_searches.parquet")).to_pylist()
    expected = []
    for p in params:
        if p["term"] is None or p["target_year"] is None:
            continue
        for d, e in B.search(table, p["term"], p["target_year"]).items():
            expected.append(dict(search_id=p["search_id"], target_year=p["target_year"], sender_domain=d,
                                 message_id=e["message_id"], date=e["date"]))
    cols = ["search_id", "target_year", "sender_domain", "message_id", "date"]
    assert_same(rows_of(J.email_search_params_job(spark, folder), cols), dicts_as_rows(expected, cols))


@pytest.mark.parametrize("compared", [0, 1000])
def test_few_and_many_searches_find_the_same(spark, monkeypatch, compared):
    """A few searches are plain string searches; no message is cut into pieces for them."""
    monkeypatch.setattr(ML, "MAX_COMPARED_PARAMS", compared)
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    texts = ["BLACK friday", "black\\friday", "50% off", "500 offers", "Gr\u00d6\u00dfe", None]
    email = spark.createDataFrame([(f"m{i}", day, f"a@d{i}.example", text, "!") for i, text in enumerate(texts)],
                                  "message_id string, date timestamp, sender string, subject string, body string")
    terms = {1: "black friday", 2: "black_friday", 3: "50\\% OFF", 4: "50%off", 5: "gr\u00f6\u00dfe!", 6: "", 7: "k\\\\f", 8: None, 9: "%"}
    params = spark.createDataFrame([(i, term, 2024) for i, term in terms.items()], "search_id long, term string, target_year int")
    found = ML.search_params(email, params)
    assert ("explode" in found._jdf.queryExecution().analyzed().toString()) == (compared == 0)
    hits = {(r.search_id, int(r.message_id[1:])) for r in found.collect()}
    every = set(range(len(texts)))
    expected = {1: {0}, 2: {0, 1}, 3: {2}, 4: {2, 3}, 5: {4}, 6: every, 7: {1}, 9: every}
    assert hits == {(search, i) for search, messages in expected.items() for i in messages}
