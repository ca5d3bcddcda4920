"""Streams stopped and restarted between landings, the persisted store, and resume URLs of captured videos."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute_mail
from brute_tabs import Model
from helpers import assert_same, dicts_as_rows, rows_of
from quillstack.plans import archive_jobs, mail_jobs
from quillstack.plans import snapshot_jobs as J
from quillstack.plans.inputs import mail_messages, snapshot_records
from quillstack.plans.stored_tables import  snapshot_report
from quillstack.sources import store_io
from quillstack.streaming import snapshots

LINK = ["tab_id", "group_id", "position", "added_at"]


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def model(odd):
    return Model(table(odd, "tab_snapshots"))


@pytest.fixture(scope="module")
def emails(odd):
    fetches = [brute_mail.normalise(r) for r in table(odd, "mail_messages")]
    return brute_mail.upsert([r for r in fetches if r["date_ok"] and r["body_ok"]])


def test_snapshot_stream(spark, odd, model, scratch_dir):
    landed, checkpoint = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "checkpoint")
    records = snapshot_records(spark, odd)
    for half in (0, 1, None):  # the last restart finds nothing new
        if half is not None:
            records.where(f"pmod(hash(file_id), 2) = {half}").repartition(3).write.mode("append").parquet(landed)
        stream = snapshots.snapshot_record_stream(spark, landed, max_files_per_trigger=2)
        snapshots.start_snapshot_ingest(stream, scratch_dir, checkpoint).awaitTermination()
    report = snapshot_report(spark, scratch_dir)
    stored = Counter(g["file_id"] for g in model.groups.values())
    tabs = Counter(e["file_id"] for e in model.entries)
    again = Counter(d["file_id"] for d in model.duplicates)
    assert_same(rows_of(report), Counter(
        (i, f["seq"], "rejected" if f["reason"] else "ingested", f["reason"], tabs[i], stored[i], again[i])
        for i, f in model.parsed.items()))
    links = store_io.read_store_table(spark, scratch_dir, "tab_group_tab")
    assert_same(rows_of(links, LINK), dicts_as_rows(model.links.values(), LINK))


def test_persisted_store(spark, odd, model, emails, scratch_dir):
    listing = archive_jobs.persist_store_job(spark, odd, scratch_dir).collect()
    assert [(r.position, r.column_name, r.data_type) for r in listing if r.table_name == "tab_group_tab"] == [
        (1, "id", "string"), (2, "tab_id", "string"), (3, "group_id", "string"), (4, "position", "int"),
        (5, "added_at", "timestamp_ntz")]
    tables = store_io.read_store(spark, scratch_dir)
    for name, rows in {"tab": model.tab, "tab_group": model.groups, "email": emails}.items():
        assert_same(rows_of(tables[name]), dicts_as_rows(rows.values(), tables[name].columns))
    assert_same(rows_of(tables["tab_group_tab"], LINK), dicts_as_rows(model.links.values(), LINK))


def test_captured_videos_resume(spark, odd, model):
    seconds = {(r["file_id"], r["tab_index"]): math.floor(r["seconds"])
               for r in table(odd, "tab_playback") if r["seconds"] is not None}

    def resumed(url, t):
        if t is None or "youtube.com/watch" not in url:
            return url
        page, mark, fragment = url.partition("#")
        path, _, query = page.partition("?")
        params = query.split("&") if query else []
        names = [p.partition("=")[0] for p in params]
        at = names.index("t") if "t" in names else len(params)
        kept = [p for p, name in zip(params, names) if name != "t"]
        return f"{path}?{'&'.join([*kept[:at], f't={t}', *kept[at:]])}{mark}{fragment}"

    expected = Counter((e["file_id"], e["position"], e["url"], resumed(e["url"], seconds.get((e["file_id"], e["position"]))))
                       for e in model.entries)
    assert any(url != to for _, _, url, to in expected)
    assert_same(rows_of(J.video_resume_urls_job(spark, odd)), expected)


def test_read_messages(spark, odd):
    rows = sorted(table(odd, "mail_messages"), key=lambda r: (r["fetched_at"], r["fetch_seq"]))
    expected = Counter((r["fetch_seq"], i, r["id"], r["threadId"], brute_mail.normalise(r)["internal_ts"])
                       for i, r in enumerate(rows, 1))
    assert_same(rows_of(mail_jobs.read_messages_job(spark, odd), ["fetch_seq", "seq", "message_id", "threadId", "internal_ts"]),
                expected)
