"""Merging batches into stored tables, archiving landed files, and exports."""

from __future__ import annotations

import datetime as dt
import json
import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_mail
from brute_tabs import Model, sha
from helpers import assert_same, dicts_as_rows, rows_of
from quillstack.operators import mail as ML
from quillstack.plans import archive_jobs, mail_jobs
from quillstack.plans import snapshot_jobs as J
from quillstack.plans.inputs import snapshot_records
from quillstack.plans.stored_tables import add_groups, email_counts, ingest_snapshots, upsert_emails, upsert_tabs
from quillstack.plans.tab_store import TabStore
from quillstack.sources import export, store_io

TAB = ["id", "title", "url", "favicon_url", "created_at", "updated_at"]
GROUP = ["id", "name", "tags", "url_hash", "saved_at", "created_at", "updated_at"]
LINK = ["tab_id", "group_id", "position", "added_at"]


@pytest.fixture(scope="module")
def model(odd):
    return Model(pq.read_table(os.path.join(odd, "tab_snapshots.parquet")).to_pylist())


def test_batches_of_files_give_the_same_tables(spark, odd, model, scratch_dir):
    parsed = TabStore.from_records(snapshot_records(spark, odd)).materialized().parsed
    half = len(model.files) // 2
    for batch in (f"seq <= {half}", f"seq > {half}", f"seq <= {half}"):  # the first comes twice
        part = TabStore(parsed.where(batch))
        upsert_tabs(part.entries, scratch_dir)
        add_groups(part.first_declarations, scratch_dir)
    tables = store_io.read_store(spark, scratch_dir)
    assert_same(rows_of(tables["tab"], TAB), dicts_as_rows(model.tab.values(), TAB))
    assert_same(rows_of(tables["tab_group"], GROUP), dicts_as_rows(model.groups.values(), GROUP))
    assert_same(rows_of(tables["tab_group_tab"], LINK), dicts_as_rows(model.links.values(), LINK))


def test_older_mail_does_not_replace_newer(spark, odd, scratch_dir):
    fetches = ML.normalized(mail_jobs.parsed(spark, odd))
    middle = F.lit(dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc))
    upsert_emails(fetches.where(F.col("fetched_at") >= middle), scratch_dir)
    got = upsert_emails(fetches.where(F.col("fetched_at") < middle), scratch_dir)
    rows = [brute_mail.normalise(r) for r in pq.read_table(os.path.join(odd, "mail_messages.parquet")).to_pylist()]
    expected = brute_mail.upsert([r for r in rows if r["date_ok"] and r["body_ok"]])
    assert_same(rows_of(got), dicts_as_rows(expected.values(), got.columns))


def test_ingest_emails_twice(spark, odd, scratch_dir):
    first = rows_of(mail_jobs.ingest_emails_job(spark, odd, store_dir=scratch_dir))
    rows = [brute_mail.normalise(r) for r in pq.read_table(os.path.join(odd, "mail_messages.parquet")).to_pylist()]
    since = dt.datetime(2024, 11, 1)
    taken = [r for r in rows if r["date_ok"] and r["body_ok"]
             and ((r["internal_ts"] or r["date"]) is None or (r["internal_ts"] or r["date"]) >= since)]
    expected = brute_mail.upsert(taken)
    cols = ["id", "message_id", "sender", "recipient", "subject", "body", "date", "labels"]
    assert_same(first, dicts_as_rows(expected.values(), cols))
    assert_same(rows_of(mail_jobs.ingest_emails_job(spark, odd, store_dir=scratch_dir)), first)
    counts = email_counts(spark, scratch_dir).select("inserted", "updated").collect()
    assert sorted(map(tuple, counts)) == [(0, len(expected)), (len(expected), 0)]


def test_a_run_stopped_between_two_tables_shows_nothing(spark, odd, model, scratch_dir, monkeypatch):
    records = snapshot_records(spark, odd).where("path like '/landing/tabs/tabs%'")
    middle = sorted(f["modified_at"] for f in model.files)[len(model.files) // 2]
    ingest_snapshots(records.where(F.col("modified_at") < F.lit(middle)), scratch_dir)
    before = {name: rows_of(df) for name, df in store_io.read_store(spark, scratch_dir).items()}
    write = store_io.Batch.write

    def stop(self, table, rows):
        if table == "tab_group":
            raise RuntimeError("stopped for the test")
        return write(self, table, rows)

    monkeypatch.setattr(store_io.Batch, "write", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        ingest_snapshots(records, scratch_dir)
    monkeypatch.undo()
    assert {name: rows_of(df) for name, df in store_io.read_store(spark, scratch_dir).items()} == before
    ingest_snapshots(records, scratch_dir)
    tables = store_io.read_store(spark, scratch_dir)
    assert_same(rows_of(tables["tab"], TAB), dicts_as_rows(model.tab.values(), TAB))
    assert_same(rows_of(tables["tab_group_tab"], LINK), dicts_as_rows(model.links.values(), LINK))


def test_a_batch_writes_only_its_own_rows(spark, odd, model, scratch_dir):
    records = snapshot_records(spark, odd)
    late = [f for f in sorted(model.parsed.values(), key=lambda f: f["seq"]) if f["reason"] is None][-3:]
    ids = [f["file_id"] for f in late]
    ingest_snapshots(records.where(~F.col("file_id").isin(ids)), scratch_dir)
    first = store_io.live_batches(spark, scratch_dir, "tab")
    ingest_snapshots(records, scratch_dir)
    (second,) = set(store_io.live_batches(spark, scratch_dir, "tab")) - set(first)
    assert store_io.read_rows(spark, scratch_dir, "tab", [second]).count() == len({t["url"] for f in late for t in f["tabs"]})
    assert store_io.read_rows(spark, scratch_dir, "snapshot_log", [second]).count() == 3
    ingest_snapshots(records, scratch_dir)  # nothing new, so nothing is written
    assert len(store_io.live_batches(spark, scratch_dir, "tab")) == 2


def test_late_batches_are_merged_with_a_compacted_base(spark, odd, model, scratch_dir):
    """The files that arrived first are taken in last, after two compactions."""
    records = snapshot_records(spark, odd)
    parts = [f"pmod(hash(file_id), 3) = {i}" for i in (2, 1, 0)]
    for part in parts[:2]:
        ingest_snapshots(records.where(part), scratch_dir)
        store_io.compact(spark, scratch_dir)
    assert len(store_io.live_batches(spark, scratch_dir, "tab")) == 1
    ingest_snapshots(records.where(parts[2]), scratch_dir)
    tables = store_io.read_store(spark, scratch_dir)
    assert_same(rows_of(tables["tab"], TAB), dicts_as_rows(model.tab.values(), TAB))
    assert_same(rows_of(tables["tab_group"], GROUP), dicts_as_rows(model.groups.values(), GROUP))
    assert_same(rows_of(tables["tab_group_tab"], LINK), dicts_as_rows(model.links.values(), LINK))


def test_mail_is_committed_page_by_page(spark, odd, scratch_dir, monkeypatch):
    """A run stopped in its third page keeps two, and goes on after them."""
    whole = rows_of(mail_jobs.ingest_emails_job(spark, odd, store_dir=os.path.join(scratch_dir, "whole")))
    root, pages = os.path.join(scratch_dir, "pages"), []
    write = store_io.Batch.write

    def stop(self, table, rows):
        pages.append(self.id)
        if len(set(pages)) == 3 and table == "email":
            raise RuntimeError("stopped for the test")
        return write(self, table, rows)

    monkeypatch.setattr(store_io.Batch, "write", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        mail_jobs.ingest_emails_job(spark, odd, store_dir=root, run="november", page_fetches=40)
    monkeypatch.undo()
    kept = store_io.live_batches(spark, root, "email")
    assert len(kept) == 2
    got = mail_jobs.ingest_emails_job(spark, odd, store_dir=root, run="november", page_fetches=40)
    assert_same(rows_of(got), whole)
    assert set(kept) < set(store_io.live_batches(spark, root, "email"))
    fetched = pq.read_table(os.path.join(odd, "mail_messages.parquet")).num_rows
    assert email_counts(spark, root).agg(F.sum("fetches")).first()[0] == fetched


def test_ingest_report(spark, odd, model, scratch_dir):
    cols = ["file_id", "seq", "status", "reason", "tabs", "groups_stored", "groups_duplicate"]
    expected = []
    for f in model.parsed.values():
        mine = lambda rows: sum(r["file_id"] == f["file_id"] for r in rows)
        expected.append(dict(file_id=f["file_id"], seq=f["seq"], reason=f["reason"],
                             status="rejected" if f["reason"] else "ingested", tabs=mine(model.entries),
                             groups_stored=mine(model.groups.values()), groups_duplicate=mine(model.duplicates)))
    for _ in range(2):
        got = archive_jobs.ingest_snapshots_job(spark, odd, store_dir=scratch_dir)
        assert_same(rows_of(got, cols), dicts_as_rows(expected, cols))
    tables = store_io.read_store(spark, os.path.join(scratch_dir, "tables"))
    assert_same(rows_of(tables["tab"], TAB), dicts_as_rows(model.tab.values(), TAB))


def test_exports_hold_one_file_at_a_time():
    batch = pa.RecordBatch.from_pydict({"file_id": list(range(200)), "json": [str(i) * 50_000 for i in range(200)]})
    tracemalloc.start()
    try:
        assert [(r["file_id"], len(r["json"])) for r in export.single_rows(batch)] == [
            (i, 50_000 * len(str(i))) for i in range(200)]
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


def test_exports_read_back(spark, odd, model, scratch_dir):
    out = os.path.join(scratch_dir, "files")
    rows = {r["file_id"]: r for r in archive_jobs.export_snapshots_job(spark, odd, out_dir=out).collect()}
    usable = {i: f for i, f in model.parsed.items() if f["reason"] is None}
    assert rows.keys() == usable.keys()
    on_disk = {}
    for name in os.listdir(out):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8", newline="") as f:
                on_disk[int(name[name.rindex("(") + 1:name.rindex(")")])] = f.read()
    for i, f in usable.items():
        assert on_disk[i] == rows[i]["json"]
        back = json.loads(on_disk[i])
        assert [(t["title"], t["url"], t["favIconUrl"]) for t in back["tabs"]] == [
            (t["title"], t["url"], t["favicon_url"]) for t in f["tabs"]]
        names = [g["name"].strip() for g in (f["groups"] or [])[:1] if g["name"].strip()]
        assert rows[i]["file_name"] == (f"tabs_{names[0]}.json" if names else "tabs.json")


def test_lookups(spark, odd, model):
    groups = model.groups.values()
    cols = ["id", "name", "saved_at"]
    assert_same(rows_of(J.groups_by_name_job(spark, odd), cols),
                dicts_as_rows([g for g in groups if g["name"].lower() == "reading list"], cols))
    pairs = [dict(id=g["id"], tag=t) for g in groups for t in model.combined_tags(g)]
    assert_same(rows_of(J.group_tag_pairs_job(spark, odd), ["id", "tag"]), dicts_as_rows(pairs, ["id", "tag"]))
    assert_same(rows_of(J.distinct_group_names_job(spark, odd), ["name"]),
                dicts_as_rows([dict(name=n) for n in {g["name"] for g in groups}], ["name"]))
    cols = ["id", "url", "title"]
    assert_same(rows_of(J.tabs_by_url_pattern_job(spark, odd), cols),
                dicts_as_rows([t for t in model.tab.values() if "youtube.com/watch" in t["url"]], cols))


def test_open_groups(spark, odd, model):
    expected, latest, url_tags = [], model.latest(), model.url_tags()
    for r in pq.read_table(os.path.join(odd, "open_requests.parquet")).to_pylist():
        row = dict(request_id=r["request_id"], group_id=None, position=None)
        key = (r["group_name"] or "").lower()
        if r["tags"]:
            expected += [row | dict(mode="tags", url=u) for u, t in url_tags.items() if set(r["tags"]) <= set(t)]
        elif r["group_name"] is not None:
            ids = ({i for i, g in model.groups.items() if g["name"].lower() == key} if r["merge"]
                   else {latest[key]["id"]} if key in latest else set())
            expected += [row | dict(mode="merge" if r["merge"] else "latest", group_id=k["group_id"],
                                    position=k["position"], url=k["url"])
                         for k in model.links.values() if k["group_id"] in ids]
    cols = ["request_id", "mode", "group_id", "position", "url"]
    assert_same(rows_of(archive_jobs.open_groups_job(spark, odd), cols), dicts_as_rows(expected, cols))


def test_deleting_an_existing_tab(spark, odd, model):
    url = next(k["url"] for k in model.links.values())
    schema = "edit_id long, requested_at timestamp, action string, file_id long, group_name string, url string, urls array<string>"
    edits = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "delete_tab", None, None, url, None)], schema)
    s = TabStore.from_records(snapshot_records(spark, odd)).materialized()
    tab, group, links = archive_jobs.I.cascade_delete(s.tab, s.tab_group, s.tab_group_tab, s.first_declarations, edits)
    assert_same(rows_of(tab, ["url"]), dicts_as_rows([t for u, t in model.tab.items() if u != url], ["url"]))
    assert group.count() == len(model.groups)
    assert_same(rows_of(links, LINK),
                dicts_as_rows([k for k in model.links.values() if k["tab_id"] != sha(url)], LINK))


def test_ids_and_sizes(spark, odd, model):
    ids = archive_jobs.surrogate_ids_job(spark, odd).where("table_name != 'email'")
    expected = [dict(table_name="tab", natural_key=u, id=sha(u)) for u in model.tab]
    expected += [dict(table_name="tab_group", natural_key=h, id=h) for h in model.groups]
    assert_same(rows_of(ids), dicts_as_rows(expected, ids.columns))
    sizes = {r["table_name"]: r for r in archive_jobs.table_size_job(spark, odd).collect()}
    assert sizes["tab"]["rows"] == len(model.tab) and sizes["tab_group_tab"]["rows"] == len(model.links)
    assert sizes["tab"]["bytes"] >= sum(len(u.encode()) for u in model.tab)
