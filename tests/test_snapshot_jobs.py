"""Snapshot and tab-archive jobs against the brute-force model."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from brute_tabs import Model, byte_key, sha
from helpers import assert_same, dicts_as_rows, rows_of
from quillstack.plans import snapshot_jobs as J

FOLDERS = ["tiny", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = pq.read_table(os.path.join(folder, "tab_snapshots.parquet")).to_pylist()
    return folder, Model(rows)


def test_scan(spark, case):
    folder, m = case
    df = J.scan_snapshot_files_job(spark, folder)
    cols = ["file_id", "path", "file_name", "seq"]
    assert_same(rows_of(df, cols), dicts_as_rows(m.files, cols))


def test_rejects(spark, case):
    folder, m = case
    expected = [p for p in m.parsed.values() if p["reason"] is not None]
    assert_same(rows_of(J.snapshot_rejects_job(spark, folder), ["file_id", "path", "reason"]),
                dicts_as_rows(expected, ["file_id", "path", "reason"]))


@pytest.mark.parametrize("job,shape", [(J.read_url_array_job, "url_array"),
                                       (J.read_url_lines_job, "url_lines"),
                                       (J.read_tab_array_job, "tab_array")])
def test_shape_readers(spark, case, job, shape):
    folder, m = case
    expected = []
    for p in m.parsed.values():
        if p["shape"] == shape:
            for i, t in enumerate(p["tabs"]):
                expected.append(dict(file_id=p["file_id"], seq=p["seq"], position=i, **t))
    cols = ["file_id", "seq", "position", "title", "url", "favicon_url", "group_name"]
    assert_same(rows_of(job(spark, folder), cols), dicts_as_rows(expected, cols))


def test_envelope(spark, case):
    folder, m = case
    df = J.read_snapshot_envelope_job(spark, folder)
    expected = [p for p in m.parsed.values() if p["shape"] == "envelope"]
    assert_same(rows_of(df, ["file_id", "seq", "saved_at"]),
                dicts_as_rows(expected, ["file_id", "seq", "saved_at"]))


def test_entries(spark, case):
    folder, m = case
    cols = ["file_id", "seq", "ingest_ts", "position", "title", "url", "favicon_url", "group_name"]
    assert_same(rows_of(J.tab_positions_job(spark, folder), cols), dicts_as_rows(m.entries, cols))


def test_group_url_lists_and_hash(spark, case):
    folder, m = case
    cols = ["file_id", "seq", "group_index", "name", "tags", "urls"]
    assert_same(rows_of(J.group_url_lists_job(spark, folder), cols), dicts_as_rows(m.declarations, cols))
    cols = ["file_id", "group_index", "url_hash"]
    assert_same(rows_of(J.group_fingerprint_job(spark, folder), cols), dicts_as_rows(m.declarations, cols))
    assert_same(rows_of(J.sql_group_hash_job(spark, folder), cols), dicts_as_rows(m.declarations, cols))


def test_tab_upsert(spark, case):
    folder, m = case
    cols = ["id", "title", "url", "favicon_url", "created_at", "updated_at"]
    assert_same(rows_of(J.tab_upsert_job(spark, folder), cols), dicts_as_rows(m.tab.values(), cols))
    audit = [dict(url=u, created_at=t["created_at"], updated_at=t["updated_at"], sightings=m.sightings[u])
             for u, t in m.tab.items()]
    cols = ["url", "created_at", "updated_at", "sightings"]
    assert_same(rows_of(J.tab_audit_times_job(spark, folder), cols), dicts_as_rows(audit, cols))


def test_groups_and_links(spark, case):
    folder, m = case
    cols = ["id", "name", "tags", "url_hash", "saved_at", "created_at", "updated_at"]
    assert_same(rows_of(J.group_insert_job(spark, folder), cols), dicts_as_rows(m.groups.values(), cols))
    cols = ["file_id", "group_index", "name", "url_hash", "kept_file_id", "kept_name"]
    assert_same(rows_of(J.group_duplicates_job(spark, folder), cols), dicts_as_rows(m.duplicates, cols))
    cols = ["tab_id", "group_id", "position", "added_at"]
    assert_same(rows_of(J.membership_insert_job(spark, folder), cols), dicts_as_rows(m.links.values(), cols))


def test_latest_and_versions(spark, case):
    folder, m = case
    latest = m.latest()
    expected = [dict(name_key=k, id=g["id"], name=g["name"], saved_at=g["saved_at"]) for k, g in latest.items()]
    cols = ["name_key", "id", "name", "saved_at"]
    assert_same(rows_of(J.latest_group_job(spark, folder), cols), dicts_as_rows(expected, cols))
    urls = [dict(name_key=k, group_id=g["id"], name=g["name"], position=link["position"], url=link["url"])
            for k, g in latest.items() for link in m.links.values() if link["group_id"] == g["id"]]
    cols = ["name_key", "group_id", "name", "position", "url"]
    assert_same(rows_of(J.latest_group_urls_job(spark, folder), cols), dicts_as_rows(urls, cols))
    versions = J.group_versions_job(spark, folder).collect()
    by_key = {}
    for r in versions:
        by_key.setdefault(r["name_key"], []).append(r)
    for key, rows in by_key.items():
        assert sorted(r["version"] for r in rows) == list(range(1, len(rows) + 1))
        assert all(r["versions"] == len(rows) for r in rows)
        newest = [r for r in rows if r["version"] == 1][0]
        assert newest["id"] == latest[key]["id"]


def test_tags(spark, case):
    folder, m = case
    expected = [dict(id=g["id"], tags=m.combined_tags(g)) for g in m.groups.values()]
    assert_same(rows_of(J.group_combined_tags_job(spark, folder), ["id", "tags"]),
                dicts_as_rows(expected, ["id", "tags"]))
    url_tags = m.url_tags()
    expected = [dict(id=sha(u), url=u, tags=t) for u, t in url_tags.items()]
    assert_same(rows_of(J.url_combined_tags_job(spark, folder), ["id", "url", "tags"]),
                dicts_as_rows(expected, ["id", "url", "tags"]))
    wanted = ["reading", "list"]
    expected = [dict(url=u) for u, t in url_tags.items() if all(w in t for w in wanted)]
    assert_same(rows_of(J.urls_by_tags_job(spark, folder), ["url"]), dicts_as_rows(expected, ["url"]))
    expected = [dict(url=u) for u, t in url_tags.items()
                if all(any(x.lower() == w.lower() for x in t) for w in ["READING", "list"])]
    assert_same(rows_of(J.urls_by_tags_ignore_case_job(spark, folder), ["url"]), dicts_as_rows(expected, ["url"]))
    tags = {t for g in m.groups.values() for t in m.combined_tags(g)}
    assert_same(rows_of(J.distinct_tags_job(spark, folder), ["unique_tag"]),
                dicts_as_rows([dict(unique_tag=t) for t in tags], ["unique_tag"]))


def test_tab_lookups(spark, case):
    folder, m = case
    ranked = sorted(m.tab.values(), key=lambda t: (-t["updated_at"].timestamp(), byte_key(t["url"])))[:10]
    expected = [dict(rank=i + 1, url=t["url"], updated_at=t["updated_at"]) for i, t in enumerate(ranked)]
    cols = ["rank", "url", "updated_at"]
    assert_same(rows_of(J.recent_tabs_job(spark, folder), cols), dicts_as_rows(expected, cols))
    videos = [t for t in m.tab.values() if "youtube.com/watch" in t["url"]]
    picked = sorted(videos, key=lambda t: sha("s1" + t["url"]))[:3]
    expected = [dict(rank=i + 1, url=t["url"]) for i, t in enumerate(picked)]
    assert_same(rows_of(J.random_tabs_job(spark, folder), ["rank", "url"]), dicts_as_rows(expected, ["rank", "url"]))


def test_tabs_with_groups(spark, case):
    folder, m = case
    expected = []
    linked = set()
    for link in m.links.values():
        t = m.tab[link["url"]]
        g = m.groups[link["group_id"]]
        linked.add(link["url"])
        expected.append(dict(id=t["id"], title=t["title"], url=t["url"], favicon_url=t["favicon_url"],
                             group_id=g["id"], name=g["name"], tags=g["tags"]))
    for u, t in m.tab.items():
        if u not in linked:
            expected.append(dict(id=t["id"], title=t["title"], url=u, favicon_url=t["favicon_url"],
                                 group_id=None, name=None, tags=None))
    cols = ["id", "title", "url", "favicon_url", "group_id", "name", "tags"]
    assert_same(rows_of(J.tabs_with_groups_job(spark, folder), cols), dicts_as_rows(expected, cols))
