"""Requests to change the archive, replayed one by one in a plain-Python model."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute_tabs import Model, group_hash, sha
from helpers import assert_same, rows_of
from quillstack.functions.urls import without_query_param
from quillstack.operators.components import components
from quillstack.operators.edits import apply_edits
from quillstack.operators.tabs import merged_video_tabs, with_merged_videos
from quillstack.plans import archive_jobs, snapshot_jobs
from quillstack.plans.tab_store import TabStore
from quillstack.schemas import SNAPSHOT_FILE
from quillstack.sources import store_io

EDITS = ("edit_id long, requested_at timestamp, action string, file_id long, group_name string, url string, "
         "urls array<string>")


def _apply(model, edits):
    """The report of all requests, and the groups and links that are left."""
    tabs = {url: t["id"] for url, t in model.tab.items()}
    groups = {(g["file_id"], g["name"]): h for h, g in model.groups.items()}  # current id of each target
    links = {(key, link["tab_id"]): link["position"] for key, h in groups.items()
             for link in model.links.values() if link["group_id"] == h}
    times = {key: model.groups[h]["updated_at"] for key, h in groups.items()}
    report = []
    for e in sorted(edits, key=lambda e: (e["requested_at"], e["edit_id"])):
        key, reason, old, new, gone = (e["file_id"], e["group_name"]), None, None, None, []
        if e["action"] == "delete_tab":
            old = tabs.pop(e["url"], None)
            reason = "no_tab" if old is None else None
            gone = [x for x in links if x[1] == old]
        elif e["action"] not in ("delete_group", "replace_urls"):
            reason = "unknown_action"
        elif key not in groups:
            reason = "no_group"
        elif e["action"] == "delete_group":
            old = groups.pop(key)
            gone = [x for x in links if x[0] == key]
        else:
            old = groups[key]
            wanted = None if e["urls"] is None else group_hash(e["urls"])
            if wanted is None or wanted in {h for k, h in groups.items() if k != key}:
                reason = "no_urls" if wanted is None else "duplicate"
            else:
                groups[key] = new = wanted
                times[key] = e["requested_at"].replace(tzinfo=None)
        for x in gone:
            del links[x]
        report.append((e["edit_id"], e["action"], "rejected" if reason else "applied", reason, old, new, len(gone)))
    return (Counter(report), Counter((h, key[1], times[key]) for key, h in groups.items()),
            Counter((groups[key], tab_id, position) for (key, tab_id), position in links.items()), tabs)


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_all_requests_in_order(spark, request, folder, scratch_dir):
    folder = request.getfixturevalue(folder)
    report, groups, links, tabs = _apply(Model(_read(folder, "tab_snapshots")), _read(folder, "archive_edits"))
    assert_same(rows_of(archive_jobs.apply_archive_edits_job(spark, folder, scratch_dir)), report)
    stored = store_io.read_store(spark, scratch_dir)
    assert_same(rows_of(stored["tab_group"], ["id", "name", "updated_at"]), groups)
    assert_same(rows_of(stored["tab_group_tab"], ["group_id", "tab_id", "position"]), links)
    assert {r.url for r in stored["tab"].select("url").collect()} == tabs.keys()
    assert {r.violations for r in archive_jobs.I.constraint_violations(*stored.values()).collect()} == {0}


def _groups(spark, count):
    """``count`` made-up groups of one tab each, in files and with names of their number."""
    day = dt.datetime(2024, 1, 1)
    rows = [(sha(f"u{i}"), f"g{i}", [], sha(f"u{i}"), None, day, day, i) for i in range(count)]
    groups = spark.createDataFrame(rows, "id string, name string, tags array<string>, url_hash string, saved_at timestamp_ntz, "
                                         "created_at timestamp_ntz, updated_at timestamp_ntz, file_id long")
    links = groups.select(F.sha2(F.concat("id", "id"), 256).alias("id"), F.col("id").alias("tab_id"),
                          F.col("id").alias("group_id"), F.lit(0).alias("position"), F.col("created_at").alias("added_at"))
    tab = groups.select("id", F.concat(F.lit("u"), "file_id").alias("url"))
    return tab, groups.drop("file_id"), links, groups.select("file_id", "name", "url_hash")


def test_a_chain_of_a_thousand_dependent_requests(spark):
    """Each group takes the URLs that the one before it has just given up."""
    n = 1000
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    edits = [(i, start + dt.timedelta(seconds=i), "replace_urls", i, f"g{i}", None, ["new" if i == 0 else f"u{i - 1}"])
             for i in range(n)]
    edits.append((n, start, "replace_urls", 5, "g5", None, ["u4"]))  # too early: the fourth group still has it
    done = apply_edits(*_groups(spark, n), spark.createDataFrame(edits, EDITS))
    assert Counter(r.reason for r in done.report.collect()) == {None: n, "duplicate": 1}
    assert {r.name: r.id for r in done.tab_group.collect()} == {
        f"g{i}": sha("new" if i == 0 else f"u{i - 1}") for i in range(n)}


def test_components(spark):
    rng = random.Random(3)
    links = [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)] + [(f"c{i}", f"c{i + 1}") for i in range(400)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    root = {node: node for link in links for node in link}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        root[top(a)] = top(b)
    assert found.keys() == root.keys() and set(found.values()) <= root.keys()
    assert len({(top(node), name) for node, name in found.items()}) == len({top(node) for node in root}) == len(set(found.values()))


@pytest.mark.parametrize("url,expected", [
    ("https://youtube.com/watch?t=1", "https://youtube.com/watch"), ("https://youtube.com/watch?#t=1", "https://youtube.com/watch#t=1"),
    ("https://youtube.com/watch?v=1&t=2&&x&t#a?t=3", "https://youtube.com/watch?v=1&&x#a?t=3"),
    ("https://youtube.com/watch?time=1&T=2&t=3&a=b?t=4", "https://youtube.com/watch?time=1&T=2&a=b?t=4"), ("about:blank", "about:blank")])
def test_urls_without_playback_time(spark, url, expected):
    assert spark.createDataFrame([(url,)], "u string").select(without_query_param(F.col("u"), "t")).first()[0] == expected


def test_merged_videos(spark, odd, scratch_dir):
    files = _read(odd, "tab_snapshots")
    saved = {(r.file_id, r.position): r.resume_url for r in snapshot_jobs.video_resume_urls_job(spark, odd).collect()}

    def merged(url):
        if "youtube.com/watch" not in url:
            return url
        page, mark, fragment = url.partition("#")
        path, _, query = page.partition("?")
        query = "&".join(p for p in query.split("&") if p.split("=")[0] != "t")
        return path + (f"?{query}" if query else "") + mark + fragment

    class Merged(Model):
        def _ingest(self, f):
            tabs = [t | {"url": merged(saved[f["file_id"], i])} for i, t in enumerate(f["tabs"])]
            super()._ingest(f | {"tabs": tabs})

    model = Merged(files)
    assert model.tab.keys() != Model(files).tab.keys()
    urls, last = {}, {}
    for e in model.entries:
        last[e["url"]] = saved[e["file_id"], e["position"]]
        urls.setdefault(e["url"], set()).add(last[e["url"]])
    groups = Counter(link["url"] for link in model.links.values())
    expected = Counter((u, t["title"], t["created_at"], t["updated_at"], len(urls[u]), last[u], groups[u])
                       for u, t in model.tab.items())
    assert_same(rows_of(snapshot_jobs.merge_video_tabs_job(spark, odd, scratch_dir)), expected)
    stored = store_io.read_store(spark, scratch_dir)
    assert_same(rows_of(stored["tab_group"], ["id", "name"]), Counter((g["id"], g["name"]) for g in model.groups.values()))


def test_playback_times_do_not_split_a_video(spark):
    """Two files with one video at different times; the second time was captured. The files are made up."""
    page = "https://www.youtube.com/watch?v=1"
    files = [json.dumps({"groups": [{"name": name}], "tabs": [{"title": name, "url": url, "group": name}]})
             for name, url in (("a", page + "&t=5"), ("b", page))]
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(i, f"/landing/tabs/tabs{i}.json", day, text) for i, text in enumerate(files)], SNAPSHOT_FILE)
    playback = spark.createDataFrame([(1, 0, 70.9), (1, 0, 70.9), (1, 9, 1.0)], "file_id long, tab_index int, seconds double")
    merged = TabStore(with_merged_videos(TabStore.from_records(records).parsed, playback))
    (row,) = merged_video_tabs(merged.parsed, merged.links).collect()
    assert (row.url, row.title, row.saved_urls, row.last_url, row.groups) == (page, "b", 2, page + "&t=70", 1)
