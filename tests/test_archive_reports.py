"""Merge reports, daily ingest counts, tab weights, suggested tags and word search, against plain-Python models."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute_mail
from brute_tabs import Model, byte_key, sha
from helpers import assert_same, rows_of
from quillstack.operators.word_search import search_words
from quillstack.plans import archive_jobs
from quillstack.plans import snapshot_jobs as J
from quillstack.sources import store_io


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def model(odd):
    return Model(table(odd, "tab_snapshots"))


def test_merge_report(spark, odd, model, scratch_dir):
    since = dt.datetime(2025, 1, 1)
    early = Model([r for r in table(odd, "tab_snapshots") if r["modified_at"].replace(tzinfo=None) < since])
    seen = {e["url"] for e in model.entries if e["ingest_ts"] >= since}
    sizes = [("tab", early.tab, model.tab, len(seen & early.tab.keys())), ("tab_group", early.groups, model.groups, 0),
             ("tab_group_tab", early.links, model.links, 0)]
    assert seen and early.tab
    got = J.merge_snapshots_job(spark, odd, scratch_dir)
    assert_same(rows_of(got), Counter((name, len(a), len(b) - len(a), n, len(b)) for name, a, b, n in sizes))
    tabs = store_io.read_store_table(spark, scratch_dir, "tab")
    assert_same(rows_of(tabs, ["url", "title"]), Counter((t["url"], t["title"]) for t in model.tab.values()))
    again = J.merge_snapshots_job(spark, odd, scratch_dir)
    assert {row.inserted for row in again.collect()} == {0}


def test_daily_ingest_counts(spark, odd, model, scratch_dir):
    files = [(f["ingest_ts"].date(), f["reason"] is not None) for f in model.parsed.values()]
    expected = Counter((day, files.count((day, False)), sum(d < day and not bad for d, bad in files),
                        sum(d <= day and bad for d, bad in files)) for day in {d for d, _ in files})
    assert_same(rows_of(archive_jobs.snapshot_ingest_counts_job(spark, odd, scratch_dir)), expected)


def test_tab_weights(spark, odd, model):
    names = defaultdict(list)
    for g in model.groups.values():
        names[g["name"].lower()].append(g)
    urls = defaultdict(set)
    for link in model.links.values():
        urls[link["group_id"]].add(link["url"])
    expected = Counter()
    for name, groups in names.items():
        groups.sort(key=lambda g: (g["saved_at"] is not None, g["saved_at"] or dt.datetime.min, g["created_at"], g["id"]),
                    reverse=True)
        for url in set().union(*(urls[g["id"]] for g in groups)):
            held = [n for n, g in enumerate(groups, 1) if url in urls[g["id"]]]
            expected[name, url, held[-1], held[0], len(held), held[0] > 1, len(held) / held[-1]] += 1
    assert_same(rows_of(J.group_tab_weights_job(spark, odd)), expected)


def test_suggested_tags(spark, odd, model):
    def domain(url):
        found = re.match(r"(?i:https?)://([^/?#]+)", url)
        return found and found[1].lower()

    support = defaultdict(Counter)
    tags = model.url_tags()
    for url, own in tags.items():
        support[domain(url)].update(t for t in own if t)
    expected = Counter()
    for url in model.tab.keys() - tags.keys():
        if domain(url) and support[domain(url)]:
            tag, n = min(support[domain(url)].items(), key=lambda x: (-x[1], byte_key(x[0])))
            expected[url, domain(url), tag, n] += 1
    assert expected
    assert_same(rows_of(J.auto_tag_tabs_job(spark, odd)), expected)


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_search_archive(spark, odd, model):
    fetches = [brute_mail.normalise(r) for r in table(odd, "mail_messages")]
    mail = brute_mail.upsert([r for r in fetches if r["date_ok"] and r["body_ok"]])
    texts = [("tab", t["url"], f"{t['title'] or ''} {t['url']}") for t in model.tab.values()]
    texts += [("email", k, f"{m['subject'] or ''} {m['body'] or ''}") for k, m in mail.items()]
    expected = Counter()
    for search in table(odd, "mail_searches"):
        asked = set(words(search["term"] or ""))
        for source, key, text in texts:
            found = words(text)
            if asked and asked <= set(found):
                expected[search["search_id"], source, key, sum(w in asked for w in found)] += 1
    assert expected
    assert_same(rows_of(archive_jobs.search_archive_job(spark, odd)), expected)


def test_search_words(spark):
    texts = spark.createDataFrame([("a", "1", "Red_fish, red FISH; one fish"), ("a", "2", "redfish"), ("a", "3", None)],
                                  "source string, key string, text string")
    searches = spark.createDataFrame([(1, "fish%RED"), (2, "fish fish"), (3, "%"), (4, None), (5, "red blue")],
                                     "search_id long, term string")
    assert rows_of(search_words(texts, searches)) == Counter({(1, "a", "1", 5): 1, (2, "a", "1", 3): 1})


def test_snapshot_changes(spark, odd, model, scratch_dir):
    expected, seen = Counter(), set()
    for f in sorted(model.parsed.values(), key=lambda f: f["seq"]):
        if f["reason"] is None:
            urls = {t["url"] for t in f["tabs"]}
            expected.update((f["file_id"], f["seq"], "tab", sha(u), None, "update" if u in seen else "insert") for u in urls)
            seen |= urls
    place = {h: (g["file_id"], model.parsed[g["file_id"]]["seq"]) for h, g in model.groups.items()}
    expected.update((*place[h], "tab_group", None, h, "insert") for h in model.groups)
    expected.update((*place[k["group_id"]], "tab_group_tab", k["tab_id"], k["group_id"], "insert") for k in model.links.values())
    assert_same(rows_of(archive_jobs.snapshot_changes_job(spark, odd, scratch_dir)), expected)
