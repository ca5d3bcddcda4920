"""Blocked tabs, similar groups, sender usage and the index of search terms, against plain-Python models."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_mail
from brute_tabs import Model, group_hash
from helpers import assert_same, rows_of
from quillstack.functions.text import pieces, telling_piece
from quillstack.operators import mail as ML
from quillstack.operators.group_similarity import similar_groups
from quillstack.plans import archive_jobs
from quillstack.plans import snapshot_jobs as J
from quillstack.sources import store_io


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def model(odd):
    return Model(table(odd, "tab_snapshots"))


def domain(url):
    found = re.match(r"(?i:https?)://([^/?#]+)", url)
    return found and found[1].lower()


def test_blocked_tabs_are_not_stored(spark, odd, model, scratch_dir):
    listed = {r["url"] for r in table(odd, "archive_edits") if r["action"] == "delete_tab"}
    site = domain(next(url for url in sorted(model.tab) if domain(url) and url not in listed))
    parent = site.split(":")[0].split(".", 1)[-1]

    def blocked(url):
        host = re.sub(":[0-9]*$", "", domain(url) or "")
        return url in listed or host == parent or host.endswith("." + parent)

    expected, seen, kept_urls, places = Counter(), set(), set(), Counter()
    for f in sorted(model.parsed.values(), key=lambda f: f["seq"]):
        if f["reason"]:
            continue
        kept = [(i, t) for i, t in enumerate(f["tabs"]) if not blocked(t["url"])]
        kept_urls |= {t["url"] for _, t in kept}
        for g in f["groups"] or []:
            own = [(i, t["url"]) for i, t in kept if t["group_name"] == g["name"]]
            key = group_hash([url for _, url in own])
            if key not in seen:
                seen.add(key)
                gone = sum(blocked(t["url"]) and t["group_name"] == g["name"] for t in f["tabs"])
                expected[key, g["name"], f["file_id"], len({url for _, url in own}), gone] += 1
                places.update((key, i) for i in {url: i for i, url in reversed(own)}.values())
    assert kept_urls and len(kept_urls) < len(model.tab)
    assert_same(rows_of(J.block_tabs_job(spark, odd, scratch_dir, (parent,))), expected)
    assert {r.url for r in store_io.read_store_table(spark, scratch_dir, "tab").collect()} == kept_urls
    assert_same(rows_of(store_io.read_store_table(spark, scratch_dir, "tab_group_tab"), ["group_id", "position"]), places)


def pairs_of(groups, least):
    """Every pair of (id, name, urls) with at least ``least`` of its URLs in both."""
    out = Counter()
    for (a, name_a, x), (b, name_b, y) in combinations(sorted(groups, key=lambda g: g[0]), 2):
        shared = len(set(x) & set(y))
        if shared and shared / len(set(x) | set(y)) >= least:
            out[a, b, name_a, name_b, shared, shared / len(set(x) | set(y))] += 1
    return out


def test_similar_groups_of_the_archive(spark, odd, model):
    urls = defaultdict(list)
    for link in model.links.values():
        urls[link["group_id"]].append(link["url"])
    expected = pairs_of([(g["id"], g["name"], urls[g["id"]]) for g in model.groups.values()], 0.5)
    assert expected
    assert_same(rows_of(J.similar_groups_job(spark, odd)), expected)


@pytest.mark.parametrize("least", [0.5, 0.6, 0.8, 1.0])
def test_similar_groups_misses_no_pair(spark, least):
    rng = random.Random(3)
    groups = [(f"{i:03d}", None if i % 9 == 0 else "x", rng.sample("abcdefgh", rng.choice([0, 1, 2, 3, 3, 4, 5, 6, 8])))
              for i in range(150)]
    frame = spark.createDataFrame(groups, "id string, name string, urls array<string>")
    assert_same(rows_of(similar_groups(frame, least)), pairs_of(groups, least))


def test_sender_usage(spark, odd, model):
    fetches = [brute_mail.normalise(r) for r in table(odd, "mail_messages")]
    mail = defaultdict(list)
    for m in brute_mail.upsert([f for f in fetches if f["date_ok"] and f["body_ok"]]).values():
        mail[brute_mail.domain(m["sender"], clean=True)].append(m)
    hosts = [re.sub(r"^www\.", "", domain(url)) for url in model.tab if domain(url)]
    expected = Counter()
    for sender, own in mail.items():
        if sender:
            saved = sum(h == sender or h.endswith("." + sender) or sender.endswith("." + h) for h in hosts)
            dates = [m["date"] for m in own if m["date"]]
            expected[sender, len(own), sum("UNREAD" in m["labels"] for m in own), max(dates, default=None), saved] += 1
    assert expected
    assert_same(rows_of(archive_jobs.sender_usage_job(spark, odd)), expected)


def test_saved_tabs_of_related_domains(spark):
    email = spark.createDataFrame([("a@mail.shop.example", None), ("b@SHOP.example>", ["UNREAD"]), ("c", None)],
                                  "sender string, labels array<string>").withColumn("date", F.lit(None).cast("timestamp"))
    tab = spark.createDataFrame([("https://www.shop.example/1",), ("http://docs.shop.example",), ("https://eshop.example",),
                                 ("about:blank",)], "url string")
    assert rows_of(ML.sender_usage(email, tab)) == Counter({("mail.shop.example", 1, 0, None, 1): 1,
                                                            ("shop.example", 1, 1, None, 2): 1})


def test_texts_that_match_a_term_have_its_piece(spark):
    cases = [("black friday", "BLACK Fridays"), ("ab%cde_f", "xab--CDE-f"), (r"50\% off", "now 50% OFF"), ("ab", "ab"),
             ("", ""), ("%_%", "x"), ("a_b_c", "a1b2c"), (r"q\xyz", "QXYZ"), ("back\\", "back\\"), ("İzmir", "izmir"),
             ("line\nend", "LINE\nEND"), ("\U0001f600\U0001f601\U0001f602", "\U0001f600\U0001f601\U0001f602")]
    assert all(brute_mail.like_to_regex(t.lower()).fullmatch(x.lower()) for t, x in cases if t.isascii())
    frame = spark.createDataFrame(cases, "term string, text string")
    rows = frame.select("term", telling_piece(F.col("term")).alias("piece"), pieces(F.col("text")).alias("held")).collect()
    assert all(r.piece == "" or r.piece in r.held for r in rows)
    assert [r.term for r in rows if r.piece == ""] == ["ab", "", "%_%", "a_b_c"]
