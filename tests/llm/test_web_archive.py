"""Archived pages: exact round trips, revisits, and capture histories against a plain sort."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quillstack.llm import web_archive as W

PAGE = "<p>page</p>" * 20
ROWS = [(1, "https://www.example.org/a?x=1#top", None), (2, "http://example.org/", ""), (3, None, "short"),
        (4, "https://example.org/b c", "short"), (7, "https://example.org/b", PAGE), (5, "https://EXAMPLE.org/b", PAGE),
        (6, "x", PAGE), (8, "x", "ends\r\n"), (9, "x", "\r\n\r\nWARC/1.1\r\n\r\n\r\n\r\n"), (10, "x", "\r\n\r\n\r\n"),
        (11, "x", "é𝄞\u0000" * 40_000), (12, "x", "\r"), (13, "x", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n")]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*row, "clash") for row in ROWS], "page_id long, url string, html string, place string")


def test_archived_pages_come_back(spark, pages, scratch_dir):
    folder = os.path.join(scratch_dir, "archive")
    W.write_archive(pages.coalesce(2), folder, dt.datetime(2024, 5, 6, 7, tzinfo=dt.timezone.utc))
    back = {r.page_id: r for r in W.read_archive(spark, folder).collect()}
    assert len(back) == len(ROWS)
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        row = back[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if page_id in (6, 7) else ("response", None))
    assert back[3].url is None and back[4].url == "https://example.org/b%20c"
    assert back[1].url_key == "org,example,www)/a?x=1" and back[5].url_key == "org,example)/b"


def test_records_follow_the_format(spark, pages, scratch_dir):
    """A reader that goes by Content-Length alone finds every record."""
    folder = os.path.join(scratch_dir, "archive")
    W.write_archive(pages, folder)
    found = 0
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with gzip.open(os.path.join(folder, name)) as file:
                rest = file.read()
            while rest:
                header, _, rest = rest.partition(b"\r\n\r\n")
                assert header.startswith(b"WARC/1.1\r\nWARC-Type: ")
                size = int(header.rsplit(b"Content-Length: ", 1)[1])
                assert rest[:size].startswith(b"HTTP/1.1 200 OK\r\n") and rest[size:size + 4] == b"\r\n\r\n"
                rest = rest[size + 4:]
                found += 1
    assert found == len(ROWS)


def test_a_damaged_payload_is_noticed(spark, pages, scratch_dir):
    folder = os.path.join(scratch_dir, "archive")
    W.write_archive(pages.where("page_id = 3"), folder)
    text = spark.read.text(folder, lineSep=W.RECORD_END).select(F.regexp_replace("value", "short", "shirt"))
    text.coalesce(1).write.text(folder + "-damaged", compression="gzip", lineSep=W.RECORD_END)
    with pytest.raises(Exception, match="damaged record"):
        W.read_archive(spark, folder + "-damaged").collect()


def test_histories_are_in_order_whatever_the_runs(spark):
    rng = random.Random(6)
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rng.choice(["hot", "hot", *"abcdefgh"]), day + dt.timedelta(hours=rng.randrange(30)), i, None, "response", None,
             1, "") for i in range(3000)]
    captures = spark.createDataFrame(rows, W.CAPTURE).repartition(7)
    merged = W.capture_histories(captures, run_captures=200).orderBy("place").collect()
    assert [r.page_id for r in merged] == [r[2] for r in sorted(rows, key=lambda r: r[:3])]


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for count in range(12):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(count)]
        assert list(W.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_no_pages(spark, pages, scratch_dir):
    folder = os.path.join(scratch_dir, "archive")
    W.write_archive(pages.limit(0), folder)
    assert W.capture_histories(W.read_archive(spark, folder)).count() == 0
