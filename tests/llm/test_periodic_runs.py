"""Periodic runs against a search of every period word by word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from quillstack.llm import periodic_runs as P


def _runs(words):
    """All runs, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(12, 2 * period):
                found.setdefault((i, end + period), period)
            i = max(end, i + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts(count):
    rng = random.Random(5)
    for _ in range(count):
        n = rng.choice([0, 1, 11, 12, 13, 30, 90, 300])
        kinds = rng.choice([1, 2, 3, 40])
        words = [rng.randint(1, kinds) for _ in range(n)]
        if n and rng.random() < 0.7:
            a = rng.randrange(n)
            period = 1 + rng.randrange((n - a) // 2 + 1)
            words = [words[i if i < a else a + (i - a) % period] for i in range(n)]
        if n and rng.random() < 0.4:
            words[rng.randrange(n)] = 99
        yield words


def test_runs_equal_those_of_every_period_tried():
    texts = list(_texts(600))
    found = [run for i in range(0, 600, 7) for run in P.find_runs([np.array(t, np.uint64) for t in texts[i:i + 7]])]
    assert found == [_runs(t) for t in texts]
    assert sum(map(len, found)) > 300


def test_convolution_is_exact():
    rng = np.random.default_rng(3)
    words = np.concatenate([rng.integers(1, 4, 400), np.zeros(80, np.int64)]).astype(np.uint64)
    for block, nearest in ((2, 1), (4, 7), (8, 15)):
        starts = np.arange(0, 400 - block, block)
        at, distance = P.block_matches(words, starts, block, nearest)
        expected = {(i, d) for i, s in enumerate(starts) for d in range(nearest, 4 * block - 1)
                    if (words[s:s + block] == words[s + d:s + d + block]).all()}
        assert set(zip(at.tolist(), distance.tolist())) == expected


def test_every_row_is_described(spark):
    long = "a b c d e " * 30_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "one two", "x"), (5, "go " * 12, "x"), (5, "go " * 12, "x"),
            (None, "ha ha " * 20, "x"), (6, long, "x"), (7, "x y z\t" * 4 + "x y", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = P.periodic_runs(docs)
    described = {r.doc_id: r for r in P.describe_runs(found).collect()}
    assert found.count() == len(rows)
    empty = hashlib.sha256(b"").hexdigest()
    for i in (1, 2, 3):
        assert described[i].n_runs == 0 and described[i].start is None and described[i].exponent_milli is None
        assert described[i].runs_sha256 == described[i].collapsed_sha256 == empty
    assert described[4].collapsed_sha256 == hashlib.sha256(b"one two").hexdigest()
    assert tuple(described[5])[1:6] == (1, 0, 12, 1, 12000)
    assert described[5].runs_sha256 == hashlib.sha256(b"0,12,1\n").hexdigest()
    assert described[None].period == 1  # other white space is part of a word
    assert (described[6].length, described[6].period) == (150_000, 5)
    assert described[7].exponent_milli == 4666
    assert described[7].collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()


def test_of_equal_runs_the_first_counts(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "| " + "b " * 12)], "doc_id long, text string")
    row = P.describe_runs(P.periodic_runs(docs)).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 12, 1)


def test_no_rows(spark):
    assert P.describe_runs(P.periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
