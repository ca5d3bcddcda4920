"""Store audits and compaction.

The rule audit is checked against a plain-Python count over hand-built
tables that break every rule (all rows are made up for the test); the
compaction is checked as an exact round trip against the tables derived
straight from the inputs.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from quillstack.operators import integrity as I
from quillstack.plans import archive_jobs
from quillstack.sources import store_io
from quillstack.schemas import EMAIL, TAB, TAB_GROUP, TAB_GROUP_TAB

from helpers import assert_same, rows_of

T0 = dt.datetime(2024, 1, 1)


def _brute_violations(tables: dict[str, list[dict]]) -> Counter:
    out = Counter()
    parents = {"tab_id": {r["id"] for r in tables["tab"]}, "group_id": {r["id"] for r in tables["tab_group"]}}
    for table, kind, cols in I.RULES:
        rows = tables[table]
        rule = f"{kind}({','.join(cols)})"
        if kind == "not_null":
            n = sum(1 for r in rows if r[cols[0]] is None)
        elif kind == "unique":
            keys = Counter(tuple(r[c] for c in cols) for r in rows if all(r[c] is not None for c in cols))
            n = sum(k for k in keys.values() if k > 1)
        else:
            n = sum(1 for r in rows if r[cols[0]] is not None and r[cols[0]] not in parents[cols[0]])
        out[(table, rule, n)] += 1
    return out


def test_constraint_violations_counts(spark):
    tab = [
        {"id": "t1", "title": "a", "url": "u1", "favicon_url": None, "created_at": T0, "updated_at": T0},
        {"id": "t1", "title": None, "url": "u2", "favicon_url": None, "created_at": T0, "updated_at": T0},
        {"id": "t3", "title": "c", "url": "u2", "favicon_url": None, "created_at": T0, "updated_at": T0},
        {"id": "t4", "title": None, "url": None, "favicon_url": None, "created_at": T0, "updated_at": T0},
        {"id": None, "title": "e", "url": "u2", "favicon_url": None, "created_at": T0, "updated_at": T0},
    ]
    group = [
        {"id": "g1", "name": "n", "tags": [], "url_hash": "h1", "saved_at": T0, "created_at": T0, "updated_at": T0},
        {"id": "g1", "name": None, "tags": None, "url_hash": "h1", "saved_at": T0, "created_at": T0,
         "updated_at": T0},
        {"id": "g3", "name": "m", "tags": ["x"], "url_hash": None, "saved_at": T0, "created_at": T0,
         "updated_at": T0},
    ]
    links = [
        {"id": "l1", "tab_id": "t1", "group_id": "g1", "position": 0, "added_at": T0},
        {"id": "l1", "tab_id": "t1", "group_id": "g1", "position": 1, "added_at": T0},
        {"id": "l3", "tab_id": "missing", "group_id": "g3", "position": 0, "added_at": T0},
        {"id": "l4", "tab_id": "missing", "group_id": "gone", "position": 0, "added_at": T0},
        {"id": "l5", "tab_id": None, "group_id": None, "position": 0, "added_at": T0},
    ]
    email = [
        {"id": "e1", "message_id": "m1", "sender": None, "recipient": [], "subject": None, "body": None,
         "date": None, "labels": None},
        {"id": "e1", "message_id": "m1", "sender": None, "recipient": [], "subject": None, "body": None,
         "date": None, "labels": None},
        {"id": "e3", "message_id": None, "sender": None, "recipient": [], "subject": None, "body": None,
         "date": None, "labels": None},
    ]
    tables = {"tab": tab, "tab_group": group, "tab_group_tab": links, "email": email}
    frames = [spark.createDataFrame([tuple(r[f.name] for f in s.fields) for r in rows], s)
              for rows, s in [(tab, TAB), (group, TAB_GROUP), (links, TAB_GROUP_TAB), (email, EMAIL)]]
    got = I.constraint_violations(*frames)
    assert got.count() == len(I.RULES)
    assert_same(rows_of(got, ["table_name", "rule", "violations"]), _brute_violations(tables))


def test_rule_values_are_dealt_evenly(spark):
    """The links of one task's large groups become audited values in many tasks."""
    one = spark.range(0, 4000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    text = F.lit("a")
    tables = {
        "tab": one.select("id", text.alias("title"), F.col("id").alias("url")).limit(1),
        "tab_group": one.select("id", text.alias("name"), F.col("id").alias("url_hash")).limit(1),
        "tab_group_tab": one.select("id", F.col("id").alias("tab_id"), text.alias("group_id")),
        "email": one.select("id", F.col("id").alias("message_id")).limit(1),
    }
    tasks = I.rule_values(tables).groupBy(F.spark_partition_id()).count().collect()
    total = sum(r["count"] for r in tasks)
    assert total == 4 * 4000 + 3 + 3 + 2
    assert max(r["count"] for r in tasks) < total / 4


def test_constraint_violations_clean_store(spark, tiny):
    got = archive_jobs.constraint_violations_job(spark, tiny).collect()
    assert len(got) == len(I.RULES)
    assert all(r["violations"] == 0 for r in got)


def test_compaction_round_trip(spark, tiny):
    root = tempfile.mkdtemp(prefix="quillstack-compact-")
    store = os.path.join(root, "store")
    expected = archive_jobs.stored_tables(spark, tiny)
    counts = {r["table_name"]: r["row_count"]
              for r in archive_jobs.compact_archive_job(spark, tiny, store_dir=store).collect()}
    assert counts == {name: df.count() for name, df in expected.items()}
    archived = store_io.read_store(spark, store)
    for name, df in expected.items():
        assert_same(rows_of(archived[name], df.columns), rows_of(df))
    # A second run logs nothing new and absorbs the same sources.
    again = {r["table_name"]: r["row_count"]
             for r in archive_jobs.compact_archive_job(spark, tiny, store_dir=store).collect()}
    assert again == counts
