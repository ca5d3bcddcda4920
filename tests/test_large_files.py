"""Snapshot files too large for one VARIANT value are read tab by tab, with the same result."""

from __future__ import annotations

import os
import subprocess
import sys

from helpers import assert_same, rows_of
from quillstack.plans.inputs import snapshot_records
from quillstack.sources import snapshot_shapes

HUGE = """
from pyspark.sql import functions as F
from quillstack.session import build_session
from quillstack.sources.snapshot_shapes import parse_snapshots

spark = build_session("local[1]", extra={"spark.driver.memory": "6g"})
tab = '{"title": "t", "url": "https://a.example/' + "x" * 1000 + '"}'
content = F.concat(F.lit('{"tabs": [' + tab), F.repeat(F.lit(", " + tab), F.lit(139_999)), F.lit("]}"))
files = spark.range(1).select(F.col("id").alias("file_id"), F.lit("/p").alias("path"),
                              F.current_timestamp().alias("modified_at"), content.alias("content"))
row = parse_snapshots(files).select(F.octet_length("content"), "shape", "reason", F.size("tabs")).first()
assert row[0] > 140_000_000 and tuple(row)[1:] == ("envelope", None, 140_000), row
"""


def test_a_file_of_140_mb_is_read():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", HUGE], cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]


def test_tab_by_tab_reading_gives_the_same_files(spark, odd, tiny, monkeypatch):
    for folder in (odd, tiny):
        columns = ["file_id", "shape", "reason", "saved_at", "groups", "tabs"]
        files = snapshot_records(spark, folder)
        whole = rows_of(snapshot_shapes.parse_snapshots(files), columns)
        monkeypatch.setattr(snapshot_shapes, "VARIANT_BYTES", 0)
        assert_same(rows_of(snapshot_shapes.parse_snapshots(files), columns), whole)
        monkeypatch.undo()
