"""Ranks at a size where range boundaries are sampled, and rules of text, JSON, names and times."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import ParseException
from pyspark.sql import Window
from pyspark.sql import functions as F
from quillstack.functions.time import iso_to_utc_wall_clock
from quillstack.operators.ranking import arrival_rank, rank_within
from quillstack.operators.tabs import tabs_by_url_pattern
from quillstack.plans.archive_jobs import sql_query_job
from quillstack.sources.snapshot_files import landing_records
from quillstack.sources.snapshot_shapes import parse_snapshots


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_equal_a_plain_window(spark, reuse):
    n = 400_000
    rows = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("n"), F.col("id") % 50_000)).alias("name"),
        F.xxhash64("id").alias("at"), F.lit("carried").alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        within = rank_within(rows, ["name"], [F.col("at").desc()], ["at"], "id", carry_all=True)
        expected = rows.withColumn("want", F.row_number().over(Window.partitionBy("name").orderBy(F.desc("at"))))
        assert within.count() == n
        assert within.join(expected.select("id", "want"), "id").where("rank <> want").count() == 0
        arrival = arrival_rank(rows, ["at", "id"])
        order = rows.withColumn("want", F.row_number().over(Window.orderBy("at", "id")))
        assert arrival.join(order.select("id", "want"), "id").where("seq = want").count() == n
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_snapshot_files_must_be_one_json_value(spark):
    # Made-up file contents, most of them broken on purpose.
    tab = '{"title": "t", "url": "u"}'
    contents = [f'{{"tabs": [{tab}]}}', f'{{"tabs": [{tab}]}} junk', '["a"] ["b"]', '["a"]', '["a"]] x', '["a"]} x',
                f'{{"tabs": [], "tabs": [{tab}, {tab}]}}', json.dumps(["x" * 100]) + " \n",
                '["a"],"x":1', f'{{"tabs": [{tab}]}},"more":[1]', '["a"],"value":["b"]', '{"tabs": []},"end":1}', "['a']"]
    files = spark.createDataFrame([(i, f"/p/{i}", dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)],
                                  "file_id long, path string, modified_at timestamp, content string")
    found = {r.file_id: (r.reason, r.n) for r in parse_snapshots(files).select(
        "file_id", "reason", F.size("tabs").alias("n")).collect()}
    assert [found[i][0] for i in range(13)] == [None, "invalid_json", "invalid_json", None, "invalid_json",
                                                "invalid_json", None, None, *["invalid_json"] * 5]
    assert found[6][1] == 2


def test_file_names_stay_as_they_are(spark, scratch_dir):
    names = ["tabs_50%.json", "tabs_a+b.json", "tabs_a b.json", "tabs_%41.json"]
    for name in names:
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write("[]")
    found = landing_records(spark.read.format("binaryFile").load(scratch_dir))
    assert {r.path for r in found.collect()} == {f"{scratch_dir}/{name}" for name in names}


def test_backslashes_in_url_patterns(spark):
    urls = spark.createDataFrame([("a\\b",), ("ab",), ("a%b",)], "url string")
    assert [r.url for r in tabs_by_url_pattern(urls, "a\\b").collect()] == ["a\\b"]
    assert [r.url for r in tabs_by_url_pattern(urls, "%\\%").collect()] == ["a\\b"]


def test_offsets_of_whole_hours(spark):
    texts = ["2024-05-01T10:00:00+05", "2024-05-01T10:00:00+05:30", "2024-05-01T10:00:00", "2024-05-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_to_utc_wall_clock(F.col("t")))
    assert [r[0].strftime("%d %H:%M") for r in rows.collect()] == ["01 05:00", "01 04:30", "01 10:00", "01 00:00"]


def test_sql_only_reads(spark, tiny):
    assert sql_query_job(spark, tiny, "SELECT id, tags FROM combined_tags_per_url WHERE url <> :name;").count() > 0
    for statement in ("DROP VIEW tab", "CREATE TABLE x AS SELECT 1", "INSERT INTO tab SELECT * FROM tab"):
        with pytest.raises(ParseException):
            sql_query_job(spark, tiny, statement)
