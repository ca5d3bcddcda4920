"""Stored tabs: last-write-wins upsert, sightings, lookups and resume URLs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.fingerprint import content_id
from quillstack.functions.urls import web_domain, with_query_param, within_domain, without_port, without_query_param
from quillstack.sources.snapshot_shapes import usable


def tab_sightings(entries: DataFrame) -> DataFrame:
    """One row per URL with its last sighting and first/last times.

    The last sighting in (seq, position) order sets title and icon, even to
    NULL. One partial aggregate: a URL present in a large share of the tabs is
    reduced map-side before the shuffle on ``url``.
    """
    last = F.max(F.struct("seq", "position", "title", "favicon_url"))
    return (entries.groupBy("url")
            .agg(last.alias("last"),
                 F.min("ingest_ts").alias("created_at"),
                 F.max("ingest_ts").alias("updated_at"),
                 F.count(F.lit(1)).alias("sightings")))


def tab_upsert(sightings: DataFrame) -> DataFrame:
    """The stored ``tab`` table from per-URL sightings."""
    return sightings.select(content_id(F.col("url")).alias("id"), F.col("last.title").alias("title"),
                            "url", F.col("last.favicon_url").alias("favicon_url"),
                            "created_at", "updated_at")


def tab_rows(entries: DataFrame) -> DataFrame:
    """The rows that a batch of entries adds to the stored ``tab`` table, one per URL.

    ``last_seen`` is the sighting that a row was made from, by its place in arrival order.
    """
    return merged_tabs(entries.select(
        "url", "title", "favicon_url", F.struct("modified_at", "path", "file_id", "position").alias("last_seen"),
        F.col("ingest_ts").alias("created_at"), F.col("ingest_ts").alias("updated_at")))


def merged_tabs(rows: DataFrame) -> DataFrame:
    """One row per URL from the rows of any batches, in any order, even if a batch comes twice."""
    last = F.max(F.struct("last_seen", "title", "favicon_url"))
    return (rows.groupBy("url")
            .agg(last.alias("last"), F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
            .select(content_id(F.col("url")).alias("id"), "last.title", "url", "last.favicon_url",
                    "created_at", "updated_at", "last.last_seen"))


def tabs_by_url_pattern(tab: DataFrame, pattern: str) -> DataFrame:
    """Stored tabs whose whole URL matches a case-sensitive LIKE pattern.

    ``%`` and ``_`` are wildcards; everything else, backslashes too, matches itself.
    """
    return tab.where(F.col("url").like(pattern.replace("\\", "\\\\")))


def recent_tabs(tab: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently updated tabs, ranked (ties by URL, byte order)."""
    top = tab.orderBy(F.col("updated_at").desc(), F.col("url").asc()).limit(n)
    # ``top`` holds at most n rows, so numbering it in one partition is bounded.
    return _number(top, [F.col("updated_at").desc(), F.col("url").asc()])


def random_tabs(tab: DataFrame, pattern: str, n: int = 3, seed: str | None = None) -> DataFrame:
    """``n`` matching tabs in a reproducible random order.

    With a seed, tabs are ordered by the hex SHA-256 of seed followed by the
    URL, so the sample depends only on the seed and the data.
    """
    matching = tabs_by_url_pattern(tab, pattern)
    key = F.sha2(F.concat(F.lit(seed), F.col("url")), 256) if seed is not None else F.rand()
    keyed = matching.select("url", key.alias("_k"))
    top = keyed.orderBy("_k", "url").limit(n)
    return _number(top, [F.col("_k"), F.col("url")]).drop("_k")


def _number(small: DataFrame, order: list[Column]) -> DataFrame:
    from pyspark.sql import Window
    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
                .select("rank", *[c for c in small.columns])


VIDEO_PAGE = "youtube.com/watch"


def captured_seconds(playback: DataFrame) -> DataFrame:
    """Known playback times: ``file_id``, ``position`` and ``seconds``, once per tab."""
    return (playback.where(F.col("seconds").isNotNull())
            .select("file_id", F.col("tab_index").alias("position"), "seconds")
            .dropDuplicates(["file_id", "position"]))


def resume_url(url: Column, seconds: Column) -> Column:
    """``url`` with query parameter ``t`` set to the floored ``seconds`` if it is a video's and they are known."""
    is_video = url.contains(VIDEO_PAGE) & seconds.isNotNull()
    return F.when(is_video, with_query_param(url, "t", F.floor(seconds).cast("bigint").cast("string"))).otherwise(url)


def video_resume_urls(entries: DataFrame, playback: DataFrame) -> DataFrame:
    """Give video tabs a resume URL at their captured playback time; other URLs are unchanged."""
    joined = entries.select("file_id", "position", "url").join(captured_seconds(playback), ["file_id", "position"], "left")
    return joined.select("file_id", "position", "url", resume_url(F.col("url"), F.col("seconds")).alias("resume_url"))


def with_merged_videos(parsed: DataFrame, playback: DataFrame) -> DataFrame:
    """Parsed files whose video tabs have URLs without a playback time, and ``saved_urls``, each tab's resume URL.

    The playback times of a file are brought together and joined to it, so
    tabs are changed in place and groups stay within their file.
    """
    times = captured_seconds(playback).groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "seconds"))).alias("_times"))
    timed = parsed.join(times, "file_id", "left")
    saved = F.transform("tabs", lambda t, i: resume_url(t["url"], F.try_element_at("_times", i)))

    def merged(tab: Column, i: Column) -> Column:
        url = F.get("saved_urls", i)
        return tab.withField("url", F.when(url.contains(VIDEO_PAGE), without_query_param(url, "t")).otherwise(url))

    return timed.withColumn("saved_urls", saved).withColumn("tabs", F.transform("tabs", merged)).drop("_times")


def merged_video_tabs(files: DataFrame, links: DataFrame) -> DataFrame:
    """One row per stored tab: its latest title and saved URL, its times, and its numbers of saved URLs and groups.

    ``files`` come from ``with_merged_videos``, ``links`` from the groups they declare.
    """
    tabs = files.where("reason is null").select("seq", "ingest_ts", F.posexplode(F.transform("tabs", lambda t, i: F.struct(
        t["url"].alias("url"), t["title"].alias("title"), F.get("saved_urls", i).alias("saved")))).alias("position", "x"))
    seen = tabs.select("*", "x.*").groupBy("url").agg(
        F.max(F.struct("seq", "position", "title", "saved")).alias("last"), F.min("ingest_ts").alias("created_at"),
        F.max("ingest_ts").alias("updated_at"), F.count_distinct("saved").alias("saved_urls"))
    groups = links.groupBy("url").agg(F.count("*").alias("groups"))
    return seen.join(groups, "url", "left").select(
        "url", "last.title", "created_at", "updated_at", "saved_urls", F.col("last.saved").alias("last_url"),
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"))


def without_blocked_tabs(parsed: DataFrame, urls: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Parsed files whose blocked tabs are null, so that all others keep their positions.

    A tab is blocked if its URL is in ``urls`` (column ``url``) or belongs to
    one of ``domains``. ``blocked_groups`` has the group name of each blocked
    tab of the file.
    """
    listed = (usable(parsed).select("file_id", F.posexplode("tabs").alias("position", "tab"))
              .select("file_id", "position", F.col("tab.url").alias("url")).join(urls.select("url").distinct(), "url", "left_semi")
              .groupBy("file_id").agg(F.collect_list("position").alias("_listed")))

    def blocked(tab: Column, i: Column) -> Column:
        domain = without_port(web_domain(tab["url"]))
        hits = [within_domain(domain, d) for d in domains] + [F.array_contains("_listed", i)]
        return reduce(Column.__or__, [F.coalesce(hit, F.lit(False)) for hit in hits])

    groups = F.transform(F.filter("tabs", blocked), lambda t: t["group_name"])
    kept = F.transform("tabs", lambda t, i: F.when(~blocked(t, i), t))
    return (parsed.join(listed, "file_id", "left").withColumn("blocked_groups", groups).withColumn("tabs", kept)
            .drop("_listed"))


def unblocked_groups(files: DataFrame, first_decls: DataFrame) -> DataFrame:
    """Each stored group with its first file, its number of tabs, and how many were blocked there.

    ``files`` come from ``without_blocked_tabs``, ``first_decls`` from the groups they declare.
    """
    blocked = (files.select("file_id", F.explode("blocked_groups").alias("name")).groupBy("file_id", "name")
               .agg(F.count(F.lit(1)).alias("blocked")))
    groups = first_decls.select(F.col("url_hash").alias("id"), "name", "file_id", F.size("links").cast("bigint").alias("tabs"))
    return groups.join(blocked, ["file_id", "name"], "left").select(
        "id", "name", "file_id", "tabs", F.coalesce("blocked", F.lit(0).cast("bigint")).alias("blocked"))
