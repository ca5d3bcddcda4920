"""Answering open requests: URLs by tags, by all versions, or by the newest version.

Each request row picks one mode:

* ``tags``   - non-empty tags: URLs carrying every tag (group_id, position NULL);
* ``merge``  - otherwise, with merge true: links of every version of the name;
* ``latest`` - otherwise: links of the newest version of the lower-cased name.

All three are equi-joins of the (size-checked, broadcast) request table with
the stored groups, so many requests cost one pass instead of one query each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.operators.groups import group_links, name_key, newest_version_urls
from quillstack.operators.tags import link_tag_pairs

# Request tables up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_REQUESTS = 100_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_REQUESTS else df


def open_groups(requests: DataFrame, first_decls: DataFrame) -> DataFrame:
    """One row per returned URL: request_id, mode, group_id, position, url.

    Every mode reads the stored groups' first declarations, which carry the
    links: tag pairs and version links are exploded in place and the newest
    version is a partial aggregate per name key, so no mode joins groups to
    links.
    """
    n = requests.count()
    has_tags = F.col("tags").isNotNull() & (F.size("tags") > 0)
    merge = F.coalesce(F.col("merge"), F.lit(False))
    by_tags = requests.where(has_tags)
    by_name = requests.where(~has_tags & F.col("group_name").isNotNull())

    # tags: a URL qualifies when it carries every distinct wanted tag.
    wanted = by_tags.select("request_id", F.explode(F.array_distinct("tags")).alias("tag"))
    need = by_tags.select("request_id", F.size(F.array_distinct("tags")).alias("need"))
    carried = link_tag_pairs(group_links(first_decls)).select("url", "tag")
    tag_hits = (carried.join(_small(wanted, wanted.count()), "tag")
                .groupBy("request_id", "url").agg(F.count(F.lit(1)).alias("have"))
                .join(_small(need, n), "request_id")
                .where(F.col("have") == F.col("need"))
                .select("request_id", F.lit("tags").alias("mode"),
                        F.lit(None).cast("string").alias("group_id"),
                        F.lit(None).cast("int").alias("position"), "url"))

    keyed = by_name.select("request_id", merge.alias("merge"), name_key(F.col("group_name")).alias("name_key"))
    every_version = (group_links(first_decls).select("group_id", name_key(F.col("name")).alias("name_key"),
                                                     "position", "url")
                     .join(_small(keyed.where("merge"), n), "name_key")
                     .withColumn("mode", F.lit("merge")))
    newest = (newest_version_urls(first_decls)
              .join(_small(keyed.where(~F.col("merge")), n), "name_key")
              .withColumn("mode", F.lit("latest")))
    by_group = (every_version.unionByName(newest, allowMissingColumns=True)
                .select("request_id", "mode", "group_id", "position", "url"))
    return tag_hits.unionByName(by_group).orderBy("request_id", "position", "url")
