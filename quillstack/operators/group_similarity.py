"""Pairs of groups that hold largely the same tabs.

An exact set-similarity join. The URLs of a group are ordered from rare to
common, and two groups are compared only if they share one of their rarer URLs:
similar groups always do. A URL that very many groups hold comes last in its
groups, so it brings none of them together. Groups with the same URLs are
compared as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tabs in both groups, as a share of the tabs in at least one.
MIN_SIMILARITY = 0.5


def _at_least(size: Column, share: float) -> Column:
    """Smallest whole number that is at least ``share`` of ``size``."""
    return F.ceil(size * F.lit(share) - F.lit(1e-9)).cast("int")


def _rare_first(sets: DataFrame) -> DataFrame:
    """One row per URL of each set: ``set_id``, ``size``, ``url`` and ``place``, 0 for the rarest."""
    members = sets.select("set_id", F.explode("urls").alias("url"))
    common = members.groupBy("url").agg(F.count(F.lit(1)).alias("sets"))
    ordered = members.join(common, "url").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("sets", "url"))).alias("urls"))
    return (ordered.select("set_id", F.size("urls").alias("size"), F.posexplode("urls").alias("place", "u"))
            .select("set_id", "size", "place", "u.url"))


def _similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different sets (``set_a``, ``set_b``) with the URLs in both, ``shared``, and in either, ``total``."""
    urls = _rare_first(sets)
    # Of two similar sets, the larger has a common URL among its first (1 - s) * size + 1. The smaller has it even
    # earlier, as at least 2s / (1 + s) of its URLs are in both.
    both = 2 * similarity / (1 + similarity)
    larger = urls.where(F.col("place") <= F.col("size") - _at_least(F.col("size"), similarity))
    smaller = urls.where(F.col("place") <= F.col("size") - _at_least(F.col("size"), both))
    a, b = smaller.alias("a"), larger.alias("b")
    in_order = F.struct("a.size", "a.set_id") < F.struct("b.size", "b.set_id")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = left >= _at_least(F.col("a.size") + F.col("b.size"), both / 2)
    pairs = (a.join(b, (F.col("a.url") == F.col("b.url")) & in_order & enough)
             .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(f"set_{side}"), F.col("urls").alias(f"urls_{side}")), f"set_{side}")
    shared = F.size(F.array_intersect("urls_a", "urls_b"))
    return (pairs.select("set_a", "set_b", shared.alias("shared"), (F.size("urls_a") + F.size("urls_b")).alias("sizes"))
            .select("set_a", "set_b", "shared", (F.col("sizes") - F.col("shared")).alias("total"))
            .where(F.col("shared") >= F.col("total") * F.lit(similarity)))


def similar_groups(groups: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every pair of groups whose URLs are similar, once, with the smaller id first.

    ``groups`` has ``id``, ``name`` and ``urls``, distinct URLs in any order.
    Groups without URLs pair with none.
    """
    named = groups.where(F.size("urls") > 0).select("id", "name", F.array_sort("urls").alias("urls"))
    # JSON text keeps apart lists that a plain separator would confuse.
    named = named.withColumn("set_id", F.sha2(F.to_json("urls").cast("binary"), 256))
    sets = named.groupBy("set_id").agg(F.first("urls").alias("urls"), F.count(F.lit(1)).alias("n"))
    same = sets.where("n > 1").select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
                                      F.size("urls").alias("shared"), F.size("urls").alias("total"))
    pairs = _similar_sets(sets, similarity).unionByName(same)
    for side in ("a", "b"):
        pairs = pairs.join(named.select(F.col("set_id").alias(f"set_{side}"), F.struct("id", "name").alias(side)), f"set_{side}")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return (pairs.where((F.col("set_a") != F.col("set_b")) | (F.col("a.id") < F.col("b.id")))
            .select(first["id"].alias("group_a"), second["id"].alias("group_b"), first["name"].alias("name_a"),
                    second["name"].alias("name_b"), F.col("shared").cast("bigint").alias("shared"),
                    (F.col("shared") / F.col("total")).alias("similarity")))
