"""Tab groups: fingerprints, first-wins storage, links, versions and lookups.

A declared group is stored once per URL fingerprint (``url_hash``), from its
first declaration in arrival order; later declarations with the same
fingerprint are reported as duplicates and add nothing. Same-named stored
groups form a version history, compared by lower-cased name.

Hot keys: all groups without tabs share the empty-list fingerprint, and one
name can be declared in a large share of files. Every per-key choice here is
therefore an aggregate with a partial (map-side) step, never a window over
the key, so a hot key is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.fingerprint import content_id, group_hash
from quillstack.functions.text import lower_case
from quillstack.operators.ranking import rank_within


def fingerprinted(declarations: DataFrame) -> DataFrame:
    """Declarations with their ``url_hash``."""
    return declarations.withColumn("url_hash", group_hash(F.col("urls")))


def first_declarations(fingerprinted_decls: DataFrame) -> DataFrame:
    """One row per ``url_hash``: the declaration first in (seq, group_index) order.

    The whole declaration rides in the aggregated struct, so the stored group
    and its links need no join back to the declarations.
    """
    first = F.min(F.struct("seq", "group_index", "file_id", "name", "tags", "saved_at",
                           "ingest_ts", "path", "modified_at", "links"))
    return (fingerprinted_decls.groupBy("url_hash").agg(first.alias("d"))
            .select("url_hash", "d.*"))


def group_insert(first_decls: DataFrame) -> DataFrame:
    """The stored ``tab_group`` table (id equals url_hash)."""
    return first_decls.select(
        F.col("url_hash").alias("id"), "name", "tags", "url_hash", "saved_at",
        F.col("ingest_ts").alias("created_at"), F.col("ingest_ts").alias("updated_at"))


def group_duplicates(fingerprinted_decls: DataFrame, first_decls: DataFrame) -> DataFrame:
    """Declarations whose fingerprint was already stored by an earlier declaration.

    Joined on ``url_hash``: the stored side has one row per key, and a hot key
    on the declaration side is split by adaptive skew-join handling.
    """
    kept = first_decls.select("url_hash", F.col("seq").alias("kept_seq"),
                              F.col("group_index").alias("kept_group_index"),
                              F.col("file_id").alias("kept_file_id"),
                              F.col("name").alias("kept_name"))
    return (fingerprinted_decls.join(kept, "url_hash")
            .where((F.col("seq") != F.col("kept_seq"))
                   | (F.col("group_index") != F.col("kept_group_index")))
            .select("file_id", "seq", "group_index", "name", "url_hash", "kept_file_id", "kept_name"))


def link_id(group_id: Column, tab_id: Column) -> Column:
    """Id of a link: a content id of the (group, tab) pair."""
    return content_id(F.concat_ws(":", group_id, tab_id))


def membership_insert(first_decls: DataFrame) -> DataFrame:
    """Links of every stored group to the tabs of its declaring file.

    One row per distinct URL among the file's tabs carrying the declared name
    exactly, at its smallest position. Columns: id, tab_id, group_id,
    position, added_at, url (the linked tab's URL, kept for joins-free lookups).
    """
    return (first_decls.select(F.col("url_hash").alias("group_id"),
                               F.col("ingest_ts").alias("added_at"),
                               F.explode("links").alias("l"))
            .select(content_id(F.col("l.url")).alias("tab_id"), "group_id",
                    F.col("l.position").alias("position"), "added_at",
                    F.col("l.url").alias("url"))
            .select(link_id(F.col("group_id"), F.col("tab_id")).alias("id"),
                    "tab_id", "group_id", "position", "added_at", "url"))


def _first_seen() -> Column:
    """Place of a group's first declaration in arrival order."""
    return F.struct("modified_at", "path", "file_id", "group_index").alias("first_seen")


def group_rows(first_decls: DataFrame) -> DataFrame:
    """The rows that a batch adds to the stored ``tab_group`` table, with ``first_seen``."""
    return first_decls.select(
        F.col("url_hash").alias("id"), "name", "tags", "url_hash", "saved_at",
        F.col("ingest_ts").alias("created_at"), F.col("ingest_ts").alias("updated_at"), _first_seen())


def link_rows(first_decls: DataFrame) -> DataFrame:
    """The rows that a batch adds to the stored ``tab_group_tab`` table, with their group's ``first_seen``."""
    links = first_decls.select(F.col("url_hash").alias("group_id"), F.col("ingest_ts").alias("added_at"), _first_seen(),
                               F.explode("links").alias("l"))
    tab_id = content_id(F.col("l.url"))
    return links.select(link_id(F.col("group_id"), tab_id).alias("id"), tab_id.alias("tab_id"), "group_id",
                        F.col("l.position").cast("int").alias("position"), "added_at", "first_seen")


def merged_groups(rows: DataFrame) -> DataFrame:
    """One row per group from the rows of any batches: that of its first declaration."""
    others = [c for c in rows.columns if c not in ("id", "first_seen")]
    return rows.groupBy("id").agg(F.min(F.struct("first_seen", *others)).alias("g")).select("id", "g.*").select(*rows.columns)


def merged_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links of each group's first declaration, from the link and group rows of any batches."""
    first = groups.groupBy(F.col("id").alias("group_id")).agg(F.min("first_seen").alias("first_seen"))
    return links.join(first, ["group_id", "first_seen"], "left_semi").dropDuplicates(["id"]).select(*links.columns)


def name_key(name: Column) -> Column:
    """Names compare by lower-casing the whole name, without trimming."""
    return lower_case(name)


def _newest_first(df: DataFrame) -> list[Column]:
    """Version order: saved_at descending with NULL last, created_at, id descending."""
    return [F.col("saved_at").isNotNull().desc(), F.col("saved_at").desc(),
            F.col("created_at").desc(), F.col("id").desc()]


def latest_group(tab_group: DataFrame) -> DataFrame:
    """The newest stored version of every name key.

    A partial aggregate (max of an ordering struct) rather than a window, so
    a name declared in a large share of files is reduced map-side.
    """
    newest = F.max(F.struct(F.col("saved_at").isNotNull().alias("dated"), "saved_at",
                            "created_at", "id", "name"))
    return (tab_group.groupBy(name_key(F.col("name")).alias("name_key"))
            .agg(newest.alias("v"))
            .select("name_key", "v.id", "v.name", "v.saved_at"))


def group_versions(tab_group: DataFrame) -> DataFrame:
    """Every stored group with its rank among the versions of its name key.

    Ranked with a range-partitioned distributed rank, so a hot name is split
    across tasks instead of one window partition.
    """
    keyed = tab_group.select(name_key(F.col("name")).alias("name_key"), "id", "name",
                             "saved_at", "created_at")
    ranked = rank_within(keyed, ["name_key"], _newest_first(keyed), ["saved_at", "created_at", "id"],
                         row_id="id", out="version", count_out="versions", carry_all=True)
    return ranked.select("name_key", "id", "name", "saved_at", "created_at",
                         "version", "versions")


def tab_weights(versions: DataFrame, links: DataFrame) -> DataFrame:
    """How steadily each group name holds each of its URLs over its versions.

    ``versions`` are ``group_versions``, ``links`` hold each URL once per group.
    A URL's weight is the share of versions since its first appearance that
    hold it, so tabs that later versions dropped weigh less.
    """
    held = links.select(F.col("group_id").alias("id"), "url").join(versions.select("id", "name_key", "version"), "id")
    return (held.groupBy("name_key", "url")
            .agg(F.max("version").cast("int").alias("first_version"), F.min("version").cast("int").alias("last_version"),
                 F.count(F.lit(1)).alias("held"))
            .select("*", (F.col("last_version") > 1).alias("removed"),
                    (F.col("held") / F.col("first_version")).alias("weight")))


def groups_by_name(tab_group: DataFrame, name: str) -> DataFrame:
    """Stored groups whose lower-cased name equals the lower-cased ``name``."""
    return tab_group.where(name_key(F.col("name")) == name_key(F.lit(name)))


def newest_version_urls(first_decls: DataFrame, name: str | None = None) -> DataFrame:
    """URLs of the newest version of every (or one) name key, without a join.

    A stored group's links ride in its first declaration, so the newest
    version of each name key is one partial aggregate of an ordering struct
    (the order of ``latest_group``) that carries them; the winner's links are
    then exploded in place. Columns as ``latest_group_urls``.
    """
    groups = first_decls.select(name_key(F.col("name")).alias("name_key"), "name", "saved_at",
                                "ingest_ts", "url_hash", "links")
    if name is not None:
        groups = groups.where(F.col("name_key") == name_key(F.lit(name)))
    newest = F.max(F.struct(F.col("saved_at").isNotNull().alias("dated"), "saved_at",
                            F.col("ingest_ts").alias("created_at"), F.col("url_hash").alias("id"),
                            "name", "links"))
    return (groups.groupBy("name_key").agg(newest.alias("v"))
            .select("name_key", F.col("v.id").alias("group_id"), "v.name", F.explode("v.links").alias("l"))
            .select("name_key", "group_id", "name", F.col("l.position").cast("int").alias("position"),
                    F.col("l.url").alias("url")))


def group_links(first_decls: DataFrame) -> DataFrame:
    """Every link with its group's name and tags, exploded from the first declarations.

    The same rows as ``membership_insert`` joined to ``group_insert`` on the
    group id, without the join. Columns: tab_id, group_id, position, url,
    name, tags.
    """
    return (first_decls.select(F.col("url_hash").alias("group_id"), "name", "tags",
                               F.explode("links").alias("l"))
            .select(content_id(F.col("l.url")).alias("tab_id"), "group_id",
                    F.col("l.position").cast("int").alias("position"), F.col("l.url").alias("url"),
                    "name", "tags"))


def merged_group_urls(links_with_groups: DataFrame, name: str) -> DataFrame:
    """URLs of every stored version of ``name``, one row per link (``group_links``)."""
    return (links_with_groups.where(name_key(F.col("name")) == name_key(F.lit(name)))
            .select("group_id", "position", "url"))


def tabs_with_groups(tab: DataFrame, links_with_groups: DataFrame) -> DataFrame:
    """Every link joined to its tab and group, plus each unlinked tab once.

    ``links_with_groups`` carries each link's group name and tags
    (``group_links``), so only the tab is joined. Written as an inner join
    plus an anti join on the distinct linked tab ids (instead of an outer
    join), so a URL in very many groups can be split by skew-join handling
    and the anti side is pre-aggregated.
    """
    links = links_with_groups.select("tab_id", "group_id", "name", "tags")
    linked = (links.join(tab.select(F.col("id").alias("tab_id"), "title", "url", "favicon_url"), "tab_id")
              .select(F.col("tab_id").alias("id"), "title", "url", "favicon_url",
                      "group_id", "name", "tags"))
    linked_ids = links.select(F.col("tab_id").alias("id")).distinct()
    unlinked = (tab.join(linked_ids, "id", "left_anti")
                .select("id", "title", "url", "favicon_url",
                        F.lit(None).cast("string").alias("group_id"),
                        F.lit(None).cast("string").alias("name"),
                        F.lit(None).cast("array<string>").alias("tags")))
    return linked.unionByName(unlinked)
