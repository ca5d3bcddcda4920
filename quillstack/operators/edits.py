"""Applying requests to change the stored tabs and groups, in the order they were made.

Deletions are sets: the first request for a target applies, later ones find
nothing. Replacing a group's URLs depends on which fingerprints other groups
have at that moment, so only requests about connected fingerprints affect each
other. Each such component is replayed in order by one task, which streams its
requests and remembers nothing but the current fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quillstack.functions.fingerprint import group_hash
from quillstack.functions.time import utc_wall_clock
from quillstack.operators.components import components
from quillstack.operators.groups import link_id
from quillstack.operators.ranking import arrival_rank
from quillstack.session import stored_copy


class Edited(NamedTuple):
    """One row per request, and the tables after all of them."""

    report: DataFrame
    tab: DataFrame
    tab_group: DataFrame
    tab_group_tab: DataFrame


REPLACE, DELETE_GROUP, DELETE_TAB = "replace_urls", "delete_group", "delete_tab"

_OUTCOME = T.StructType([T.StructField(name, kind) for name, kind in {
    "edit_id": T.LongType(), "k": T.LongType(), "gid": T.StringType(), "action": T.StringType(), "applied": T.BooleanType(),
    "reason": T.StringType(), "old_id": T.StringType(), "new_id": T.StringType()}.items()])


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of requests that come by component and order, each component's groups before its requests."""
    arrow = to_arrow_schema(_OUTCOME)
    component, current, holder = None, {}, {}  # fingerprint by group, and group by fingerprint
    for batch in batches:
        rows = []
        for request in batch.to_pylist():
            if request["component"] != component:
                component, current, holder = request["component"], {}, {}
            gid, action, new = request["gid"], request["action"], request["new_hash"]
            if action is None:
                current[gid] = gid
                holder[gid] = gid
                continue
            old, reason = current.get(gid), None
            if old is None:
                reason = "no_group"
            elif action == REPLACE and new is None:
                reason = "no_urls"
            elif action == REPLACE and holder.get(new, gid) != gid:
                reason = "duplicate"
            else:
                del holder[old], current[gid]
                if action == REPLACE:
                    current[gid] = new
                    holder[new] = gid
            rows.append({"edit_id": request["edit_id"], "k": request["k"], "gid": gid, "action": action,
                         "applied": reason is None, "reason": reason, "old_id": old,
                         "new_id": new if reason is None and action == REPLACE else None})
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)


def _group_outcomes(requests: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Outcome of every request whose group exists, replayed by component."""
    links = requests.select(F.col("gid").alias("a"), F.coalesce("new_hash", "gid").alias("b"))
    named = stored_copy(components(links), "components")
    # A stored group starts with its id as fingerprint; it matters if any request is about that fingerprint.
    groups = tab_group.select(F.col("id").alias("node")).join(named, "node").select(
        "component", F.lit(0).cast("long").alias("k"), F.lit(None).cast("long").alias("edit_id"), F.col("node").alias("gid"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("new_hash"))
    asked = requests.join(named.withColumnRenamed("node", "gid"), "gid").select(*groups.columns)
    return groups.unionByName(asked).repartition("component").sortWithinPartitions("component", "k").mapInArrow(
        _replay, _OUTCOME)


def _first_by(requests: DataFrame, key: str) -> DataFrame:
    return requests.groupBy(key).agg(F.min(F.struct("k", "edit_id")).alias("first")).select(key, "first.*")


def apply_edits(tab: DataFrame, tab_group: DataFrame, links: DataFrame, first_decls: DataFrame, edits: DataFrame,
                actions: tuple[str, ...] = (REPLACE, DELETE_GROUP, DELETE_TAB)) -> Edited:
    """Apply the requests of the given actions in (requested_at, edit_id) order, each seeing what earlier ones left.

    ``delete_tab`` names a tab by its URL; the other actions name the group
    first declared in a file with exactly a name, whatever its fingerprint is by
    now. The report has each request's ``edit_id``, ``action``, ``status``,
    ``reason`` (``no_tab``, ``no_group``, ``no_urls``, ``duplicate`` or
    ``unknown_action``), ``old_id``, ``new_id`` and ``links_removed``. Deleting
    a group keeps its tabs and frees its fingerprint. Replacing a group's URLs
    moves its links to its new id. Further columns of the tables stay.
    """
    ordered = stored_copy(arrival_rank(edits, ["requested_at", "edit_id"], out="k").withColumn(
        "new_hash", F.when(F.col("action") == REPLACE, group_hash(F.col("urls")))).drop("urls"), "edits")
    about_tabs = ordered.where((F.col("action") == DELETE_TAB) & F.lit(DELETE_TAB in actions))
    group_actions = [a for a in actions if a != DELETE_TAB]
    about_groups = ordered.where(F.col("action").isin(group_actions))

    targets = first_decls.select("file_id", F.col("name").alias("group_name"), F.col("url_hash").alias("gid"))
    resolved = stored_copy(about_groups.join(targets, ["file_id", "group_name"]), "group-edits")
    outcomes = stored_copy(_group_outcomes(resolved, tab_group), "edit-outcomes")

    deletions = _first_by(about_tabs.join(tab.select("url", F.col("id").alias("tab_id")), "url"), "tab_id")
    gone_tabs = stored_copy(deletions, "deleted-tabs")
    gone_groups = outcomes.where(F.col("applied") & (F.col("action") == DELETE_GROUP)).select(
        F.col("gid").alias("group_id"), "k", "edit_id")

    # A link goes with its tab or its group, whichever is deleted first.
    by_tab = links.join(gone_tabs, "tab_id").select(links["id"], "k", "edit_id")
    by_group = links.join(gone_groups, "group_id").select(links["id"], "k", "edit_id")
    gone_links = _first_by(by_tab.unionByName(by_group), "id")
    removed = gone_links.groupBy("edit_id").agg(F.count("*").alias("links_removed"))

    tab_outcomes = gone_tabs.select("edit_id", F.lit(True).alias("applied"), F.lit(None).cast("string").alias("reason"),
                                    F.col("tab_id").alias("old_id"), F.lit(None).cast("string").alias("new_id"))
    done = outcomes.select(*tab_outcomes.columns).unionByName(tab_outcomes).join(removed, "edit_id", "left")
    missing = F.when(F.col("action") == DELETE_TAB, "no_tab").when(F.col("action").isin(group_actions), "no_group").otherwise(
        "unknown_action")
    applied = F.coalesce("applied", F.lit(False))
    report = ordered.select("edit_id", "action").join(done, "edit_id", "left").select(
        "edit_id", "action", F.when(applied, "applied").otherwise("rejected").alias("status"),
        F.when(~applied, F.coalesce("reason", missing)).alias("reason"), "old_id", "new_id",
        F.coalesce("links_removed", F.lit(0)).cast("bigint").alias("links_removed"))

    changed = outcomes.where(F.col("applied") & (F.col("action") == REPLACE)).join(
        ordered.select("edit_id", "requested_at"), "edit_id")
    last = changed.groupBy("gid").agg(F.max(F.struct("k", "new_id", "requested_at")).alias("last")).select(
        F.col("gid").alias("group_id"), F.col("last.new_id").alias("now"), utc_wall_clock(F.col("last.requested_at")).alias("at"))
    kept = tab_group.withColumnRenamed("id", "group_id").join(gone_groups, "group_id", "left_anti").join(last, "group_id", "left")
    new_id = F.coalesce("now", "group_id")
    groups = kept.withColumns({"id": new_id, "url_hash": new_id, "updated_at": F.coalesce("at", "updated_at")}).select(
        *tab_group.columns)
    moved = links.join(gone_links, "id", "left_anti").join(last, "group_id", "left")
    new_links = moved.withColumns({"id": link_id(new_id, F.col("tab_id")), "group_id": new_id}).select(*links.columns)
    return Edited(report, tab.join(gone_tabs.withColumnRenamed("tab_id", "id"), "id", "left_anti").select(*tab.columns),
                  groups, new_links)
