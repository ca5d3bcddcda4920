"""The tab archive as derived frames over parsed snapshot files.

``TabStore`` holds lazily built DataFrames: nothing runs until a job asks
for a frame, and each frame is a declarative plan that Catalyst optimizes as
a whole (column pruning reaches the Parquet scan of the landed files).

Data flow (shuffles in brackets)::

    landed files -> eligible, parsed shapes (narrow)
                 -> copies dropped, ranked by arrival [file key; range on arrival order]
                 -> entries (narrow)      -> tab sightings [url]    -> tab
                 -> declarations (narrow) -> first per url_hash [url_hash]
                                          -> tab_group, links (narrow)
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.operators import groups as G
from quillstack.operators import tabs as TB
from quillstack.operators.ranking import arrival_rank
from quillstack.session import checkpoint_dir, fresh_subdir
from quillstack.sources import snapshot_shapes as SH
from quillstack.sources.snapshot_files import ARRIVAL_ORDER, DEFAULT_LANDING, eligible_files, file_name


class TabStore:
    """Stored tab tables derived from parsed snapshot files in arrival order."""

    def __init__(self, parsed: DataFrame):
        self.parsed = parsed

    @classmethod
    def from_records(cls, records: DataFrame, landing: str = DEFAULT_LANDING) -> "TabStore":
        """From landed file records (file_id, path, modified_at, content).

        Each eligible file is parsed where it is read, before the shuffle that
        drops copies and ranks arrival order: the parse runs at the scan's
        parallelism, and the shuffle moves parsed fields instead of raw JSON.
        """
        eligible = eligible_files(records, landing)
        parsed = SH.parse_snapshots(eligible).drop("content")
        ranked = arrival_rank(parsed, ARRIVAL_ORDER, out="seq", drop_copies=True, keys_from=eligible)
        return cls(ranked.withColumn("file_name", file_name(F.col("path"))))

    @cached_property
    def entries(self) -> DataFrame:
        return SH.entries(self.parsed)

    @cached_property
    def declarations(self) -> DataFrame:
        """Declared groups of usable envelopes, with their fingerprint."""
        return G.fingerprinted(SH.declarations(self.parsed))

    @cached_property
    def first_declarations(self) -> DataFrame:
        return G.first_declarations(self.declarations)

    @cached_property
    def sightings(self) -> DataFrame:
        return TB.tab_sightings(self.entries)

    @cached_property
    def tab(self) -> DataFrame:
        return TB.tab_upsert(self.sightings)

    @cached_property
    def tab_group(self) -> DataFrame:
        return G.group_insert(self.first_declarations)

    @cached_property
    def links(self) -> DataFrame:
        """Links with the linked URL (``tab_group_tab`` plus ``url``)."""
        return G.membership_insert(self.first_declarations)

    @cached_property
    def tab_group_tab(self) -> DataFrame:
        return self.links.select("id", "tab_id", "group_id", "position", "added_at")

    @cached_property
    def duplicates(self) -> DataFrame:
        return G.group_duplicates(self.declarations, self.first_declarations)

    @cached_property
    def latest(self) -> DataFrame:
        return G.latest_group(self.tab_group)

    @cached_property
    def group_links(self) -> DataFrame:
        """Links with the group's name and tags (``tab_group_tab`` joined to ``tab_group``)."""
        return G.group_links(self.first_declarations)

    def materialized(self) -> "TabStore":
        """The same store over a written copy of the parsed, ranked files.

        For jobs that read several derived frames (tabs and groups, or groups
        in several modes): the files are parsed and ranked once, written as
        Parquet to a new folder under the shared checkpoint folder, and every
        branch reads only the columns it needs from there instead of parsing
        the JSON again.
        """
        spark = self.parsed.sparkSession
        folder = fresh_subdir(checkpoint_dir(spark), "parsed-snapshots")
        self.parsed.write.parquet(folder)
        return TabStore(spark.read.parquet(folder))

    def tables(self) -> dict[str, DataFrame]:
        return {"tab": self.tab, "tab_group": self.tab_group, "tab_group_tab": self.tab_group_tab}

    def report(self) -> DataFrame:
        """Each eligible file's outcome: status, reason, tabs and group counts."""
        tabs = self.entries.groupBy("file_id").agg(F.count(F.lit(1)).alias("tabs"))
        stored = self.first_declarations.groupBy("file_id").agg(F.count(F.lit(1)).alias("groups_stored"))
        dups = self.duplicates.groupBy("file_id").agg(F.count(F.lit(1)).alias("groups_duplicate"))
        base = self.parsed.select(
            "file_id", "seq",
            F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("ingested")).alias("status"),
            "reason")
        zero = F.lit(0).cast("bigint")
        return (base.join(tabs, "file_id", "left").join(stored, "file_id", "left")
                .join(dups, "file_id", "left")
                .select("file_id", "seq", "status", "reason",
                        F.coalesce("tabs", zero).alias("tabs"),
                        F.coalesce("groups_stored", zero).alias("groups_stored"),
                        F.coalesce("groups_duplicate", zero).alias("groups_duplicate")))
