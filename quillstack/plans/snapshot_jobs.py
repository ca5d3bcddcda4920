"""Named jobs over landed tab snapshots and the stored tab archive.

Each job takes ``(spark, tables_dir)``, reads the ``tab_snapshots`` table (and
others it names) from that folder, and returns a DataFrame. The stored tables
are derived by ``TabStore``: tab (last write wins per URL), tab_group (first
declaration per URL fingerprint) and tab_group_tab (links of stored groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions.fingerprint import register_group_hash
from quillstack.operators import group_similarity
from quillstack.operators import groups as G
from quillstack.operators import tabs as TB
from quillstack.operators import tags as TG
from quillstack.plans.inputs import read_table, snapshot_records
from quillstack.plans.stored_tables import add_groups, merge_snapshots, new_store, snapshot_tables, upsert_tabs
from quillstack.plans.tab_store import TabStore
from quillstack.session import stored_copy
from quillstack.sources import snapshot_shapes as SH
from quillstack.sources.snapshot_files import scan_snapshot_files
from quillstack.sources.store_io import read_store_table, write_store

READING_LIST = "reading list"
VIDEO_PATTERN = "%youtube.com/watch%"


def store(spark: SparkSession, tables_dir: str, shared: bool = False) -> TabStore:
    """The tab archive derived from ``tab_snapshots``.

    ``shared`` writes the parsed files once for jobs that read several frames
    of the store (see ``TabStore.materialized``).
    """
    s = TabStore.from_records(snapshot_records(spark, tables_dir))
    return s.materialized() if shared else s


# --- scans and shapes -------------------------------------------------------

# Eligible files and their arrival rank in DuckDB SQL over ``tab_snapshots``.
SCAN_SNAPSHOT_FILES_SQL = r"""
WITH f AS (
    SELECT DISTINCT file_id, path, modified_at, content
    FROM tab_snapshots
    WHERE regexp_matches(path, '^/landing/tabs/tabs[^/]*\.json$')
)
SELECT file_id, path, regexp_extract(path, '[^/]*$') AS file_name, modified_at, content,
       row_number() OVER (ORDER BY modified_at, path, file_id) AS seq
FROM f
"""


def scan_snapshot_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible landed snapshot files, once each, with their arrival rank."""
    return scan_snapshot_files(snapshot_records(spark, tables_dir))


def read_snapshot_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope-shaped files as one nested row each."""
    parsed = store(spark, tables_dir).parsed
    return (parsed.where(F.col("shape") == SH.ENVELOPE)
            .select("file_id", "seq", "saved_at", "groups", F.col("env_tabs").alias("tabs")))


def _tab_rows(spark: SparkSession, tables_dir: str, shape: str) -> DataFrame:
    parsed = store(spark, tables_dir).parsed
    return (parsed.where(F.col("shape") == shape)
            .select("file_id", "seq", F.posexplode("tabs").alias("position", "t"))
            .select("file_id", "seq", F.col("position").cast("int").alias("position"),
                    "t.title", "t.url", "t.favicon_url", "t.group_name"))


# Files holding a JSON array of strings as tab rows, in DuckDB SQL over
# ``tab_snapshots``.
READ_URL_ARRAY_SQL = r"""
WITH f AS (
    SELECT file_id, content,
           row_number() OVER (ORDER BY modified_at, path, file_id) AS seq
    FROM (SELECT DISTINCT file_id, path, modified_at, content FROM tab_snapshots
          WHERE regexp_matches(path, '^/landing/tabs/tabs[^/]*\.json$'))
),
a AS (
    SELECT file_id, seq, CAST(content AS JSON) AS j
    FROM f
    WHERE json_valid(content) AND json_type(content) = 'ARRAY'
)
SELECT file_id, seq, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$[' || i || ']') AS title,
       json_extract_string(j, '$[' || i || ']') AS url,
       CAST(NULL AS VARCHAR) AS favicon_url, CAST(NULL AS VARCHAR) AS group_name
FROM a, range(CAST(json_array_length(j) AS BIGINT)) AS r(i)
WHERE list_bool_and(list_transform(json_type(j, '$[*]'), lambda x: x = 'VARCHAR'))
"""


def read_url_array_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding a JSON array of URL strings, one row per URL."""
    return _tab_rows(spark, tables_dir, SH.URL_ARRAY)


# Plain-text files as tab rows in DuckDB SQL over ``tab_snapshots``. White
# space is the parser's class (space, tab, LF, VT, FF, CR), spelled out.
READ_URL_LINES_SQL = r"""
WITH f AS (
    SELECT file_id, content,
           row_number() OVER (ORDER BY modified_at, path, file_id) AS seq
    FROM (SELECT DISTINCT file_id, path, modified_at, content FROM tab_snapshots
          WHERE regexp_matches(path, '^/landing/tabs/tabs[^/]*\.json$'))
),
t AS (
    SELECT file_id, seq,
           regexp_replace(content, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS body
    FROM f
    WHERE NOT regexp_matches(content, '^[ \t\n\x0B\f\r]*[\[{]')
),
l AS (
    SELECT file_id, seq,
           unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line,
           generate_subscripts(regexp_split_to_array(body, '\r\n|\r|\n'), 1) AS idx
    FROM t
)
SELECT file_id, seq,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY idx) - 1 AS INTEGER) AS position,
       line AS title, line AS url,
       CAST(NULL AS VARCHAR) AS favicon_url, CAST(NULL AS VARCHAR) AS group_name
FROM l
WHERE regexp_matches(line, '[^ \t\n\x0B\f\r]')
"""


def read_url_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text files, one row per non-blank line."""
    return _tab_rows(spark, tables_dir, SH.URL_LINES)


# Files holding a bare JSON array of tab objects as tab rows, in DuckDB SQL
# over ``tab_snapshots``.
READ_TAB_ARRAY_SQL = r"""
WITH f AS (
    SELECT file_id, content,
           row_number() OVER (ORDER BY modified_at, path, file_id) AS seq
    FROM (SELECT DISTINCT file_id, path, modified_at, content FROM tab_snapshots
          WHERE regexp_matches(path, '^/landing/tabs/tabs[^/]*\.json$'))
),
a AS (
    SELECT file_id, seq, CAST(content AS JSON) AS j
    FROM f
    WHERE json_valid(content) AND json_type(content) = 'ARRAY' AND json_array_length(content) > 0
)
SELECT file_id, seq, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$[' || i || '].title') AS title,
       json_extract_string(j, '$[' || i || '].url') AS url,
       json_extract_string(j, '$[' || i || '].favIconUrl') AS favicon_url,
       json_extract_string(j, '$[' || i || '].group') AS group_name
FROM a, range(CAST(json_array_length(j) AS BIGINT)) AS r(i)
WHERE list_bool_and(list_transform(json_type(j, '$[*]'), lambda x: x = 'OBJECT'))
"""


def read_tab_array_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding a bare array of tab objects, one row per tab."""
    return _tab_rows(spark, tables_dir, SH.TAB_ARRAY)


def snapshot_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files that cannot be ingested, each with one reason."""
    return SH.rejected(store(spark, tables_dir).parsed).select("file_id", "path", "reason")


# Envelope URLs in file order in DuckDB SQL over ``tab_snapshots``.
SNAPSHOT_URLS_SQL = r"""
WITH f AS (
    SELECT DISTINCT file_id, content
    FROM tab_snapshots
    WHERE regexp_matches(path, '^/landing/tabs/tabs[^/]*\.json$')
),
e AS (
    SELECT file_id, CAST(content AS JSON) AS j
    FROM f
    WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.tabs') = 'ARRAY'
)
SELECT file_id, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$.tabs[' || i || '].url') AS url
FROM e, range(CAST(json_array_length(j, '$.tabs') AS BIGINT)) AS r(i)
"""


def snapshot_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every envelope's URLs in file order, repeats included, nothing stored."""
    parsed = store(spark, tables_dir).parsed
    return (parsed.where(F.col("shape") == SH.ENVELOPE)
            .select("file_id", F.posexplode("env_tabs").alias("position", "t"))
            .select("file_id", F.col("position").cast("int").alias("position"),
                    F.col("t.url").alias("url")))


def tab_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tab of every usable file with its 0-based position in the file."""
    return store(spark, tables_dir).entries.select(
        "file_id", "seq", "ingest_ts", "position", "title", "url", "favicon_url", "group_name")


def group_url_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared group's URLs from its own file, in position order."""
    return store(spark, tables_dir).declarations.select(
        "file_id", "seq", "group_index", "name", "tags", "urls")


def group_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content fingerprint of every declared group."""
    return store(spark, tables_dir).declarations.select("file_id", "group_index", "name", "url_hash")


def sql_group_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the SQL function ``calculate_group_hash`` to every declaration."""
    register_group_hash(spark)
    decls = store(spark, tables_dir).declarations.select("file_id", "group_index", "urls")
    return decls.select("file_id", "group_index",
                        F.expr("calculate_group_hash(urls)").alias("url_hash"))


# --- stored tables ----------------------------------------------------------

def tab_upsert_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every tab into the tab table under ``store_dir`` (default: a new store)."""
    return upsert_tabs(store(spark, tables_dir).entries, store_dir or new_store(spark, tables_dir, "tab_upsert"))


def tab_audit_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored URL's first and last sighting and number of sightings."""
    return store(spark, tables_dir).sightings.select("url", "created_at", "updated_at", "sightings")


def group_insert_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add groups with new fingerprints to the tab_group table under ``store_dir`` (default: a new store)."""
    root = store_dir or new_store(spark, tables_dir, "group_insert")
    add_groups(store(spark, tables_dir, shared=True).first_declarations, root)
    return read_store_table(spark, root, "tab_group")


def group_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations whose URL multiset an earlier declaration already stored."""
    return store(spark, tables_dir, shared=True).duplicates.select(
        "file_id", "group_index", "name", "url_hash", "kept_file_id", "kept_name")


def membership_insert_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the links of new groups to the tab_group_tab table under ``store_dir`` (default: a new store)."""
    root = store_dir or new_store(spark, tables_dir, "membership_insert")
    add_groups(store(spark, tables_dir, shared=True).first_declarations, root)
    return read_store_table(spark, root, "tab_group_tab")


def merge_snapshots_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        since: str = "2025-01-01") -> DataFrame:
    """Store the files modified before ``since`` (UTC), then merge all later ones and report what that changed."""
    root = store_dir or new_store(spark, tables_dir, "merge_snapshots")
    parsed = store(spark, tables_dir, shared=True).parsed
    late = F.col("ingest_ts") >= F.lit(since).cast("timestamp_ntz")
    earlier = TabStore(parsed.where(~late))
    upsert_tabs(earlier.entries, root)
    add_groups(earlier.first_declarations, root)
    return merge_snapshots(TabStore(parsed.where(late)), root)


# --- groups -------------------------------------------------------------------

def group_tab_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group name's URLs, weighed by how many of its versions hold them."""
    s = store(spark, tables_dir, shared=True)
    return G.tab_weights(G.group_versions(s.tab_group), s.group_links)


def similar_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored groups that share at least half of their tabs."""
    groups = store(spark, tables_dir).first_declarations.select(
        F.col("url_hash").alias("id"), "name", F.transform("links", lambda l: l["url"]).alias("urls"))
    return group_similarity.similar_groups(stored_copy(groups, "group-urls"))


def groups_by_name_job(spark: SparkSession, tables_dir: str, name: str = READING_LIST) -> DataFrame:
    """Stored groups whose name matches ``name`` ignoring case."""
    return G.groups_by_name(store(spark, tables_dir).tab_group, name).select("id", "name", "saved_at")


def latest_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored version of every group name."""
    return store(spark, tables_dir).latest


def latest_group_urls_job(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """URLs of the newest version of every (or one) group name, by position."""
    return G.newest_version_urls(store(spark, tables_dir).first_declarations, name)


def merged_group_urls_job(spark: SparkSession, tables_dir: str, name: str = READING_LIST) -> DataFrame:
    """URLs of all stored versions of a group name together."""
    return G.merged_group_urls(store(spark, tables_dir).group_links, name)


def group_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored group ranked among the versions of its name."""
    return G.group_versions(store(spark, tables_dir).tab_group)


def tabs_with_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tab with each of its groups; unlinked tabs once."""
    s = store(spark, tables_dir, shared=True)
    return G.tabs_with_groups(s.tab, s.group_links)


def distinct_group_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names of stored groups (exact comparison)."""
    return store(spark, tables_dir).tab_group.select("name").distinct()


# --- tabs ---------------------------------------------------------------------

def tabs_by_url_pattern_job(spark: SparkSession, tables_dir: str, pattern: str = VIDEO_PATTERN) -> DataFrame:
    """Stored tabs whose URL matches a case-sensitive LIKE pattern."""
    return TB.tabs_by_url_pattern(store(spark, tables_dir).tab, pattern).select("id", "url", "title")


def recent_tabs_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most recently updated stored tabs."""
    return TB.recent_tabs(store(spark, tables_dir).tab.select("url", "updated_at"), n) \
             .select("rank", "url", "updated_at")


def random_tabs_job(spark: SparkSession, tables_dir: str, pattern: str = VIDEO_PATTERN,
                    n: int = 3, seed: str | None = "s1") -> DataFrame:
    """A reproducible random sample of matching stored tabs."""
    return TB.random_tabs(store(spark, tables_dir).tab, pattern, n, seed).select("rank", "url")


def video_resume_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume URLs for video tabs at their captured playback time."""
    playback = read_table(spark, tables_dir, "tab_playback")
    return TB.video_resume_urls(store(spark, tables_dir).entries, playback)


def merge_video_tabs_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the tabs with links to one video as one URL, whatever their playback time, and describe each stored tab."""
    root = store_dir or new_store(spark, tables_dir, "merge_video_tabs")
    parsed = store(spark, tables_dir).parsed
    files = TabStore(TB.with_merged_videos(parsed, read_table(spark, tables_dir, "tab_playback"))).materialized()
    write_store(snapshot_tables(files), root)
    return TB.merged_video_tabs(files.parsed, files.links)


#: Domains that ``block_tabs_job`` blocks unless told otherwise.
BLOCKED_DOMAINS = ("quilpad.example",)


def block_tabs_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                   domains: tuple[str, ...] = BLOCKED_DOMAINS) -> DataFrame:
    """Store the archive without blocked tabs, and list its groups.

    Blocked are the tabs of ``domains`` and every URL that a request in ``archive_edits`` deletes.
    """
    root = store_dir or new_store(spark, tables_dir, "block_tabs")
    deleted = read_table(spark, tables_dir, "archive_edits").where("action = 'delete_tab' and url is not null")
    # Two readers need the parsed files: the search for blocked URLs, and the files themselves.
    parsed = store(spark, tables_dir, shared=True).parsed
    files = TabStore(TB.without_blocked_tabs(parsed, deleted, domains)).materialized()
    write_store(snapshot_tables(files), root)
    return TB.unblocked_groups(files.parsed, files.first_declarations)


# --- tags ---------------------------------------------------------------------

def group_combined_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored group's combined tags."""
    return TG.group_combined_tags(store(spark, tables_dir).tab_group)


def group_tag_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored group's combined tags, one row per tag."""
    return TG.group_tag_pairs(store(spark, tables_dir).tab_group)


def distinct_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct combined tag."""
    return TG.distinct_tags(store(spark, tables_dir).tab_group)


def _url_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked tab's combined tags, from links carrying their group (no join)."""
    return TG.combine_url_tags(TG.link_tag_pairs(store(spark, tables_dir).group_links))


def url_combined_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked tab's union of its groups' combined tags."""
    return _url_tags(spark, tables_dir)


def urls_by_tags_job(spark: SparkSession, tables_dir: str,
                     tags: tuple[str, ...] = ("reading", "list")) -> DataFrame:
    """URLs carrying all the given tags (case-sensitive)."""
    return TG.urls_by_tags(_url_tags(spark, tables_dir), list(tags))


def urls_by_tags_ignore_case_job(spark: SparkSession, tables_dir: str,
                                 tags: tuple[str, ...] = ("READING", "list")) -> DataFrame:
    """URLs carrying all the given tags, ignoring case."""
    return TG.urls_by_tags(_url_tags(spark, tables_dir), list(tags), ignore_case=True)


def auto_tag_tabs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tag for each ungrouped tab: the most common one of its domain."""
    s = store(spark, tables_dir, shared=True)
    return TG.suggest_tags(s.tab, s.group_links, TG.link_tag_pairs(s.group_links))
