"""Shape detection and parsing of snapshot files, one narrow pass per file.

A snapshot file is one of four shapes:

* envelope  - a JSON object with an array under ``tabs`` (and optional
              ``timestamp`` and ``groups``), as the browser extension saves;
* tab array - a non-empty JSON array whose elements are all objects;
* URL array - a JSON array whose elements are all strings (``[]`` included);
* URL lines - plain text, one URL per line: any content that, after leading
              white space, does not start with ``{`` or ``[``.

The shape is decided from the first non-blank character and the parsed JSON
value (``try_parse_json``), never by a lenient schema read. A file is rejected
with the first reason that applies:

* ``invalid_json``  - starts with ``{`` or ``[`` but is not valid JSON;
* ``no_tabs``       - a JSON object without an array under ``tabs``;
* ``missing_field`` - a tab object lacks a string ``title`` or ``url``, a
                      declared group lacks a string ``name``, or an array mixes
                      strings with other values.

Everything here is a projection of the file row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.columns import computed_once
from quillstack.functions.time import iso_to_utc_wall_clock, utc_wall_clock

ENVELOPE = "envelope"
TAB_ARRAY = "tab_array"
URL_ARRAY = "url_array"
URL_LINES = "url_lines"

_TAB_TYPE = "struct<id:bigint,title:string,url:string,favIconUrl:string,group:string>"
_GROUP_TYPE = "struct<name:string,tags:array<string>>"

#: Longest text that is parsed as one VARIANT value, whose binary form Spark limits to 128 MB.
VARIANT_BYTES = 64 * 1024 * 1024
_LARGE_OBJECT = "tabs array<variant>, groups array<variant>, timestamp variant"

_LEADING_SPACE = r"^\s+"
_OUTER_SPACE = r"^\s+|\s+$"
_LINE_BREAK = r"\r\n|\r|\n"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == F.lit("STRING"), F.lit(False))


def _has_string_field(obj: Column, field: str) -> Column:
    return _is_string(F.try_variant_get(obj, f"$.{field}", "variant"))


def _tabs_complete(tabs: Column) -> Column:
    """Every tab is an object with a string title and a string url."""
    return F.forall(tabs, lambda t: _has_string_field(t, "title") & _has_string_field(t, "url"))


def _groups_complete(groups: Column) -> Column:
    return F.coalesce(F.forall(groups, lambda g: _has_string_field(g, "name")), F.lit(True))


def _with_json(files: DataFrame, content: Column, when: Column) -> DataFrame:
    """Add ``_valid``, whether ``content`` is one JSON value and nothing else, and the value itself.

    ``_v`` has the value of files up to ``VARIANT_BYTES``. Larger ones are read
    tab by tab: ``_large`` has their fields ``tabs``, ``groups`` and
    ``timestamp``, or their ``elements``. Of a repeated key the last value counts.

    Spark's parsers stop after the first value, so the text is also read as
    the only element of an array and as a member of an object that has another
    one after it. Text that goes on after its value breaks one of the two.
    """
    spark, setting = files.sparkSession, "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")  # read when the expression is resolved
    small = F.octet_length(content) <= VARIANT_BYTES
    as_member = F.concat(F.lit('{"value":'), content, F.lit(',"end":1}'))
    alone = (F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(as_member)) == 2)
    strict = {"allowSingleQuotes": "false"}
    try:
        read = files.select(
            "*", F.when(when, F.coalesce(alone, F.lit(False))).alias("_alone"),
            F.when(when & small, F.try_parse_json(content)).alias("_v"),
            F.when(when & ~small & content.rlike(r"^\s*\{"), F.from_json(content, _LARGE_OBJECT, strict)).alias("_object"),
            F.when(when & ~small & content.rlike(r"^\s*\["), F.from_json(content, "array<variant>", strict)).alias("_array"))
    finally:
        spark.conf.set(setting, before)
    return read.select(*files.columns, (F.col("_alone") & (F.col("_v").isNotNull() | ~small)).alias("_valid"), "_v",
                       F.struct("_object.*", F.col("_array").alias("elements")).alias("_large"))


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Classify and parse every file row.

    Input: file records with ``file_id, path, modified_at, content`` (and any
    other columns, such as ``seq``, which are kept). Adds:

    * ``ingest_ts`` - the file's modification time as UTC wall-clock time;
    * ``shape``     - one of the four shapes, or NULL for JSON that fits none;
    * ``reason``    - the reject reason, or NULL for a usable file;
    * ``saved_at``, ``groups``, ``env_tabs`` - the envelope fields (NULL for
      other shapes);
    * ``tabs``      - the file's tab list as
      ``array<struct<title, url, favicon_url, group_name>>``, in file order.
    """
    content = F.col("content")
    first = F.substring(F.regexp_replace(content, _LEADING_SPACE, ""), 1, 1)
    # Staged projections: each expensive value (the parsed JSON, the variant
    # arrays, the shape) is computed once per row and then referenced.
    stage1 = files.select("*", first.alias("_first"))
    stage1 = _with_json(stage1, content, F.col("_first").isin("{", "["))
    v, large, valid = F.col("_v"), F.col("_large"), F.coalesce("_valid", F.lit(False))
    json_like = F.col("_first").isin("{", "[")
    stage2 = stage1.select(
        "*",
        F.coalesce(F.try_variant_get(v, "$.tabs", "array<variant>"), large["tabs"]).alias("_raw_tabs"),
        F.coalesce(F.try_variant_get(v, "$.groups", "array<variant>"), large["groups"]).alias("_raw_groups"),
        F.when(F.col("_first") == "[", F.coalesce(F.try_variant_get(v, "$", "array<variant>"), large["elements"])).alias(
            "_elements"))
    raw_tabs, raw_groups, elements = F.col("_raw_tabs"), F.col("_raw_groups"), F.col("_elements")
    is_object = json_like & (F.col("_first") == "{") & valid
    is_array = json_like & (F.col("_first") == "[") & valid
    kinds = F.transform(elements, _kind)
    all_strings = F.forall(kinds, lambda k: F.coalesce(k == "STRING", F.lit(False)))
    all_objects = (F.size(elements) > 0) & F.forall(
        kinds, lambda k: F.coalesce(k.startswith("OBJECT"), F.lit(False)))
    shape = (F.when(~json_like, F.lit(URL_LINES))
              .when(is_object & raw_tabs.isNotNull(), F.lit(ENVELOPE))
              .when(is_array & all_strings, F.lit(URL_ARRAY))
              .when(is_array & all_objects, F.lit(TAB_ARRAY)))
    stage3 = stage2.select("*", shape.alias("shape"))
    shape = F.col("shape")

    reason = (F.when(json_like & ~valid, F.lit("invalid_json"))
               .when(is_object & raw_tabs.isNull(), F.lit("no_tabs"))
               .when((shape == ENVELOPE) & ~(_tabs_complete(raw_tabs) & _groups_complete(raw_groups)),
                     F.lit("missing_field"))
               .when(shape == TAB_ARRAY, F.when(~_tabs_complete(elements), F.lit("missing_field")))
               .when(is_array & shape.isNull(), F.lit("missing_field")))

    def typed(values: Column, kind: str) -> Column:
        """Elements of an array of values, each read as ``kind``."""
        return F.transform(values, lambda x: F.try_variant_get(x, "$", kind))

    env_tabs = F.when(shape == ENVELOPE, typed(raw_tabs, _TAB_TYPE))
    groups = F.transform(
        F.coalesce(typed(raw_groups, _GROUP_TYPE), F.array().cast(f"array<{_GROUP_TYPE}>")),
        lambda g: F.struct(g["name"].alias("name"),
                           F.coalesce(g["tags"], F.array().cast("array<string>")).alias("tags")))
    saved_at = iso_to_utc_wall_clock(F.coalesce(F.try_variant_get(v, "$.timestamp", "string"),
                                              F.try_variant_get(large["timestamp"], "$", "string")))
    stage4 = stage3.select(
        "*",
        reason.alias("reason"),
        F.when(shape == ENVELOPE, saved_at).alias("saved_at"),
        F.when(shape == ENVELOPE, groups).alias("groups"),
        env_tabs.alias("env_tabs"))

    def from_tab_objects(tabs: Column) -> Column:
        return F.transform(tabs, lambda t: F.struct(
            t["title"].alias("title"), t["url"].alias("url"),
            t["favIconUrl"].alias("favicon_url"), t["group"].alias("group_name")))

    def from_urls(urls: Column) -> Column:
        return F.transform(urls, lambda u: F.struct(
            u.alias("title"), u.alias("url"),
            F.lit(None).cast("string").alias("favicon_url"),
            F.lit(None).cast("string").alias("group_name")))

    lines = F.filter(F.split(F.regexp_replace(content, _OUTER_SPACE, ""), _LINE_BREAK, -1),
                     lambda line: line.rlike(r"\S"))
    tabs = (F.when(shape == ENVELOPE, from_tab_objects(F.col("env_tabs")))
             .when(shape == TAB_ARRAY, from_tab_objects(typed(elements, _TAB_TYPE)))
             .when(shape == URL_ARRAY, from_urls(typed(elements, "string")))
             .when(shape == URL_LINES, from_urls(lines)))

    keep = list(files.columns)
    return computed_once(stage4, keep, [
        utc_wall_clock(F.col("modified_at")).alias("ingest_ts"), shape.alias("shape"), F.col("reason"),
        F.col("saved_at"), F.col("groups"), F.col("env_tabs"), tabs.alias("tabs")])


def usable(parsed: DataFrame) -> DataFrame:
    """Files of one of the four shapes that are not rejected."""
    return parsed.where(F.col("shape").isNotNull() & F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Files that cannot be ingested, with their reason."""
    return parsed.where(F.col("reason").isNotNull())


def entries(parsed: DataFrame) -> DataFrame:
    """One row per tab of every usable file, with its 0-based position in the file.

    Columns: file_id, seq, ingest_ts, position, title, url, favicon_url,
    group_name (plus ``modified_at`` and ``path`` for arrival ordering). Tabs
    that a step before has set to null are left out.
    """
    return (usable(parsed)
            .select("file_id", "seq", "path", "modified_at", "ingest_ts",
                    F.posexplode("tabs").alias("position", "tab"))
            .where("tab is not null")
            .select("file_id", "seq", "path", "modified_at", "ingest_ts",
                    F.col("position").cast("int").alias("position"),
                    "tab.title", "tab.url", "tab.favicon_url", "tab.group_name"))


def declarations(parsed: DataFrame) -> DataFrame:
    """One row per group declared in a usable envelope, with its URLs.

    ``urls`` are the URLs of the same file's tabs whose group equals the
    declared name exactly, in position order, repeats kept. ``links`` are the
    distinct URLs among them with their smallest position, the rows a stored
    group links to. Both are computed inside the file row, so no shuffle.
    """
    env = usable(parsed).where(F.col("shape") == ENVELOPE)
    indexed = F.transform(F.col("tabs"), lambda t, i: F.named_struct(
        F.lit("position"), i.cast("int"), F.lit("url"), t["url"],
        F.lit("group_name"), t["group_name"]))
    return (env.select("file_id", "seq", "path", "modified_at", "ingest_ts", "saved_at",
                       indexed.alias("_indexed"),
                       F.posexplode("groups").alias("group_index", "g"))
               .select("file_id", "seq", "path", "modified_at", "ingest_ts", "saved_at",
                       "group_index", F.col("g.name").alias("name"),
                       F.filter("g.tags", lambda t: t.isNotNull()).alias("tags"),
                       F.filter("_indexed", lambda t: t["group_name"] == F.col("g.name")).alias("_members"))
               .select("file_id", "seq", "path", "modified_at", "ingest_ts", "saved_at",
                       "group_index", "name", "tags",
                       F.transform("_members", lambda m: m["url"]).alias("urls"),
                       _first_positions(F.col("_members")).alias("links")))


def _first_positions(members: Column) -> Column:
    """Distinct URLs of a position-ordered member list, each at its first position."""
    urls = F.transform(members, lambda m: m["url"])
    return F.transform(F.array_distinct(urls), lambda u: F.named_struct(
        F.lit("position"), F.element_at(members, F.array_position(urls, u).cast("int"))["position"],
        F.lit("url"), u))
