"""Integrity of the stored tables: ids, rule audits, deletes and rehashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.fingerprint import content_id
from quillstack.operators.edits import REPLACE, apply_edits


def surrogate_ids(tab: DataFrame, tab_group: DataFrame, email: DataFrame) -> DataFrame:
    """Every stored row's content id with its natural key."""
    return reduce(DataFrame.unionByName, [
        tab.select(F.lit("tab").alias("table_name"), F.col("url").alias("natural_key"), "id"),
        tab_group.select(F.lit("tab_group").alias("table_name"), F.col("url_hash").alias("natural_key"), "id"),
        email.select(F.lit("email").alias("table_name"), F.col("message_id").alias("natural_key"), "id"),
    ])


# The store's rules: (table, rule, kind, columns). ``kind`` is not_null,
# unique, or foreign_key (the referencing column; the parent is named apart).
RULES = [
    ("tab", "not_null", ["title"]), ("tab", "not_null", ["url"]),
    ("tab", "unique", ["url"]), ("tab", "unique", ["id"]),
    ("tab_group", "not_null", ["name"]), ("tab_group", "not_null", ["url_hash"]),
    ("tab_group", "unique", ["url_hash"]), ("tab_group", "unique", ["id"]),
    ("tab_group_tab", "not_null", ["tab_id"]), ("tab_group_tab", "not_null", ["group_id"]),
    ("tab_group_tab", "unique", ["tab_id", "group_id"]), ("tab_group_tab", "unique", ["id"]),
    ("tab_group_tab", "foreign_key", ["tab_id"]), ("tab_group_tab", "foreign_key", ["group_id"]),
    ("email", "not_null", ["message_id"]), ("email", "unique", ["message_id"]), ("email", "unique", ["id"]),
]
# Parent table of each foreign key.
PARENTS = {"tab_id": "tab", "group_id": "tab_group"}


def _rule_name(kind: str, columns: list[str]) -> str:
    return f"{kind}({','.join(columns)})"


def _value_set(table: str, columns: list[str]) -> str:
    """Name of the values that a rule compares; those of a foreign key belong to the ids of its parent."""
    parent = PARENTS.get(",".join(columns))
    return f"{parent}.id" if parent else f"{table}.{','.join(columns)}"


def _rule_columns(table: str) -> list[list[str]]:
    """The columns, or sets of columns, of a table that rules read, each once."""
    return [list(c) for c in dict.fromkeys(tuple(cols) for t, _, cols in RULES if t == table)]


def _rule_rows(table: str, df: DataFrame) -> DataFrame:
    """What rules read of a table, in columns that all tables share; of texts that only must not be NULL, just whether they are."""
    read = {c for cols in _rule_columns(table) for c in cols}
    compared = {c for t, kind, cols in RULES if t == table and kind != "not_null" for c in cols}

    def column(c: str) -> Column:
        if c in compared:
            return F.col(c)
        return (F.when(F.col(c).isNotNull(), F.lit("")) if c in read else F.lit(None).cast("string")).alias(c)

    return df.select(F.lit(table).alias("table_name"), *[column(c) for c in dict.fromkeys(c for _, _, cols in RULES for c in cols)])


def _row_values(table: str) -> Column:
    """The values of one row that rules read: the set each belongs to, its key, and whether it refers to a parent."""
    values = []
    for cols in _rule_columns(table):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        key = F.col(cols[0]) if len(cols) == 1 else F.when(present, F.to_json(F.array(*cols)))
        values.append(F.struct(F.lit(_value_set(table, cols)).alias("value_set"), key.alias("key"),
                               F.lit(",".join(cols) in PARENTS).alias("child")))
    return F.array(*values)


def rule_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value that a rule reads, from a single pass over each table.

    A row has up to four values, most of them long ids. The narrow rows are
    dealt evenly over all shuffle partitions first, so that a task which
    derives many rows from few bytes, such as the links of large groups, need
    not hold all of their values while it counts them.
    """
    rows = reduce(DataFrame.unionByName, [_rule_rows(table, df) for table, df in tables.items()])
    rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *rows.columns)
    values = F.coalesce(*[F.when(F.col("table_name") == table, _row_values(table)) for table in tables])
    return rows.select(F.explode(values).alias("v")).select("v.*")


def constraint_violations(tab: DataFrame, tab_group: DataFrame, links: DataFrame,
                          email: DataFrame) -> DataFrame:
    """One row per NOT NULL, UNIQUE and foreign-key rule of the store, zero counts included.

    Every table is read once, and one partial aggregate counts how many rows
    have each value and how many refer to it (a frequent value is reduced
    map-side). A NOT NULL violation is every row of the NULL key, a UNIQUE
    violation every row of a key seen more than once, and a foreign-key
    violation every child row of a key with no parent row.
    """
    values = rule_values({"tab": tab, "tab_group": tab_group, "tab_group_tab": links, "email": email})
    per_key = values.groupBy("value_set", "key").agg(
        F.count_if(~F.col("child")).alias("rows"), F.count_if("child").alias("children"))
    null = F.col("key").isNull()
    counts = {"null_rows": F.when(null, F.col("rows")), "null_children": F.when(null, F.col("children")),
              "unique": F.when(~null & (F.col("rows") > 1), F.col("rows")),
              "foreign_key": F.when(~null & (F.col("rows") == 0), F.col("children"))}
    counted = per_key.groupBy("value_set").agg(*[F.sum(n).alias(name) for name, n in counts.items()])

    def count_of(kind: str, cols: list[str]) -> str:
        return kind if kind != "not_null" else "null_children" if ",".join(cols) in PARENTS else "null_rows"

    all_rules = tab.sparkSession.createDataFrame(
        [(t, _rule_name(k, c), _value_set(t, c), count_of(k, c)) for t, k, c in RULES],
        "table_name string, rule string, value_set string, count_of string")
    violations = F.coalesce(*[F.when(F.col("count_of") == name, F.col(name)) for name in counts], F.lit(0))
    return (all_rules.join(F.broadcast(counted), "value_set", "left")
            .select("table_name", "rule", violations.cast("bigint").alias("violations")))


def cascade_delete(tab: DataFrame, tab_group: DataFrame, links: DataFrame,
                   first_decls: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ``delete_tab`` and ``delete_group`` requests with their links.

    A tab is named by its exact URL; a group by the file and exact name of
    its first declaration. Deleting a group keeps its tabs; deleting a tab
    changes no group's fingerprint. Requests matching nothing change nothing.
    Returns the new (tab, tab_group, links).
    """
    tab_urls = (edits.where(F.col("action") == "delete_tab").select("url").where(F.col("url").isNotNull())
                .distinct())
    group_targets = (edits.where(F.col("action") == "delete_group")
                     .select("file_id", F.col("group_name").alias("name")).distinct()
                     .join(first_decls.select("file_id", "name", F.col("url_hash").alias("group_id")),
                           ["file_id", "name"])
                     .select("group_id").distinct())
    deleted_tabs = tab.join(tab_urls, "url", "left_semi").select(F.col("id").alias("tab_id"))
    new_tab = tab.join(tab_urls, "url", "left_anti")
    new_group = tab_group.join(group_targets.withColumnRenamed("group_id", "id"), "id", "left_anti")
    new_links = (links.join(deleted_tabs, "tab_id", "left_anti")
                      .join(group_targets, "group_id", "left_anti"))
    return new_tab, new_group, new_links


def group_rehash(tab_group: DataFrame, links: DataFrame, first_decls: DataFrame,
                 edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply only the ``replace_urls`` requests (see ``edits.apply_edits``).

    Returns (report, new tab_group, new links).
    """
    no_tabs = tab_group.select(F.col("id"), F.lit("").alias("url")).limit(0)
    requests = edits.where(F.col("action") == REPLACE)
    done = apply_edits(no_tabs, tab_group, links, first_decls, requests, (REPLACE,))
    report = done.report.select("edit_id", "status", "reason", F.col("old_id").alias("old_hash"), F.col("new_id").alias("new_hash"))
    return report, done.tab_group, done.tab_group_tab


def snapshot_changes(entries: DataFrame, first_decls: DataFrame) -> DataFrame:
    """One row per stored row that a file changes, with its new values as JSON in ``row``.

    A URL's first file inserts its tab, later ones update it. A file inserts
    the groups first declared in it and their links. Applied in ``seq`` order,
    the changes give the stored tables.
    """
    last = F.max(F.struct("position", "title", "favicon_url"))
    seen = entries.groupBy("url", "file_id", "seq").agg(last.alias("last"), F.max("ingest_ts").alias("updated_at"))
    first = entries.groupBy("url").agg(F.min("seq").alias("first_seq"))
    none = F.lit(None).cast("string")
    tabs = seen.join(first, "url").select(
        "file_id", "seq", F.lit("tab").alias("table_name"), content_id(F.col("url")).alias("tab_id"), none.alias("group_id"),
        F.when(F.col("seq") == F.col("first_seq"), "insert").otherwise("update").alias("change"),
        F.to_json(F.struct("url", "last.title", "last.favicon_url", "updated_at")).alias("row"))
    groups = first_decls.select(
        "file_id", "seq", F.lit("tab_group").alias("table_name"), none.alias("tab_id"), F.col("url_hash").alias("group_id"),
        F.lit("insert").alias("change"), F.to_json(F.struct("name", "tags", "saved_at", "ingest_ts")).alias("row"))
    links = first_decls.select("file_id", "seq", "url_hash", F.explode("links").alias("link")).select(
        "file_id", "seq", F.lit("tab_group_tab").alias("table_name"), content_id(F.col("link.url")).alias("tab_id"),
        F.col("url_hash").alias("group_id"), F.lit("insert").alias("change"),
        F.to_json(F.struct("link.position")).alias("row"))
    return reduce(DataFrame.unionByName, [tabs, groups, links])
